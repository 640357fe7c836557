"""Main content extraction and boilerplate removal for a single HTML page."""

import re
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import accumulate, groupby

from reelshift.llm.markup import BLOCK_TAGS, HEADINGS, Element, Tree

# Tags, ARIA roles, and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer menu nav noscript object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies copyright disqus foot footer gdpr masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class names that describe a layout or a topic, such as `has-sidebar` or `tag-cookies`.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")

# A container is a menu if it has at least this many links and exceeds this link text density.
_MENU_MIN_LINKS = 3
_MENU_LINK_DENSITY = 0.7

_PROSE_TAGS = HEADINGS | {"blockquote", "dd", "dt", "li", "p", "pre"}


class Page:
    """A parsed page from which subtrees can be deleted."""

    def __init__(self, html: str):
        tree = Tree(html)
        self._elements = tree.elements
        self._pieces = tree.pieces
        self._sizes = [len(piece.strip()) if piece else 0 for piece in self._pieces]
        self._is_kept = [True] * len(self._pieces)
        self._offsets = list(accumulate(self._sizes, initial=0))
        self._in_content = self._inside(
            lambda element: _is_article(element) or _is_main(element)
        )
        self._with_headline = self._around(e for e in self._elements if e.tag == "h1")

    def subtree_digests(self) -> set[int]:
        """Return the digests of block elements with text. Inline elements are never templates."""
        return {
            e.digest for e in self._elements if e.tag in BLOCK_TAGS and self._size(e)
        }

    def delete_furniture(self) -> None:
        """Delete boilerplate identified by tag, role, class, id or link density.

        Elements that wrap the article are preserved, as are headings in the article's own header.
        """
        wrappers = self._around(
            element
            for element in self._elements
            if _is_main(element)
            or (_is_article(element) and element in self._with_headline)
        )
        protected = wrappers | self._inside(
            lambda element: element.tag in ("pre", "code")
        )
        candidates = [e for e in self._elements[1:] if e not in protected]
        headers = set(filter(_is_header, candidates))
        in_article_header = (
            self._inside(headers.__contains__) & self._inside(_is_article_content)
            if headers
            else ()
        )
        self._mark((e for e in candidates if e in headers), False)
        self._mark(
            (e for e in candidates if e in in_article_header and e.tag in HEADINGS),
            True,
        )
        self._delete(
            element
            for element in candidates
            if _is_boilerplate(element)
            or (element not in self._with_headline and _is_likely_boilerplate(element))
        )
        self._delete(reversed(list(self._menus(wrappers | self._with_headline))))
        headline_candidates = (
            e for e in candidates if e in self._with_headline and not self._is_bulk(e)
        )
        self._delete(filter(_is_likely_boilerplate, headline_candidates))

    def delete_templates(
        self, frequent: Collection[int], constant: Collection[int]
    ) -> None:
        """Delete template subtrees by digest, rolling back if no text would remain.

        Prose and elements inside the article or main content are matched against `constant`
        digests only, since `frequent` ones could be passages shared by several articles. All other
        elements are matched against `frequent`.
        """

        def is_template(element: Element) -> bool:
            may_be_content = element.tag in _PROSE_TAGS or element in self._in_content
            is_repeated = element.digest in (constant if may_be_content else frequent)
            return is_repeated and not self._is_bulk(element)

        snapshot = self._is_kept.copy(), self._offsets
        self._delete(filter(is_template, self._elements))
        if not self._offsets[-1]:
            self._is_kept, self._offsets = snapshot

    def main_text(self) -> str:
        """Return the remaining article text, one block per line, separated by blank lines."""
        return "\n\n".join(
            block for root in self._article_roots() for block in self._blocks(root)
        )

    def _article_roots(self) -> list[Element]:
        """Return the root elements of the main content.

        Prefers article elements other than teasers, then main elements, then the innermost
        container with a headline and most of the text, and finally the document root.
        """
        if articles := self._outermost(_is_article):
            min_size = (
                max(*map(self._size, articles), self._offsets[-1] / len(articles)) / 4
            )
            with_headline = [
                article for article in articles if article in self._with_headline
            ]
            if selected := with_headline or [
                a for a in articles if self._size(a) >= min_size
            ]:
                return selected
        containers = [e for e in self._elements if e.tag != "h1" and self._is_bulk(e)]
        return self._outermost(_is_main) or containers[-1:] or self._elements[:1]

    def _blocks(self, root: Element) -> Iterator[str]:
        remaining = (
            self._pieces[i] for i in range(root.start, root.end) if self._is_kept[i]
        )
        for is_break, pieces in groupby(remaining, lambda piece: piece is None):
            if not is_break and (block := " ".join("".join(pieces).split())):
                yield block

    def _menus(self, protected: Collection[Element]) -> Iterator[Element]:
        """Yield menus bottom-up, so their links do not inflate their ancestors' link density."""
        link_counts, link_sizes, removed_sizes = (
            [0] * len(self._elements) for _ in range(3)
        )
        for index in range(len(self._elements) - 1, 0, -1):
            element = self._elements[index]
            size = self._size(element) - removed_sizes[index]
            if size and element.tag == "a" and "href" in element.attributes:
                link_counts[index], link_sizes[index] = 1, size
            if (
                element.tag != "li"
                and element.tag in _PROSE_TAGS
                and element in self._in_content
            ):
                link_counts[index], link_sizes[index] = 0, 0
            is_dense = (
                link_counts[index] >= _MENU_MIN_LINKS
                and link_sizes[index] > _MENU_LINK_DENSITY * size
            )
            if is_dense and element.tag in BLOCK_TAGS and element not in protected:
                link_counts[index], link_sizes[index], removed_sizes[index] = (
                    0,
                    0,
                    self._size(element),
                )
                yield element
            for totals in link_counts, link_sizes, removed_sizes:
                totals[element.parent] += totals[index]

    def _size(self, element: Element) -> int:
        """Return the length of the element's remaining text, in characters."""
        return self._offsets[element.end] - self._offsets[element.start]

    def _is_bulk(self, element: Element) -> bool:
        """Return whether the element has a headline and over two thirds of the remaining text."""
        return (
            element in self._with_headline
            and 3 * self._size(element) > 2 * self._offsets[-1]
        )

    def _mark(self, elements: Iterable[Element], is_kept: bool) -> None:
        for element in _outermost_elements(elements):
            self._is_kept[element.start : element.end] = [is_kept] * (
                element.end - element.start
            )

    def _delete(self, elements: Iterable[Element]) -> None:
        self._mark(elements, False)
        remaining_sizes = (
            size * is_kept for size, is_kept in zip(self._sizes, self._is_kept)
        )
        self._offsets = list(accumulate(remaining_sizes, initial=0))

    def _outermost(self, predicate: Callable[[Element], bool]) -> list[Element]:
        return list(
            _outermost_elements(
                e for e in self._elements if predicate(e) and self._size(e)
            )
        )

    def _inside(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements that match `predicate` and all their descendants."""
        found = set()
        for element in self._elements[1:]:
            if self._elements[element.parent] in found or predicate(element):
                found.add(element)
        return found

    def _around(self, elements: Iterable[Element]) -> set[Element]:
        """Return the given elements and all their ancestors."""
        found = set()
        for element in elements:
            while element not in found:
                found.add(element)
                element = self._elements[element.parent]
        return found


def _outermost_elements(elements: Iterable[Element]) -> Iterator[Element]:
    last_end = 0
    for element in elements:
        if element.end > last_end:
            last_end = element.end
            yield element


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def _class_and_id_tokens(element: Element) -> set[str]:
    """Tokenize the class and id, except on headings, `html` and `body`, where they carry no signal."""
    if (
        not element.attributes
        or element.tag in HEADINGS
        or element.tag in ("html", "body")
    ):
        return set()
    names = " ".join(element.attributes.get(name, "") for name in ("class", "id"))
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    }


def _is_article_content(element: Element) -> bool:
    """Return whether headers at or below this element belong to the article, not the site."""
    has_article_token = not _class_and_id_tokens(element).isdisjoint(
        ("article", "entry", "post", "story")
    )
    return has_article_token or _is_article(element) or _is_main(element)


def _is_header(element: Element) -> bool:
    return element.tag == "header" or (
        element.tag == "div" and "header" in _class_and_id_tokens(element)
    )


def _is_boilerplate(element: Element) -> bool:
    attrs = element.attributes
    return (
        element.tag in _BOILERPLATE_TAGS
        or attrs.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )


def _is_likely_boilerplate(element: Element) -> bool:
    """Return whether the element is a form or has a boilerplate class or id token.

    These are weaker signals, since a form or misleadingly named element can wrap a whole page.
    """
    return element.tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(
        _class_and_id_tokens(element)
    )
