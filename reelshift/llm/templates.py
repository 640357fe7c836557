"""Extract the main text of web pages by removing site templates and other boilerplate.

The first pass hashes each page's subtrees and counts them per host. The second pass removes those
that recur across the host's pages. Counting cannot detect boilerplate that varies by page, such as
adverts and reader comments, or any boilerplate on hosts with few pages, so the rules in `article`
are also applied. Pages are parsed twice, which is cheaper than storing and shuffling their trees.
"""

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshift.llm.article import Page
from reelshift.llm.staging import stage
from reelshift.llm.urls import extract_host
from reelshift.llm.words import map_texts, sanitise_text
from reelshift.operators.skew import lookup_join
from reelshift.scratch import drop_scratch_tables


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a subtree as a template.

    The subtree must appear on at least `min_pages` and a minimum share of its host's pages. That
    share is `frequent_share` for containers around the article, and `constant_share` for paragraphs
    and anything inside the article. Pages with the same main text count once.
    """

    min_pages: int = 3
    frequent_share: float = 0.1
    constant_share: float = 0.8


def find_templates(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the `frequent` and `constant` subtree digests for each `host` that has templates.

    Regardless of host size, each list is bounded by the host's mean number of subtrees per page
    divided by `frequent_share`.
    """
    fingerprint = map_texts(
        _fingerprint_pages, "html", "struct<content: binary, digests: array<long>>"
    )
    subtree_counts = stage(
        pages.select(extract_host("url").alias("host"), "html")
        .filter("host <> ''")
        .select("host", fingerprint.alias("page"))
        .select("host", "page.content", F.explode("page.digests").alias("digest"))
        .groupBy("host", "digest")
        .agg(F.count_distinct("content").alias("pages"))
        .filter(F.col("pages") >= rules.min_pages)
    )
    host_totals = subtree_counts.filter("digest IS NULL").select(
        "host", F.col("pages").alias("host_pages")
    )
    page_share = F.col("pages") / F.col("host_pages")
    constant_digest = F.when(page_share >= rules.constant_share, F.col("digest"))
    templates = stage(
        lookup_join(subtree_counts, host_totals, "host")
        .filter(page_share >= rules.frequent_share)
        .groupBy("host")
        .agg(
            F.collect_list("digest").alias("frequent"),
            F.collect_list(constant_digest).alias("constant"),
        )
        .filter(F.size("frequent") > 0)
    )
    drop_scratch_tables(subtree_counts)
    return templates


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the `page_id`, `url`, main `text` and its length `n_chars` for each row of `pages`.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and reader comments. Character references are decoded, whitespace within a block is
    collapsed to a single space, and blocks are separated by a blank line.

    Null HTML and pages without an article produce empty text. A page whose URL is null or has no
    host is excluded from template matching. Rows with null or duplicate ids are preserved, and
    other columns are ignored.
    """

    @F.arrow_udf("string")
    def extract(
        htmls: pa.Array, frequent_digests: pa.Array, constant_digests: pa.Array
    ) -> pa.Array:
        texts = []
        for html, *digest_lists in zip(htmls, frequent_digests, constant_digests):
            page = Page(html.as_py())
            page.delete_furniture()
            page.delete_templates(
                *(set(digests.as_py() or ()) for digests in digest_lists)
            )
            texts.append(page.main_text())
        return pa.array(texts, pa.string())

    pages_with_host = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    return (
        lookup_join(pages_with_host, find_templates(pages, rules), "host", "left")
        .select(
            "page_id",
            "url",
            extract(sanitise_text("html"), "frequent", "constant").alias("text"),
        )
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def _fingerprint_pages(htmls: pa.Array) -> pa.Array:
    """Return each page's main text hash and subtree digests.

    Each digest list starts with a null sentinel for the page itself, used to count pages per host.
    """
    content_hashes, digests = [], []
    for html in htmls:
        page = Page(html.as_py())
        digests.append([None, *page.subtree_digests()])
        page.delete_furniture()
        content_hashes.append(xxhash.xxh3_64_digest(page.main_text().encode()))
    fields = pa.array(content_hashes, pa.binary()), pa.array(
        digests, pa.list_(pa.int64())
    )
    return pa.StructArray.from_arrays(fields, ["content", "digests"])
