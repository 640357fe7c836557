"""URL allowlist and blocklist rules, with blocks propagated to all aliases of a blocked URL.

Redirects and canonical links indicate that two URLs serve the same content. Their connected
components form the alias classes, so moving or mirroring content does not bypass a block.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshift.llm.components import connected_components
from reelshift.llm.markup import attributes, tokens, unescape
from reelshift.llm.urls import ascii_lower, extract_host, normalise_url, extract_path
from reelshift.llm.words import sanitise_text
from reelshift.operators.frames import union_by_name
from reelshift.operators.skew import lookup_join
from reelshift.scratch import drop_scratch_tables, materialize

_REFRESH_TARGET_PATTERN = re.compile(
    r"""[\s\d.]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)

# Maximum number of labels in a domain name, and therefore in a rule's host.
_MAX_LABELS = 127


def build_rule_table(
    spark: SparkSession, *, block: Iterable[str] = (), allow: Iterable[str] = ()
) -> DataFrame:
    """Rules written like `example.com/de/`, or just `example.com`, as a table for `judge_urls`."""
    rules = [(rule, "block") for rule in block] + [(rule, "allow") for rule in allow]
    rows = [
        (*re.match("(?s)([^/]*)(.*)", rule).groups(), verdict)
        for rule, verdict in rules
    ]
    names = "host", "path", "verdict"
    columns = [
        pa.array([row[index] for row in rows], pa.string())
        for index in range(len(names))
    ]
    return spark.createDataFrame(pa.table(columns, names))


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract the `source` and `target` URL of each canonical link and meta refresh in `pages`."""

    @F.arrow_udf("array<string>")
    def extract_targets(urls: pa.Array, htmls: pa.Array) -> pa.Array:
        targets = [
            list(_extract_alias_targets(url.as_py(), html.as_py()))
            for url, html in zip(urls, htmls)
        ]
        return pa.array(targets, pa.list_(pa.string()))

    candidates = pages.filter(
        F.col("html").rlike("(?i)canonical|refresh") & (extract_host("url") != "")
    )
    target = F.explode(extract_targets(sanitise_text("url"), sanitise_text("html")))
    return candidates.select(F.col("url").alias("source"), target.alias("target"))


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate the `url` of each row in `pages` against `rules` (`host`, `path`, `verdict`).

    A rule matches URLs on its host or any subdomain by path prefix. The longest match takes
    precedence, and ties resolve to `allow`. A matched URL always gets its rule's verdict, so an
    explicit allow overrides a propagated block. An unmatched URL is blocked if a rule blocks any of
    its aliases, even one that was never crawled, and allowed otherwise. Aliases come from URLs with
    the same normalised form, the links in the pages' `html`, and the `source` and `target` of any
    `redirects` recorded by the crawler.

    Returns `page_id`, `host`, `path`, the matching `rule` or null, the `verdict`, the source rule
    of a propagated block as `inherited_rule`, and the smallest alias as `alias_class`. A URL that
    is null or lacks `://` has an empty host and path and no aliases, and is allowed. Null html has
    no links, null and duplicate ids pass through, and other columns are ignored.
    """
    redirect_links = [] if redirects is None else [redirects.select("source", "target")]
    links = materialize(union_by_name([extract_alias_links(pages), *redirect_links]))
    page_urls = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    link_urls = links.select(F.explode(F.array("source", "target")).alias("url"))
    urls = union_by_name([page_urls.select("url"), link_urls]).distinct()
    urls_with_rules = materialize(
        _match_rules(urls, rules).withColumn("node", normalise_url("url"))
    )

    aliases = connected_components(
        links.select(normalise_url("source"), normalise_url("target"))
    )
    urls_with_classes = materialize(
        lookup_join(urls_with_rules, aliases, "node", "left")
        .withColumn("alias_class", F.coalesce("component", "node"))
        .drop("component", "node")
    )
    drop_scratch_tables(links, urls_with_rules, aliases)
    blocked_classes = (
        urls_with_classes.filter("ruled = 'block'")
        .groupBy("alias_class")
        .agg(F.min("rule").alias("blocker"))
    )
    inherited_rule = F.when(F.col("rule").isNull(), F.col("blocker"))
    fallback_verdict = F.when(inherited_rule.isNull(), "allow").otherwise("block")
    return lookup_join(
        page_urls,
        lookup_join(urls_with_classes, blocked_classes, "alias_class", "left"),
        "url",
    ).select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        F.coalesce("ruled", fallback_verdict).alias("verdict"),
        inherited_rule.alias("inherited_rule"),
        "alias_class",
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule`, if any, and its verdict as `ruled` to each distinct `url`.

    Uses two joins on unique keys: first to each domain's rule prefix lengths, then to the prefixes
    themselves. This avoids pairwise comparison, even with a large rule set or many rules per host.
    """
    deduplicated_rules = (
        rules.filter("host <> '' AND verdict IN ('allow', 'block')")
        .groupBy(
            ascii_lower("host").alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        )
        .agg(F.min("verdict").alias("ruled"))
    )
    prefix_lengths = deduplicated_rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(_MAX_LABELS))
    )
    domains = (
        urls.withColumn("host", extract_host("url"))
        .withColumn("depth", F.explode(depths))
        .selectExpr("url", "substring_index(host, '.', -depth) AS domain")
    )
    prefixes = (
        lookup_join(domains, prefix_lengths, "domain")
        .withColumn("length", F.explode("lengths"))
        .select(
            "url",
            "domain",
            F.left(extract_path("url"), F.col("length")).alias("prefix"),
        )
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("ruled") == "allow", rule.alias("rule"), "ruled"
    )
    matches = lookup_join(prefixes, deduplicated_rules, ["domain", "prefix"])
    best_matches = matches.groupBy("url").agg(F.max(precedence).alias("won"))
    return urls.join(best_matches, "url", "left").select("url", "won.rule", "won.ruled")


def _extract_alias_targets(url: str, html: str) -> Iterator[str]:
    for token_type, tag, source in tokens(html):
        if token_type != "start" or tag not in ("base", "link", "meta"):
            continue
        attrs = {
            name: unescape(value).strip() for name, value in attributes(source).items()
        }
        with suppress(ValueError):
            if tag == "base":
                url = urljoin(url, attrs.get("href", ""))
            elif "canonical" in attrs.get("rel", "").lower().split() and attrs.get(
                "href"
            ):
                yield urljoin(url, attrs["href"])
            elif attrs.get("http-equiv", "").lower() == "refresh":
                if target := _REFRESH_TARGET_PATTERN.match(attrs.get("content", "")):
                    yield urljoin(url, target[1].strip())
