"""WARC archives round-trip exactly and their index matches a plain sort. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelshift.llm.capture_index import index_captures, merge_sorted_runs
from reelshift.llm.jobs import archive_pages
from reelshift.llm.warc import read_archives, read_record, write_archives
from reelshift.llm.warc_format import (
    Capture,
    format_record,
    iter_gzip_members,
    parse_record,
)
from tests.llm.support import EDGE_CASE_TEXTS, pages, generate_prose
from tests.support import assert_rows


def expected_records(rows, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        original_id = min(
            (n for n, other in payloads if other == payload and n is not None),
            default=None,
        )
        is_revisit = original_id != page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_reference


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_sorted_runs([iter(sorted(run)) for run in runs])) == sorted(
        sum(runs, [])
    )


def test_deduplicates_identical_payloads(spark, tmp_path, no_broadcasts):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_prose(0, 300_000),
        *["hot"] * 30,
        *EDGE_CASE_TEXTS,
    ]
    urls = [
        None,
        "",
        "https://example.org/é \r\nWARC-Type: revisit",
        "https://example.org/",
    ]
    rows = [(20 - n, urls[n % 4], html) for n, html in enumerate(htmls)]
    rows += [rows[-1], rows[0], (None, None, "hot"), (None, None, "alone")]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    records = archive_pages(spark, tmp_path)
    assert_rows(records.select(records.columns[:5]), list(expected_records(rows)))


def test_index_sorts_captures_across_runs_and_locates_payloads(spark, tmp_path):
    url_keys = {
        "https://www.Example.org/hot?b=1&a=2#top": "org,example)/hot?a=2&b=1",
        "http://example.org:80/hot?a=2&b=1": "org,example)/hot?a=2&b=1",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "https://example.com/A": "com,example)/a",
        None: "",
    }
    rows = [(n, list(url_keys)[n % 5], "x" * (n % 40)) for n in range(200)]
    captured_at = F.timestamp_seconds(F.nullif(F.col("page_id") * 7 % 59, F.lit(0)))
    pages_df = pages(spark, rows).repartition(5, "page_id")
    manifest = write_archives(
        pages_df, tmp_path, captured_at=captured_at, min_revisit_bytes=10
    )
    index = (
        index_captures(read_archives(manifest), range_rows=30)
        .orderBy("position")
        .collect()
    )

    expected_order = sorted(
        (url_keys[url], f"1970-01-01T00:00:{n * 7 % 59:02}Z", n) for n, url, _ in rows
    )
    assert [
        (row.url_key, row.captured_at, row.page_id) for row in index
    ] == expected_order
    totals = Counter(row.url_key for row in index)
    running_counts = Counter()
    records = list(expected_records(rows, 10))
    for position, row in enumerate(index, 1):
        running_counts[row.url_key] += 1
        assert row[-3:] == (position, running_counts[row.url_key], totals[row.url_key])
        assert (row.record_type, row.refers_to) == records[row.page_id][3:]
        fetched = read_record(row.archive, row.offset, row.length)
        _, url, html = rows[row.page_id]
        assert fetched["url"] == url
        assert fetched["payload"] == (html.encode() if row.refers_to is None else None)

    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(tmp_path).glob("*.gz")
    )
    assert warc_bytes.count(b"WARC/1.1\r\n") == 200
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_archives(pages_df, tmp_path)


def test_detects_truncated_and_corrupt_records():
    # The record is deliberately truncated and corrupted for the test.
    capture = Capture(1, "https://example.org/", "2025-01-01T00:00:00Z")
    member = format_record(capture, b"body", None)
    with pytest.raises(ValueError, match="ends inside"):
        list(iter_gzip_members(io.BytesIO(member + member[:-5])))
    with pytest.raises(ValueError, match="damaged"):
        parse_record(gzip.decompress(member).replace(b"body", b"bode"))
    with pytest.raises(ValueError, match="whole"):
        parse_record(gzip.decompress(member)[:-1])


def test_empty_input_returns_empty_index(spark, tmp_path):
    assert (
        index_captures(
            read_archives(write_archives(pages(spark, []), tmp_path))
        ).collect()
        == []
    )
