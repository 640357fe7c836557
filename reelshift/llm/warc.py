"""Write pages to WARC archives with payload deduplication, and read archives back.

Tasks open files directly through Arrow, so a folder can be on a shared disk, on HDFS or in an
object store. Each task attempt writes to a unique file, and an archive is committed only once the
manifest lists it. A lost executor can therefore leave an orphaned file, but no duplicate records.
"""

import gzip
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelshift.llm.staging import stage
from reelshift.llm.warc_format import (
    Capture,
    format_record,
    iter_gzip_members,
    parse_record,
)
from reelshift.operators.skew import lookup_join
from reelshift.scratch import drop_scratch_tables

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: Column | datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per row of `pages`, with its UTF-8 encoded `html` as the payload.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest `page_id`
    becomes a response record and the rest become revisit records. `captured_at` is a datetime or a
    timestamp column. Returns the manifest, which is also saved in `folder` and lists each `archive`
    with its number of `records`. Fails if the folder already has a manifest.

    Null html becomes an empty payload, a null timestamp becomes the Unix epoch, and a null or empty
    url reads back as null. Revisit records never refer to a row with a null id, and all rows tied
    for the smallest id become responses. Other columns are ignored.
    """
    folder = str(folder).rstrip("/")
    timestamp = F.coalesce(
        F.lit(captured_at).cast("timestamp"), F.timestamp_seconds(F.lit(0))
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    utc_timestamp = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        F.date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"),
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payload_hash = F.unhex(F.sha2(payload, 256))
    records = pages.select(
        capture.alias("capture"), payload.alias("payload"), payload_hash.alias("key")
    )
    original_capture = F.min(
        F.when(F.col("capture.page_id").isNotNull(), F.col("capture"))
    )
    originals = stage(
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(original_capture.alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("capture.page_id"))
    manifest = (
        lookup_join(records, originals, "key", "left")
        .select(
            "capture",
            "payload",
            F.when(is_revisit, F.col("original")).alias("original"),
        )
        .mapInArrow(
            lambda batches: _write_archive(folder, batches),
            "archive string, records long",
        )
    )
    manifest.write.parquet(f"{folder}/manifest")
    drop_scratch_tables(originals)
    return pages.sparkSession.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, *, with_payload: bool = False) -> DataFrame:
    """Read the response and revisit records of each listed `archive`, failing on corrupt records.

    Returns `page_id`, `url`, `captured_at`, `record_type`, the page id that a revisit `refers_to`,
    the full payload's `payload_bytes` and base32 SHA-1 `payload_digest`, and the record's location
    as `archive`, `offset` and `length`. `with_payload` adds the `payload` of responses.
    """
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _RECORD_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield from _read_archive(row["archive"], schema)

    archives = manifest.select("archive")
    repartitioned = archives.repartitionByRange(max(archives.count(), 1), "archive")
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(schema))


def read_record(archive: str, offset: int, length: int) -> dict | None:
    """Read one record, including its payload, at the offset and length given by an index."""
    filesystem, path = FileSystem.from_uri(archive)
    with filesystem.open_input_file(path) as stream:
        return parse_record(gzip.decompress(stream.read_at(length, offset)))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _write_archive(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = _rows(batches)
    if (first_row := next(rows, None)) is None:
        return
    filename = f"{uuid.uuid4().hex}.warc.gz"
    record_count = 0
    filesystem, path = FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(
        f"{path}/{filename}", None, buffer_size=1 << 20
    ) as stream:
        for row in chain([first_row], rows):
            original = row["original"] and Capture(**row["original"])
            stream.write(
                format_record(Capture(**row["capture"]), row["payload"], original)
            )
            record_count += 1
    yield pa.record_batch(
        {"archive": [f"{folder}/{filename}"], "records": [record_count]}
    )


def _read_archive(archive: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    filesystem, path = FileSystem.from_uri(archive)
    rows, buffered_bytes = [], 0
    with filesystem.open_input_stream(path, None, buffer_size=1 << 20) as stream:
        for offset, length, content in iter_gzip_members(stream):
            if record := parse_record(content):
                rows.append(
                    record | {"archive": archive, "offset": offset, "length": length}
                )
                buffered_bytes += len(content)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
