from datetime import datetime
from decimal import Decimal

import pytest

from reelshift.model import Layout
from reelshift.plans.migration.dumps import dump_layout, export_dump, load_dump
from reelshift.sources import Target, open_source
from reelshift.sources.dump import read_dump
from tests.support import assert_rows


@pytest.mark.parametrize("name", ["film", "address", "rental_customer", "payment"])
def test_round_trip_preserves_schema_and_values(spark, awkward_source, tmp_path, name):
    export_dump(spark, awkward_source, table=name, folder=tmp_path / "dump")
    original = open_source(spark, awkward_source)[name].select(
        *dump_layout(name).columns
    )
    loaded = load_dump(spark, tmp_path / "dump", table=name)
    assert loaded.dtypes == original.dtypes
    assert_rows(loaded, original)


def test_parses_postgres_dump_format(spark, tmp_path):
    columns = {
        "id": "bigint",
        "on": "boolean",
        "at": "timestamp_ntz",
        "price": "decimal(12,2)",
    }
    layout = Layout("things", ("id",), {**columns, "tags": "array<string>"})
    fields = [
        "1",
        "t",
        "2013-05-26 14:50:58.951",
        "0.99",
        r'{Trailers,"Cut, \\"Final\\"",NULL}',
    ]
    (tmp_path / "things.dat").write_text("\t".join(fields) + "\n")
    timestamp = datetime(2013, 5, 26, 14, 50, 58, 951_000)
    tags = ["Trailers", 'Cut, "Final"', None]
    df = read_dump(spark, tmp_path, layout).drop("record")
    assert_rows(df, [(1, True, timestamp, Decimal("0.99"), tags, None)])


def test_quarantines_malformed_records_with_rejection_reason(spark, tmp_path, target):
    # These records are deliberately malformed for the test.
    malformed = {
        b"x\t1\t1": "store_id is not of type bigint",
        b"2\t1.5\t1": "manager_staff_id is not of type bigint",
        b"3\t1\t": "address_id is not of type bigint",
        b"\\N\t1\t1": "store_id is missing",
        b"4\t1": "wrong number of fields",
        b"5\t1\t1\t1": "wrong number of fields",
        b"6\t\xff\t1": "not UTF-8",
    }
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "store.dat").write_bytes(
        b"\n".join([b"1\t\\N\t7", *malformed])
    )
    assert_rows(
        load_dump(spark, tmp_path / "dump", target, table="store"), [(1, None, 7)]
    )
    assert_rows(
        Target(spark, target)["rejected_dumped_store"].read(), list(malformed.items())
    )


def test_flags_malformed_arrays(spark, tmp_path):
    # These array literals are deliberately malformed for the test.
    (tmp_path / "lists.dat").write_text('{"open}\n{a,}\nbare\n{{a}}\n{"a""b"}\n')
    df = read_dump(spark, tmp_path, Layout("lists", (), {"tags": "array<string>"}))
    assert_rows(df.select("problem"), [("tags is not of type array<string>",)] * 5)
