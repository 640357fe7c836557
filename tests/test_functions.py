import random
import struct
import uuid
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from reelshift.functions.ids import exceeds_int32, id_to_uuid, uuid_to_id
from reelshift.functions.money import format_money, round_trip_float32
from reelshift.functions.text import (
    active_code_label,
    fixed_width_record,
    active_flag_label,
    full_name_null_as_empty,
    full_name_or_null,
)
from reelshift.functions.times import (
    format_month,
    truncate_to_hour,
    truncate_to_millisecond,
)
from tests.support import settings


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def apply(request, spark):
    """Evaluate an expression over a column `x` of the given type and values."""

    def evaluate(expression, data_type, values):
        df = spark.createDataFrame(
            [(value,) for value in values], f"x {data_type}"
        ).coalesce(1)
        return [row[0] for row in df.select(expression).collect()]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def test_uuid_conversion_preserves_id_value(apply):
    ids = [0, 107, 255, 2**48 - 1, 2**48, 2**63 - 1]
    uuids = [str(uuid.UUID(int=value)) for value in ids]
    assert apply(id_to_uuid("x"), "bigint", [*ids, -1, None]) == [*uuids, None, None]
    too_large = [str(uuid.UUID(int=2**63)), str(uuid.UUID(int=2**64 + 1))]
    assert apply(uuid_to_id("x"), "string", uuids + too_large) == [*ids, None, None]


def test_int32_limits_are_inclusive(apply):
    values = [-(2**31) - 1, -(2**31), 2**31 - 1, 2**31]
    assert apply(exceeds_int32("x"), "bigint", values) == [True, False, False, True]


def test_format_money_uses_plain_decimal_notation(apply):
    expected = ["0.00", "-0.05", "1234567.80", "99999999999999999999.99"]
    assert apply(format_money("x"), "decimal(22,2)", map(Decimal, expected)) == expected


def test_float32_round_trip_rounds_exact_binary_value(apply):
    rng = random.Random(1)
    cents = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(1, 13)
        for _ in range(80)
    ]
    rounding_ties = [
        Decimal("1048576.13"),
        Decimal("-1048576.13"),
        Decimal("2097151.37"),
    ]
    amounts = [Decimal(value).scaleb(-2) for value in cents] + rounding_ties
    floats = [
        struct.unpack("f", struct.pack("f", float(amount)))[0] for amount in amounts
    ]
    expected = [
        Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP) for value in floats
    ]
    assert apply(round_trip_float32("x"), "decimal(12,2)", amounts) == expected


def test_time_functions_handle_dst_gap_and_pre_epoch_timestamps(apply):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 1, 123_999),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    assert apply(truncate_to_millisecond("x"), "timestamp_ntz", timestamps) == [
        datetime(2024, 3, 10, 2, 30, 1, 123_000),
        datetime(1969, 12, 31, 23, 59, 59, 999_000),
    ]
    hours = [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]
    assert apply(truncate_to_hour("x"), "timestamp_ntz", timestamps) == hours
    assert apply(format_month("x"), "timestamp_ntz", [*timestamps, None]) == [
        "2024-03",
        "1969-12",
        None,
    ]


def test_full_name_null_handling(apply):
    data_type = "struct<a:string,b:string>"
    name_parts = [("Ann", "Lee"), ("Ann", None), (None, None)]
    assert apply(full_name_or_null("x.a", "x.b"), data_type, name_parts) == [
        "Ann Lee",
        None,
        None,
    ]
    assert apply(full_name_null_as_empty("x.a", "x.b"), data_type, name_parts) == [
        "Ann Lee",
        "Ann ",
        " ",
    ]


def test_status_labels(apply):
    assert apply(active_flag_label("x"), "boolean", [True, False, None]) == [
        "active",
        "",
        "",
    ]
    assert apply(active_code_label("x"), "int", [1, 0, 2, None]) == [
        "active",
        "inactive",
        None,
        None,
    ]


def test_fixed_width_pads_by_code_point_without_truncating(apply):
    values = [None, "\U0001f3ac", "a\r\nb", "much too long"]
    expected = ["     ", "\U0001f3ac    ", "a  b ", "much too long"]
    assert apply(fixed_width_record({"x": 5}), "string", values) == expected
