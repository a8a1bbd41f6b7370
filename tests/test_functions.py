"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import UTC, datetime, time
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct

from tests.made_up import at, table
from tillbook.functions.clock import hour_start, month_of, seconds_between, wall_clock
from tillbook.functions.money import percent_of, whole_units
from tillbook.functions.text import (
    cursor_time,
    classify_cursor,
    plain_card_number,
    status_label,
)
from tillbook.operators.purchases import filter_by_time_of_day
from tillbook.rules import TierRule
from tillbook.schemas import CODE, MONEY, TEXT, TIMESTAMP_NTZ, make_schema


def evaluate(spark, func, data_type, values) -> list:
    df = table(spark, make_schema(value=data_type), *[(value,) for value in values])
    return [row[0] for row in df.select(func(col("value"))).collect()]


def test_whole_units_truncates_toward_zero_beyond_64_bits(spark):
    truncated = evaluate(
        spark, whole_units, MONEY, ["10.9", "-10.9", "-0.5", f"{10**25}.99999", None]
    )
    assert truncated == [10, -10, 0, 10**25, None]


def test_percent_of_rounds_only_once(spark):
    actual = evaluate(
        spark,
        lambda amount: percent_of(amount, 5),
        MONEY,
        ["0.09999", "0.1", "-0.1", "100"],
    )
    assert actual == [0, Decimal("0.01"), Decimal("-0.01"), 5]


def test_time_functions_ignore_dst_gap(spark):
    in_dst_gap = ["03-10 02:30:15.5"]
    assert evaluate(spark, hour_start, TIMESTAMP_NTZ, in_dst_gap) == [at("03-10 02:00")]
    assert evaluate(spark, month_of, TIMESTAMP_NTZ, in_dst_gap) == [at("03-01").date()]
    elapsed = evaluate(
        spark,
        lambda start: seconds_between(start, wall_clock(at("03-10 03:30"))),
        TIMESTAMP_NTZ,
        in_dst_gap,
    )
    assert elapsed == [Decimal("3584.5")]


def test_wall_clock_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        wall_clock(datetime(2024, 1, 1, tzinfo=UTC))


@pytest.mark.parametrize(
    ("start", "end", "kept"),
    [
        (9, 17, ["09:00", "12:00", "17:00"]),
        (22, 6, ["00:00", "06:00", "22:00"]),
        (
            8,
            8,
            ["00:00", "06:00", "09:00", "12:00", "17:00", "17:00:00.000001", "22:00"],
        ),
    ],
)
def test_time_of_day_filter_is_inclusive_and_wraps_past_midnight(
    spark, start, end, kept
):
    time_strings = [
        "00:00",
        "06:00",
        "09:00",
        "12:00",
        "17:00",
        "17:00:00.000001",
        "22:00",
    ]
    df = table(
        spark,
        make_schema(sold=TIMESTAMP_NTZ),
        (None,),
        *[(f"1969-01-02 {time_str}",) for time_str in time_strings],
    )
    filtered_rows = filter_by_time_of_day(df, "sold", time(start), time(end)).collect()
    assert [row.sold.time() for row in filtered_rows] == [
        time.fromisoformat(time_str) for time_str in kept
    ]


def test_cursor_strings_are_classified_and_parsed(spark):
    # The malformed strings are synthetic test data.
    expected = {
        "2024-01-02,03:04:05": ("valid", at("01-02 03:04:05")),
        "  2024-01-02 03:04:05 ": ("valid", at("01-02 03:04:05")),
        "0002-01-01 00:00:00": ("valid", datetime(2, 1, 1)),
        "0001-01-01,00:00:00": ("never", None),
        "0000-00-00 00:00:00": ("never", None),
        "0000-01-01 00:00:00": ("invalid", None),
        "2023-02-29 00:00:00": ("invalid", None),
        "2024-01-02 23:59:60": ("invalid", None),
        "2024-01-02 03:04:05\n": ("invalid", None),
        "2024-01-02": ("invalid", None),
        "": ("invalid", None),
        None: (None, None),
    }
    parsed = evaluate(
        spark,
        lambda text: struct(classify_cursor(text), cursor_time(text)),
        TEXT,
        expected,
    )
    assert dict(zip(expected, map(tuple, parsed))) == expected


def test_card_number_normalization_keeps_homoglyphs_distinct(spark):
    # The card numbers are synthetic test data.
    normalized = evaluate(
        spark, plain_card_number, TEXT, [" \t00km-10 ", "км-10", "000", "0 1", "1\n"]
    )
    assert normalized == ["KM-10", "км-10", "", " 1", "1\n"]


def test_status_labels(spark):
    assert evaluate(spark, status_label, CODE, [4, 0, -1, None]) == [
        "4 [connection error]",
        "0 [inactive]",
        "-1 [unknown]",
        None,
    ]


@pytest.mark.parametrize(
    "arguments", [{"percent": 101}, {"threshold": -1}, {"threshold": Decimal("NaN")}]
)
def test_tier_rule_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        TierRule(**arguments)
