"""Check that column expressions match their plain Python equivalents."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from claimledger.functions import money, text, times
from tests.helpers import by

HYPOTHESIS_SETTINGS = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)


def evaluate(spark, column_fn, values: list) -> list:
    df = spark.createDataFrame(
        pa.table({"number": range(len(values)), "value": values})
    )
    results = by(df.withColumn("value", column_fn(col("value"))), "number", "value")
    return [results[index] for index in range(len(values))]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("abZéØñ '-.\t\n7", max_size=12), min_size=20))
def test_title_case_and_strip(spark, names):
    assert evaluate(spark, text.title_case, names) == [name.title() for name in names]
    assert evaluate(spark, text.strip, names) == [name.strip() for name in names]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.decimals(-(10**12), 10**12, places=3).map(float), min_size=20))
def test_formats_amounts(spark, amounts):
    amounts = [amount + 0.0 for amount in amounts] + [
        1e7,
        1.25e7,
        12345678.9,
        1e-4,
        1.05e-5,
        1e22,
        2.675,
    ]
    formatted = [f"{Decimal(repr(amount)):f}" for amount in amounts]
    assert evaluate(spark, money.plain_decimal, amounts) == [
        s if "." in s else s + ".0" for s in formatted
    ]
    assert evaluate(spark, money.dollars, amounts) == [
        f"${amount:,.2f}" for amount in amounts
    ]


def test_fold_accents(spark):
    assert evaluate(spark, text.fold_accents, ["Éskéñ Øland Łüï"]) == [
        "esken oland lui"
    ]


def test_formats_timestamps_in_utc_during_session_dst_gap(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 5, 120, UTC),
        datetime(2025, 1, 1, tzinfo=UTC),
    ]
    for column_fn, pattern in {
        times.utc_month: "%Y-%m",
        times.utc_minute: "%Y-%m-%d %H:%M",
        times.utc_second: "%Y-%m-%d %H:%M:%S",
        times.utc_stamp: "%Y%m%d_%H%M%S_%f",
    }.items():
        assert evaluate(spark, column_fn, timestamps) == [
            ts.strftime(pattern) for ts in timestamps
        ]


def test_parses_dates(spark):
    dates = {
        "2024-02-29": date(2024, 2, 29),
        "27/03/2025": date(2025, 3, 27),
        "0001-01-01": date(1, 1, 1),
    }
    dates |= dict.fromkeys(
        ["2025-02-29", "2025-3-7", "0000-01-01", "03/27/2025", "2025-03-27\n", "27", ""]
    )
    assert evaluate(spark, times.iso_or_slash_date, list(dates)) == list(dates.values())


def test_parses_timestamps(spark):
    timestamps = {
        "2025-03-09T02:30:05.000120": datetime(2025, 3, 9, 2, 30, 5, 120, UTC),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "2025-03-09T02:30:00+02:00": datetime(2025, 3, 9, 0, 30, tzinfo=UTC),
        "2025-03-09": datetime(2025, 3, 9, tzinfo=UTC),
    }
    timestamps |= dict.fromkeys(["2025-13-01T00:00:00", "now", "2025", "02:30:00", ""])
    assert evaluate(spark, times.iso_instant, list(timestamps)) == list(
        timestamps.values()
    )
