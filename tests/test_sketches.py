"""Tests that sketch estimates stay within their stated error bounds."""

import bisect
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, sha2

from claimledger.plans.catalog import discover_jobs, load_sql
from claimledger.reports import sketches
from tests.helpers import by, claim, make_df, collect_rows, run_sql, read_stored_rows
from tests.odd_tables import write_edge_case_tables

JOBS = discover_jobs()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=4)


def test_monthly_distinct_counts_are_within_tolerance(spark, folder):
    claims = [
        {**row, "month": f"{row['ingested_time']:%Y-%m}"}
        for row in run_sql(folder, load_sql("captured_claims"))
    ]
    estimates = by(JOBS["approx_monthly_distincts"](spark, folder), "month")
    assert set(estimates) == {row["month"] for row in claims}
    for month, estimate in estimates.items():
        for name, column in {"claimants": "claimant", "policies": "reference"}.items():
            monthly_values = {
                row[column] for row in claims if row["month"] == month
            } - {None}
            cumulative_values = {
                row[column] for row in claims if row["month"] <= month
            } - {None}
            assert estimate[name] == pytest.approx(len(monthly_values), rel=0.05, abs=2)
            assert estimate[f"{name}_to_date"] == pytest.approx(
                len(cumulative_values), rel=0.05, abs=2
            )


def test_overlapping_loads_are_not_counted_twice(spark, tmp_path):
    for names in (["Ane", "Bo"], [" bo", "Cy", None]):
        batch_df = make_df(
            spark,
            "claim_fields",
            [claim(1, claimant_name=name, reference_no=None) for name in names],
        )
        sketches_df = sketches.store_monthly_sketches(batch_df, str(tmp_path))
    assert by(
        sketches.estimate_monthly_distinct_counts(sketches_df),
        "month",
        "claimants",
        "policies",
    ) == {"2026-03": (3, 0)}


def test_amount_quantiles_are_within_rank_tolerance(spark, folder):
    amounts_by_type = {}
    sorted_query = (
        load_sql("lenient_verdicts") + " WHERE origin = 'fields' ORDER BY claim_amount"
    )
    for row in run_sql(folder, sorted_query):
        if row["claim_amount"] is not None:
            amounts_by_type.setdefault(row["policy_type_db"] or "Unknown", []).append(
                row["claim_amount"]
            )
    rows = collect_rows(JOBS["approx_amount_quantiles"](spark, folder))
    assert Counter(row["policy_type"] for row in rows) == dict.fromkeys(
        amounts_by_type, 5
    )
    for row in rows:
        amounts = amounts_by_type[row["policy_type"]]
        min_rank = bisect.bisect_left(amounts, row["amount"]) + 1
        max_rank = bisect.bisect_right(amounts, row["amount"])
        tolerance = len(amounts) / 2000 + 1
        assert row["claims"] == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(amounts) * row["percent"] / 100
            <= max_rank + tolerance
        )


def test_busiest_policies_match_exact_counts(spark, folder):
    reference_counts = Counter(
        (row["reference_no"] or "").strip().upper()
        for row in read_stored_rows(folder, "claim_fields")
    )
    del reference_counts[""]
    total = reference_counts.total()
    busiest_df = JOBS["approx_busiest_policies"](spark, folder)
    assert by(busiest_df, "reference_no", "estimated_rows", "total_rows") == {
        reference: (count, total)
        for reference, count in reference_counts.items()
        if count >= 0.0035 * total
    }


@pytest.mark.parametrize("busy_rows", ["id < 800", "id >= 199200", "id % 250 = 0"])
def test_finds_frequent_reference_regardless_of_row_order(spark, busy_rows):
    claims_df = spark.range(200_000).selectExpr(
        f"IF({busy_rows}, 'BUSY', string(id)) AS reference_no"
    )
    assert by(
        sketches.find_frequent_references(claims_df), "reference_no", "estimated_rows"
    ) == {"BUSY": 800}


def test_history_screen_has_no_false_negatives_and_bounded_false_positives(
    spark, folder
):
    silver_rows = run_sql(
        folder,
        f"SELECT origin, surrogate_key FROM ({load_sql('strict_silver')}) WHERE key_text <> '||||||'",
    )
    history_keys, new_keys = (
        {row["surrogate_key"] for row in silver_rows if row["origin"] == origin}
        for origin in ("fields", "texts")
    )
    screened = by(
        JOBS["approx_history_screen"](spark, folder),
        "submission_id",
        "surrogate_key",
        "maybe_seen",
    )
    candidate_keys = {key for key, maybe_seen in screened.values() if maybe_seen}
    assert new_keys & history_keys <= candidate_keys <= new_keys
    assert len(candidate_keys - history_keys) <= 0.01 * len(new_keys - history_keys) + 5


def test_stored_bloom_filter_uses_under_three_bytes_per_key(spark, tmp_path):
    keys_df = spark.range(100_000).select(
        sha2(col("id").cast("string"), 256).alias("surrogate_key")
    )
    sketches.store_bloom_filter(keys_df, f"{tmp_path}/filter")
    assert (
        sum(file.stat().st_size for file in Path(tmp_path, "filter").glob("*.parquet"))
        < 3 * 100_000
    )
