"""Jobs that accept a bounded error in exchange for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from claimledger.operators.fields import build_silver_records
from claimledger.plans.inputs import claim_texts, read_keyed_claims, read_policy_master
from claimledger.reports import sketches
from claimledger.scale.keyed import deduplicate_by_id
from claimledger.session import scratch_folder
from claimledger.sources.tables import read_table


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct claimant and policy counts with about 1% error.

    Returns one row per month, with monthly and cumulative counts. Each month's HyperLogLog sketch
    is stored, so cumulative counts never require rescanning historical claims.
    """
    claims = read_table(spark, data_dir, "claim_fields")
    folder = scratch_folder(spark, "sketches")
    return sketches.estimate_monthly_distinct_counts(
        sketches.store_monthly_sketches(claims, folder)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate claim amount percentiles for underwriters.

    Returns one row per policy type and percentile (25, 50, 75, 90, 99), with at most 0.05% rank error.
    """
    claims = read_table(spark, data_dir, "claim_fields")
    return sketches.estimate_amount_quantiles(
        claims, read_policy_master(spark, data_dir)
    )


def approx_busiest_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently referenced policies without counting every key.

    Returns one row per reference that accounts for at least 0.35% of all rows, including redeliveries.
    """
    return sketches.find_frequent_references(
        read_table(spark, data_dir, "claim_fields")
    )


def approx_history_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule out most new documents as duplicates without a lookup in the claim history.

    Stores a Bloom filter of the keys in `claim_fields`. Returns one row per submission in
    `claim_texts`. If `maybe_seen` is false, the claim is guaranteed to be new.
    """
    folder = f"{scratch_folder(spark, 'history')}/filter"
    sketches.store_bloom_filter(read_keyed_claims(spark, data_dir), folder)
    silver = build_silver_records(claim_texts(spark, data_dir))
    claims = deduplicate_by_id(
        silver.select("submission_id", "surrogate_key", "has_key")
    )
    return sketches.probe_bloom_filter(
        claims, sketches.read_bloom_filter(spark, folder)
    ).drop("has_key")
