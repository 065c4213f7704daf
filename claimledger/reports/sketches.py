"""Sketch-based approximations for queries whose exact result would require a full-table shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from claimledger.functions.text import normalize_text, empty_to_null, fill_null
from claimledger.functions.times import utc_month
from claimledger.operators.policies import deduplicate_policies, policy_key
from claimledger.scale.keyed import skew_safe_join
from claimledger.sources import storage

# 2**14 registers: 8 KB per sketch and a standard error below 1%.
HLL_PRECISION = 14
_SKETCH_COLUMNS = {"claimants": "claimant_name", "policies": "reference_no"}

# With 6 bits set per key and 4 keys per 64-bit word, the Bloom filter's false positive rate is about 0.4%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6


def store_monthly_sketches(claims: DataFrame, folder: str) -> DataFrame:
    """Append monthly HyperLogLog sketches of names and references, and return all stored sketches.

    Merging sketches does not double-count, so loads may overlap or be replayed.
    """
    sketches = claims.groupBy(utc_month("ingested_time").alias("month")).agg(
        *[
            hll_sketch_agg(empty_to_null(normalize_text(column)), HLL_PRECISION).alias(
                name
            )
            for name, column in _SKETCH_COLUMNS.items()
        ]
    )
    sketches.write.mode("append").parquet(folder)
    return claims.sparkSession.read.schema(sketches.schema).parquet(folder)


def estimate_monthly_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct claimant and policy counts using only the sketches."""
    monthly = sketches.groupBy("month").agg(
        *[hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS]
    )
    cumulative_window = Window.orderBy("month")
    return monthly.select(
        "month",
        *[hll_sketch_estimate(name).alias(name) for name in _SKETCH_COLUMNS],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in _SKETCH_COLUMNS
        ],
    )


def estimate_amount_quantiles(
    claims: DataFrame,
    policies: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate amount percentiles per policy type, with a relative rank error of at most 1/`accuracy`."""
    claim_amounts = claims.select(
        "submission_id", policy_key().alias("reference_no"), "claim_amount"
    )
    policy_types = deduplicate_policies(policies).select("reference_no", "policy_type")
    joined = skew_safe_join(
        claim_amounts.dropna().distinct(), policy_types, ["reference_no"]
    )
    quantiles = percentile_approx(
        "claim_amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    amount_by_percentile = map_from_arrays(lit(list(percentiles)), "amounts")
    return (
        joined.groupBy(
            fill_null(empty_to_null("policy_type"), "Unknown").alias("policy_type")
        )
        .agg(count("*").alias("claims"), quantiles.alias("amounts"))
        .select(
            "policy_type",
            "claims",
            explode(amount_by_percentile).alias("percent", "amount"),
        )
        .select("policy_type", "percent", "claims", "amount")
    )


def find_frequent_references(
    claims: DataFrame, min_support: float = 0.0035
) -> DataFrame:
    """Return the references that account for at least a `min_support` fraction of all rows.

    Uses two scans and no large shuffle: a frequent-items sketch yields a small candidate set with
    no false negatives, then only those candidates are counted.
    """
    references = claims.select(policy_key().alias("reference_no")).filter(
        col("reference_no") != ""
    )
    # The sketch holds at most 1/support references, which bounds the broadcast and window sizes.
    frequent_items = references.freqItems(["reference_no"], support=min_support / 2)
    candidates = frequent_items.select(
        explode("reference_no_freqItems").alias("suspect")
    )
    counts = (
        references.join(
            broadcast(candidates), col("reference_no") == col("suspect"), "left"
        )
        .groupBy(col("suspect").alias("reference_no"))
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
    )
    return counts.dropna().filter(
        col("estimated_rows") >= min_support * col("total_rows")
    )


def _bloom_filter_slot(num_words: int) -> dict[str, Column]:
    """Return the Bloom filter word index and bitmask expressions for `surrogate_key`."""
    key_hash = xxhash64("surrogate_key", lit("bits"))
    mask = lit(0).cast("bigint")
    for probe in range(BITS_PER_KEY):
        bit_index = shiftrightunsigned(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    return {"word": pmod(xxhash64("surrogate_key"), lit(num_words)), "mask": mask}


def store_bloom_filter(history: DataFrame, folder: str) -> None:
    """Store a Bloom filter of the keys in `history`, using about three bytes per key.

    The filter is a table of 64-bit words, built with an aggregation and probed with a join, so it
    can scale beyond a single machine.
    """
    num_words = history.count() // KEYS_PER_WORD + 1
    slots = history.withColumns(_bloom_filter_slot(num_words))
    bloom_filter = (
        slots.groupBy("word")
        .agg(bit_or("mask").alias("bits"))
        .sortWithinPartitions("word")
    )
    bloom_filter = bloom_filter.withColumn("words", lit(num_words).cast("bigint"))
    storage.replace(
        history.sparkSession,
        folder,
        bloom_filter.write.option("compression", "zstd").parquet,
    )


def read_bloom_filter(spark: SparkSession, folder: str) -> DataFrame:
    schema = "word bigint, bits bigint, words bigint"
    return spark.read.schema(schema).parquet(storage.current_version(spark, folder))


def probe_bloom_filter(claims: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_seen` to keyed claims. If it is false, the key is guaranteed to be new."""
    first_row = bloom_filter.select("words").first()
    slots = claims.withColumns(
        _bloom_filter_slot(first_row["words"] if first_row else 1)
    )
    joined = skew_safe_join(slots, bloom_filter.select("word", "bits"), ["word"])
    all_bits_set = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return joined.select(
        *claims.columns, (col("has_key") & all_bits_set).alias("maybe_seen")
    )
