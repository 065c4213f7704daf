"""Duplicate detection: the first submission per content key is the original, and later ones are flagged.

Arguments named `claims` are keyed claims (see `fields.with_content_key`) and may contain repeated
rows. Arguments named `submissions` have exactly one row per submission.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, struct, unhex, when

from claimledger.scale.keyed import get_first_per_key, deduplicate_by_id, skew_safe_join
from claimledger.scale.ordered import (
    first_value,
    group_size,
    with_window_measures,
    position,
)
from claimledger.schemas import ARRIVAL_ORDER
from claimledger.session import pin_as_table

# Maximum copies of a claim to number in a single task. Larger groups are treated as hot keys.
COPIES_PER_TASK = 100_000


def key_bytes() -> Column:
    """Return `surrogate_key` as binary, which halves its size in shuffles and stored state."""
    return unhex("surrogate_key").alias("key_bytes")


def earliest_submission() -> Column:
    """Return an aggregate expression for the ID of a group's earliest submission."""
    return F.min(struct(*ARRIVAL_ORDER))["submission_id"].alias("submission_id")


def flag_duplicates(claims: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Return one row per submission, with `is_duplicate` set if its key arrived earlier or is in `history`.

    The first submission per key is found with map-side partial aggregation and joined back on
    `submission_id`, so heavily resubmitted claims do not cause skew.
    """
    originals = claims.groupBy(key_bytes()).agg(earliest_submission())
    if history is not None:
        originals = originals.join(
            _find_existing_keys(history, claims), "key_bytes", "left_anti"
        )
    flags = originals.select("submission_id", lit(True).alias("_is_first"))
    flagged = deduplicate_by_id(claims).join(flags, "submission_id", "left")
    return flagged.withColumn(
        "is_duplicate", col("has_key") & col("_is_first").isNull()
    ).drop("_is_first")


def flag_known(claims: DataFrame, history: DataFrame) -> DataFrame:
    """Add `seen_before`, true if the claim's key is in `history`. Claims are not compared with each other."""
    existing_keys = _find_existing_keys(history, claims).select(
        lower(F.hex("key_bytes")).alias("surrogate_key")
    )
    flagged = skew_safe_join(
        claims, existing_keys.withColumn("seen_before", lit(True)), ["surrogate_key"]
    )
    return flagged.withColumn(
        "seen_before", col("has_key") & col("seen_before").isNotNull()
    )


def _find_existing_keys(history: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the `key_bytes` of `claims` that already exist in `history`.

    For a small batch, history is scanned without a shuffle. Otherwise each side is shuffled once,
    after map-side deduplication.
    """
    batch_keys = claims.select(key_bytes()).distinct()
    # Only 64-character lowercase hex is a valid key, even if another string decodes to the same bytes.
    history_keys = history.filter(
        col("surrogate_key").rlike(r"\A[0-9a-f]{64}\z")
    ).select(key_bytes())
    return history_keys.distinct().join(batch_keys, "key_bytes", "left_semi")


def _copy_group() -> Column:
    """Return the grouping key for duplicates. A submission without a content key forms its own group."""
    fallback_key = col("submission_id").cast("string").cast("binary")
    return (
        when(col("has_key"), key_bytes()).otherwise(fallback_key).alias("_copy_group")
    )


def deduplicate_claims(claims: DataFrame, *columns: str) -> DataFrame:
    """Keep the first submission of each claim, including `columns`, using a single shuffle."""
    grouped = claims.select(_copy_group(), *ARRIVAL_ORDER, *columns)
    return get_first_per_key(grouped, ["_copy_group"], ARRIVAL_ORDER).drop(
        "_copy_group"
    )


def number_copies(claims: DataFrame) -> DataFrame:
    """Return each submission's `original_id`, its `copy_no` in arrival order and the total number of `copies`.

    Nearly all claims use a regular window. Only hot keys above `COPIES_PER_TASK` are split across tasks.
    """
    group_cols = ["_copy_group"]
    rows = claims.select(_copy_group(), *ARRIVAL_ORDER)
    measures = {
        "original_id": first_value("submission_id"),
        "copy_no": position(),
        "copies": group_size(),
    }
    hot_keys = pin_as_table(
        rows.groupBy(group_cols)
        .count()
        .filter(col("count") > COPIES_PER_TASK)
        .select(group_cols)
    )

    window = Window.partitionBy(group_cols).orderBy(*ARRIVAL_ORDER)
    regular_rows = (
        skew_safe_join(rows, hot_keys, group_cols, "left_anti")
        .repartition(*group_cols)
        .distinct()
    )
    numbered = regular_rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )
    if not hot_keys.isEmpty():
        skewed_rows = skew_safe_join(rows, hot_keys, group_cols, "left_semi").distinct()
        numbered = numbered.unionByName(
            with_window_measures(skewed_rows, group_cols, ARRIVAL_ORDER, **measures)
        )
    return numbered.drop(*group_cols).withColumn("is_duplicate", col("copy_no") > 1)


def summarize_duplicates(submissions: DataFrame) -> DataFrame:
    """Return one summary row per claim that was submitted more than once. Supports streaming input."""
    first = F.min(struct(*ARRIVAL_ORDER, "reference_no", "claim_amount"))
    groups = (
        submissions.filter("has_key")
        .groupBy("surrogate_key")
        .agg(
            count("*").alias("copies"),
            first.alias("first"),
            F.max("ingested_time").alias("last_time"),
        )
    )
    return groups.filter(col("copies") > 1).select(
        "surrogate_key",
        "first.reference_no",
        "copies",
        col("first.submission_id").alias("original_id"),
        col("first.ingested_time").alias("first_time"),
        "last_time",
        (col("first.claim_amount") * (col("copies") - 1)).alias("repeated_amount"),
    )
