"""Stateful duplicate detection: track every submission ID and content key in Spark's state store.

State store lookups scale with the batch size, whereas searching the Gold table scales with the full
history. `dropDuplicates` is unsuitable: resubmissions must be flagged and kept, and it shuffles all
copies of a row to one task. An aggregation avoids that skew through map-side partial aggregation.
`add_first_seen_markers` therefore unions the unchanged claims with marker rows from a single
aggregation, and `resolve_duplicate_flags` joins them in each micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, current_timestamp, posexplode

from claimledger.operators.duplicates import earliest_submission, key_bytes
from claimledger.scale.keyed import deduplicate_by_id
from claimledger.schemas import ARRIVAL_ORDER

# Marker types: the first occurrence of a submission ID, or the first submission with a content key.
_SUBMISSION, _KEY = 0, 1


def add_first_seen_markers(claims: DataFrame) -> DataFrame:
    """Return the claims plus a marker row for each submission ID and content key that is new to the stream."""
    state_keys = {
        _SUBMISSION: col("submission_id").cast("string").cast("binary"),
        _KEY: key_bytes(),
    }
    # In a streaming query, current_timestamp() is the batch timestamp and stays the same on replay.
    occurrences = claims.select(
        *ARRIVAL_ORDER,
        current_timestamp().alias("batch_time"),
        posexplode(array(*state_keys.values())).alias("_mark", "known_as"),
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    markers = occurrences.groupBy("_mark", "known_as").agg(
        earliest_submission(), is_new.alias("is_new")
    )
    new_markers = markers.filter("is_new").select("submission_id", "_mark")
    return claims.unionByName(new_markers, allowMissingColumns=True)


def resolve_duplicate_flags(batch_df: DataFrame) -> DataFrame:
    """Return one row per new submission in a batch from `add_first_seen_markers`, with `is_duplicate` added."""
    marker = col("_mark")
    new_markers = (
        batch_df.filter(marker.isNotNull())
        .groupBy("submission_id")
        .agg(F.max(marker).alias("_mark"))
    )
    submissions = deduplicate_by_id(
        batch_df.filter(marker.isNull()).drop("_mark")
    ).join(new_markers, "submission_id")
    return submissions.withColumn(
        "is_duplicate", col("has_key") & (marker != _KEY)
    ).drop("_mark")
