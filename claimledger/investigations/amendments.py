"""Detect resubmissions that content-key deduplication misses because the name, date or amount changed.

Each claim gets three signatures, each with one of those fields set to null. Claims that differ in at
most one of them share a signature, so grouping by signature avoids pairwise comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from claimledger.functions.text import normalize_text, empty_to_null, fill_null
from claimledger.scale.components import connected_components
from claimledger.scale.keyed import get_first_per_key, skew_safe_join
from claimledger.scale.ordered import first_value, with_window_measures, position
from claimledger.schemas import ARRIVAL_ORDER
from claimledger.session import materialize

AMENDABLE_FIELDS = ("claimant_name", "claim_date", "claim_amount")
_COMPARED_FIELDS = ("reference_no", *AMENDABLE_FIELDS)
_SIGNATURE_COLUMNS = ("digest", "signature")


def _normalize_fields(claims_df: DataFrame) -> DataFrame:
    """Normalize the four compared fields, converting missing values to null."""
    return claims_df.select(
        *ARRIVAL_ORDER,
        empty_to_null(normalize_text("reference_no")).alias("reference_no"),
        empty_to_null(normalize_text("claimant_name")).alias("claimant_name"),
        empty_to_null("claim_date").alias("claim_date"),
        "claim_amount",
    )


def _build_signature(blanked: str) -> Column:
    return struct(
        *[
            when(lit(name != blanked), col(name)).alias(name)
            for name in _COMPARED_FIELDS
        ]
    )


def _explode_signatures(claims_df: DataFrame) -> DataFrame:
    """Return one row per claim and `signature`, with a `digest` hash that is cheap to sort and count."""
    signatures = explode(array(*map(_build_signature, AMENDABLE_FIELDS))).alias(
        "signature"
    )
    signatures_df = claims_df.select(*ARRIVAL_ORDER, "claim_amount", signatures)
    return signatures_df.withColumn("digest", xxhash64("signature"))


def find_amendments(claims_df: DataFrame) -> DataFrame:
    """Find submissions that differ from earlier ones in exactly one field, each with its earliest match."""
    versions_df = get_first_per_key(
        _normalize_fields(claims_df).dropna(), _COMPARED_FIELDS, ARRIVAL_ORDER
    )
    signatures_df = _explode_signatures(versions_df)
    # Most signatures are unique, so filter them out by hash before the sort.
    shared_digests_df = (
        signatures_df.groupBy("digest")
        .count()
        .filter(col("count") > 1)
        .select("digest")
    )
    ranked_df = with_window_measures(
        skew_safe_join(signatures_df, shared_digests_df, ["digest"], "left_semi"),
        _SIGNATURE_COLUMNS,
        ARRIVAL_ORDER,
        turn=position(),
        earliest=first_value(struct(*ARRIVAL_ORDER, "claim_amount")),
    )
    changed_field = coalesce(
        *[when(col("signature")[name].isNull(), name) for name in AMENDABLE_FIELDS]
    )
    match = struct(
        "earliest",
        changed_field.alias("changed_field"),
        (col("claim_amount") - col("earliest.claim_amount")).alias("amount_change"),
    )
    return (
        ranked_df.filter(col("turn") > 1)
        .groupBy("submission_id")
        .agg(F.sum(col("turn") - 1).alias("matches"), F.min(match).alias("match"))
        .select(
            "submission_id",
            col("match.earliest.submission_id").alias("earlier_id"),
            "matches",
            "match.changed_field",
            "match.amount_change",
        )
    )


def assign_families(claims_df: DataFrame) -> DataFrame:
    """Group submissions into families, linked transitively by exact duplicates and amendments.

    Submissions are deduplicated by content first, so the graph only needs edges for amendments.
    """
    submissions_df = materialize(_normalize_fields(claims_df).distinct())
    arrival_key = struct(*ARRIVAL_ORDER)
    versions_df = materialize(
        submissions_df.dropna()
        .groupBy(*_COMPARED_FIELDS)
        .agg(
            F.min(arrival_key).alias("first"),
            F.max(arrival_key).alias("last"),
            count("*").alias("copies"),
        )
        .select("*", "first.*")
    )
    labeled_df = versions_df.join(
        _label_amended_families(versions_df), "submission_id", "left"
    )
    labeled_df = labeled_df.filter(col("family").isNotNull() | (col("copies") > 1))
    labeled_df = materialize(
        labeled_df.withColumn("family", coalesce("family", "submission_id"))
    )
    family_stats_df = labeled_df.groupBy("family").agg(
        F.min("first")["submission_id"].alias("family_id"),
        F.max("last")["submission_id"].alias("latest_id"),
        F.sum("copies").alias("family_size"),
    )
    family_lookup_df = skew_safe_join(
        labeled_df.select(*_COMPARED_FIELDS, "family"), family_stats_df, ["family"]
    )
    return skew_safe_join(submissions_df, family_lookup_df, _COMPARED_FIELDS).select(
        "submission_id",
        coalesce("family_id", "submission_id").alias("family_id"),
        coalesce("latest_id", "submission_id").alias("latest_id"),
        fill_null("family_size", 1).alias("family_size"),
    )


def _label_amended_families(versions_df: DataFrame) -> DataFrame:
    """Assign a `family` label to each version that shares a signature with another.

    Each shared signature is represented by its minimum submission ID (`hub`). Only versions with two
    or three distinct hubs add edges, which keeps the graph much smaller than the table.
    """
    signatures_df = _explode_signatures(versions_df).select(
        *_SIGNATURE_COLUMNS, "submission_id"
    )
    hubs_df = signatures_df.groupBy(*_SIGNATURE_COLUMNS).agg(
        F.min("submission_id").alias("hub"), count("*").alias("sharers")
    )
    shared_df = skew_safe_join(
        signatures_df, hubs_df.filter(col("sharers") > 1), _SIGNATURE_COLUMNS, "inner"
    )
    adjacency_df = materialize(
        shared_df.groupBy("submission_id").agg(
            collect_set("hub").alias("hubs"), F.min("hub").alias("node")
        )
    )
    components_df = connected_components(adjacency_df.select("node", explode("hubs")))
    family = coalesce("component", "node").alias("family")
    return skew_safe_join(adjacency_df, components_df, ["node"]).select(
        "submission_id", family
    )
