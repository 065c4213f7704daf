"""Analysis of the claimant-policy graph: ring detection and risk propagation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    left,
    length,
    lit,
    struct,
    when,
)

from claimledger.functions.text import normalize_text, format_template, fill_null
from claimledger.operators.policies import policy_key
from claimledger.profiles import REJECTED
from claimledger.scale.components import connected_components
from claimledger.scale.keyed import skew_safe_join
from claimledger.session import materialize, pin_as_table

_CHECKPOINT_INTERVAL = 3


def _get_claimant_submissions(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the distinct submissions that have a `claimant` and reference a known policy."""
    submissions = claims.select(
        "submission_id",
        policy_key().alias("reference_no"),
        normalize_text("claimant_name").alias("claimant"),
    ).filter((col("reference_no") != "") & (col("claimant") != ""))
    policy_keys = policies.select(policy_key().alias("reference_no")).distinct()
    return skew_safe_join(
        submissions, policy_keys, ["reference_no"], "left_semi"
    ).distinct()


def find_policy_rings(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Group policies connected by shared claimants into rings, and return each with its ring's size.

    Each of a claimant's policies gets one edge to their minimum policy key, which avoids pairwise edges.
    """
    claim_counts = materialize(
        _get_claimant_submissions(claims, policies)
        .groupBy("claimant", "reference_no")
        .count()
    )
    min_policy_keys = claim_counts.groupBy("claimant").agg(
        F.min("reference_no").alias("home")
    )
    claim_counts = skew_safe_join(claim_counts, min_policy_keys, ["claimant"], "inner")
    ring_members = connected_components(
        claim_counts.select("reference_no", "home")
    ).toDF("reference_no", "ring_id")

    # Count each claimant under only one policy, so a ring's distinct claimant count is a simple sum.
    policy_counts = claim_counts.groupBy("reference_no").agg(
        count_if(col("reference_no") == col("home")).alias("claimants"),
        F.sum("count").alias("claims"),
    )
    ring_sizes = (
        ring_members.join(policy_counts, "reference_no")
        .groupBy("ring_id")
        .agg(
            count("*").alias("ring_policies"),
            F.sum("claimants").alias("ring_claimants"),
            F.sum("claims").alias("ring_claims"),
        )
    )
    return skew_safe_join(ring_members, ring_sizes, ["ring_id"], "inner")


def propagate_risk(
    claims: DataFrame,
    policies: DataFrame,
    decisions: DataFrame,
    num_iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Run personalised PageRank over claimants and policies, seeded by claimants with a dismissed claim."""

    def make_edge(source: Column, target: Column, is_dismissed: Column) -> Column:
        return struct(
            source.alias("source"),
            target.alias("target"),
            is_dismissed.alias("dismissed"),
        )

    dismissals = (
        decisions.filter(col("new_status") == REJECTED).groupBy("submission_id").count()
    )
    edges = (
        _get_claimant_submissions(claims, policies)
        .join(dismissals, "submission_id", "left")
        .groupBy("claimant", "reference_no")
        .agg((count("count") > 0).alias("dismissed"))
    )
    # Node IDs are strings with a one-letter type suffix, which sort and hash faster than structs.
    claimant = format_template("{claimant}c")
    policy = format_template("{reference_no}p")
    edge_pair = array(
        make_edge(claimant, policy, col("dismissed")),
        make_edge(policy, claimant, lit(False)),
    )
    directed_edges = edges.select(inline(edge_pair))
    nodes = pin_as_table(
        directed_edges.groupBy("source").agg(
            count("*").alias("degree"), bool_or("dismissed").alias("marked")
        )
    )
    directed_edges = pin_as_table(
        skew_safe_join(
            directed_edges.drop("dismissed"), nodes.drop("marked"), ["source"]
        )
    )

    seed_nodes = nodes.filter("marked")
    initial_scores = seed_nodes.select(
        "source", lit(1 / max(seed_nodes.count(), 1)).alias("score")
    )
    restart_scores = initial_scores.withColumn("score", (1 - damping) * col("score"))
    contribution = damping * col("score") / col("degree")
    scores = initial_scores
    for iteration in range(1, num_iterations + 1):
        contributions = skew_safe_join(
            directed_edges, scores, ["source"], "inner"
        ).select("target", contribution)
        scores = (
            restart_scores.union(contributions)
            .groupBy("source")
            .agg(F.sum("score").alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return nodes.join(scores, "source", "left").select(
        when(col("source").endswith("c"), "claimant")
        .otherwise("policy")
        .alias("node_type"),
        left("source", length("source") - 1).alias("node"),
        fill_null("score", 0.0).alias("score"),
    )
