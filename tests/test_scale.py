"""Tests that skew-handling utilities match brute-force results and produce the expected query plans."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
)

from claimledger.operators import duplicates
from claimledger.plans.catalog import discover_jobs
from claimledger.scale import ordered
from claimledger.scale.components import connected_components
from claimledger.scale.keyed import get_first_per_key, salted_join, skew_safe_join
from claimledger.scale.near import find_one_edit_pairs
from claimledger.scale.quantiles import compute_exact_quantiles
from claimledger.scale.tasks import repartition_across_slots
from claimledger.session import overriding
from tests.helpers import (
    CLUSTER_LIKE_CONFIG,
    assert_same_rows,
    by,
    claim,
    get_executed_plan,
    make_keyed_claims,
    collect_rows,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one key, a sixth on a null key, and many null or tied values."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 3 > 0 THEN id % 101 END AS key",
        "pmod(hash(id), 7) AS time",
        "CASE WHEN pmod(hash(id, 1), 400) < IF(id % 2 = 0, 2, 200) THEN pmod(hash(id, 2), 90) END AS value",
    )


def test_window_measures_match_native_window_functions(many_slices, skewed):
    window = Window.partitionBy("key").orderBy(desc("time"), "id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cases = {
        "position": (ordered.position(), row_number().over(window)),
        "size": (ordered.group_size(), count("*").over(unbounded_window)),
        "so_far": (ordered.running_sum("value"), F.sum("value").over(window)),
        "total": (ordered.group_sum("value"), F.sum("value").over(unbounded_window)),
        "first": (ordered.first_value("id"), first("id").over(window)),
        "known": (ordered.last_non_null("value"), last("value", True).over(window)),
        "before": (ordered.previous("id"), lag("id").over(window)),
        "after": (ordered.lead_value("id"), lead("id").over(window)),
    }
    measures = {name: measure for name, (measure, _) in cases.items()}
    actual_df = ordered.with_window_measures(
        skewed, ["key"], [desc("time"), "id"], **measures
    )
    expected_df = skewed.withColumns(
        {name: column for name, (_, column) in cases.items()}
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_window_measures_split_hot_key_across_partitions(many_slices, skewed):
    numbered_df = ordered.with_window_measures(
        skewed, ["key"], ["time", "id"], position=ordered.position()
    )
    rows = collect_rows(numbered_df.withColumn("task", spark_partition_id()))
    assert len(Counter(row["task"] for row in rows if row["key"] == 50)) > 1


def test_duplicate_numbering_is_consistent_for_hot_and_regular_keys(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr(duplicates, "COPIES_PER_TASK", 50)
    rows = [claim(n, claim_amount=float(n // 2 if n >= 100 else 0)) for n in range(200)]
    numbered_df = duplicates.number_copies(make_keyed_claims(spark, *rows, *rows[::7]))
    assert by(numbered_df, "submission_id", "original_id", "copy_no", "copies") == {
        n: (0, n + 1, 100) if n < 100 else (n - n % 2, n % 2 + 1, 2) for n in range(200)
    }


def test_rows_are_numbered_without_gaps(many_slices, skewed):
    rows_by_number = by(
        ordered.number_rows(skewed, [desc("time"), "id"], "number"),
        "number",
        "time",
        "id",
    )
    assert [rows_by_number[n] for n in range(1, 3001)] == sorted(
        rows_by_number.values(), key=lambda row: (-row[0], row[1])
    )


def test_exact_quantiles(many_slices, skewed):
    values_by_key = {}
    for row in collect_rows(skewed.dropna(subset="value")):
        values_by_key.setdefault(row["key"], []).append(row["value"])
    quantiles_df = compute_exact_quantiles(
        skewed, ["key"], col("value"), low=0, middle=0.5, high=0.9, top=1
    )
    assert by(quantiles_df, "key", "low", "middle", "high", "top") == {
        key: pytest.approx(tuple(np.quantile(group, [0, 0.5, 0.9, 1])))
        for key, group in values_by_key.items()
    }


def test_connected_components_on_chain_star_and_random_edges(spark, many_slices):
    rng = random.Random(3)
    chain = rng.sample(range(1500), 1500)
    edges = list(zip(chain, chain[1:])) + [(2500, leaf) for leaf in range(2000, 3000)]
    edges += [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(450)
    ] + [(-1, -1)]

    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert by(components_df, "node", "component") == {
        node: min(component)
        for node, component in component_by_node.items()
        if len(component) > 1
    }


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(5)
    query_words, known_words = (
        {"".join(rng.choices("abé", k=rng.randint(1, 5))) for _ in range(90)}
        for _ in range(2)
    )

    def generate_single_edits(word: str) -> set[str]:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {
            prefix + char + suffix[offset:]
            for prefix, suffix in splits
            for char in ("", *"abé")
            for offset in (0, 1)
        } - {word}

    word_dfs = [
        spark.createDataFrame(sorted(words), "string")
        for words in (query_words | {"a" * 50_000}, known_words)
    ]
    pairs = [tuple(row) for row in find_one_edit_pairs(*word_dfs).collect()]
    assert sorted(pairs) == sorted(
        (word, variant)
        for word in query_words
        for variant in generate_single_edits(word) & known_words
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_safe_join_splits_hot_key_when_plain_join_does_not(spark, how):
    skewed_df = spark.range(300_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 5000) AS key"
    )
    lookup_df = get_first_per_key(
        spark.range(9000).selectExpr("id % 4000 AS key", "id AS value"),
        ["key"],
        ["value"],
    )
    with overriding(spark, CLUSTER_LIKE_CONFIG):
        assert "skew=true" in get_executed_plan(
            skew_safe_join(skewed_df, lookup_df, ["key"], how).groupBy("key").sum()
        )
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(lookup_df, "key", how).groupBy("key").sum()
        )


def test_skew_is_detected_with_thousands_of_shuffle_partitions(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 50000) AS key"
    )
    partition_config = {
        "spark.sql.shuffle.partitions": "2500",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overriding(spark, {**CLUSTER_LIKE_CONFIG, **partition_config}):
        joined_df = skew_safe_join(
            skewed_df,
            spark.range(50_000).selectExpr("id AS key", "id AS value"),
            ["key"],
        )
        assert "skew=true" in get_executed_plan(joined_df.groupBy().sum())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(80).selectExpr("NULLIF(id % 60, 0) AS key", "id AS found")
    salted_rows, unsalted_rows = (
        collect_rows(join(skewed, lookup_df, ["key"], how))
        for join in (salted_join, skew_safe_join)
    )
    assert salted_rows
    assert_same_rows(salted_rows, unsalted_rows)


def test_hot_key_is_salted_when_aqe_is_disabled(spark):
    skewed_df = spark.range(60_000, numPartitions=30).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    with overriding(
        spark, {**CLUSTER_LIKE_CONFIG, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = skew_safe_join(
            skewed_df, spark.range(100).selectExpr("id AS key", "id"), ["key"]
        )
        rows_per_partition = Counter(
            row["task"]
            for row in collect_rows(joined_df.withColumn("task", spark_partition_id()))
        )
    assert (
        rows_per_partition.total() == 60_000
        and max(rows_per_partition.values()) < 6_000
    )


def test_repartition_across_slots_distributes_rows_after_aggregation(spark):
    repartitioned_df = repartition_across_slots(
        spark.range(500).selectExpr("-id AS id").groupBy("id").count(), "id"
    )
    assert (
        len({row[0] for row in repartitioned_df.select(spark_partition_id()).collect()})
        >= 8
    )


def test_status_summary_plan_avoids_python_udfs_windows_and_unused_columns(
    spark, data_dir
):
    plan = get_executed_plan(discover_jobs()["status_summary"](spark, data_dir))
    assert not [
        term
        for term in ("Python", "Arrow", "Window", "Cartesian", "claim_reason")
        if term in plan
    ]


def test_top_overruns_applies_window_group_limit_before_shuffle(spark, data_dir):
    plan = get_executed_plan(discover_jobs()["top_overruns"](spark, data_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_review_queue_pushes_down_gold_filter_and_parses_json_once(spark, data_dir):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(discover_jobs()["review_queue"](spark, data_dir))
    assert "StringStartsWith(path,gold/)" in plan
    assert plan.count("from_json") == 1


def test_quarantine_inventory_prunes_content_column(spark, data_dir):
    assert "content" not in get_executed_plan(
        discover_jobs()["quarantine_inventory"](spark, data_dir)
    )
