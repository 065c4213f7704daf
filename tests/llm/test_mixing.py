import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, get, lit

from claimledger.llm import mixing
from claimledger.llm.mixing import mix_sources, plan_mix
from tests.helpers import get_executed_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_doc,
    documents,
    collect_and_check_passthrough,
    generate_text,
    count_by_columns,
    with_clashing_columns,
)


def assert_on_target(plan_rows: list[dict]) -> None:
    for source in {row["source"] for row in plan_rows}:
        source_rows = [row for row in plan_rows if row["source"] == source]
        total = sum(row["size"] for row in source_rows)
        target = source_rows[0]["target"]
        assert {row["source_size"] for row in source_rows} == {total}
        assert abs(
            sum(row["size"] * row["copies"] for row in source_rows) - target
        ) <= max(row["size"] for row in source_rows)
        sampling_rate = target / max(total, 1)
        assert all(
            math.floor(sampling_rate) <= row["copies"] <= math.ceil(sampling_rate)
            for row in source_rows
            if row["size"]
        )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"tiny": 10, "small": 100, None: 490, "large": 300, "unweighted": 100}
    rows = [
        make_doc(n, generate_text(n, 10), source=source)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    plan_rows = collect_rows(
        plan_mix(documents(spark, rows), {"tiny": 5, "small": 2.0, None: 1, "large": 2})
    )
    targets = {
        "tiny": 30,
        "small": 300,
        None: 670 / 3,
        "large": 1340 / 3,
        "unweighted": 0,
    }
    assert {row["source"]: row["target"] for row in plan_rows} == pytest.approx(targets)
    assert_on_target(plan_rows)


def test_handles_skewed_source_with_deep_aggregation_tree_and_no_python_udfs(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rows = [
        (
            make_doc(n, generate_text(n, 1 + n % 17), source=f"s{n % 7}")
            if n % 3
            else make_doc(0, "a b")
        )
        for n in range(3000)
    ]
    weights = {"web": 1} | {f"s{n}": n for n in range(7)}
    docs_df = documents(spark, rows)
    plan_df = plan_mix(docs_df, weights)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(plan_df))
    assert_on_target(collect_rows(plan_df))
    repartitioned_df = plan_mix(docs_df.repartition(7), weights)
    reseeded_df = plan_mix(docs_df, weights, seed=1)
    assert count_by_columns(
        collect_rows(plan_df), "doc_id", "copies"
    ) == count_by_columns(collect_rows(repartitioned_df), "doc_id", "copies")
    assert count_by_columns(
        collect_rows(plan_df), "doc_id", "copies"
    ) != count_by_columns(collect_rows(reseeded_df), "doc_id", "copies")


def test_sampling_probability_is_independent_of_document_size(spark):
    size = get(lit([1, 10, 100]), (col("id") % 3).cast("int"))
    docs_df = spark.range(30_000).select(
        col("id").alias("doc_id"), lit("web").alias("source"), size.alias("n")
    )
    plan_df = plan_mix(docs_df, {"web": 1}, col("n"), budget=0.3)
    assert [
        row[1] for row in plan_df.groupBy("size").avg("copies").collect()
    ] == pytest.approx([0.3] * 3, abs=0.02)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_handles_edge_case_rows(spark, rows):
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "size", lit("XL")
    )
    plan_rows = collect_and_check_passthrough(
        plan_mix(docs_df, {"web": 1, None: 1}, budget=1.5), rows
    )
    assert all(
        row["size"] == len((row["text"] or "").encode().split()) for row in plan_rows
    )
    assert all(row["copies"] == 0 for row in plan_rows if not row["size"])
    assert_on_target(plan_rows)

    mixed_df = mix_sources(docs_df, {"web": 1, None: 1}, budget=1.5)
    expected_counts = Counter()
    for row in plan_rows:
        expected_counts[row["doc_id"], row["text"], "XL"] += row["copies"]
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and count_by_columns(collect_rows(mixed_df), "doc_id", "text", "size")
        == expected_counts
    )
