from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from claimledger.llm.sharding import assign_shards, write_shards
from claimledger.session import overriding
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


def size(row: dict) -> int:
    return len((row["text"] or "").encode()) + 1


def group_by_shard(rows: list[dict], num_shards: int) -> list[list[dict]]:
    shards = [
        sorted((r for r in rows if r["shard"] == n), key=lambda r: r["slot"])
        for n in range(num_shards)
    ]
    assert sum(map(len, shards)) == len(rows)
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    return shards


def assert_balanced(
    rows: list[dict], num_shards: int, tolerance: float = 0.001
) -> None:
    target_size = sum(map(size, rows)) / num_shards
    max_deviation = max(tolerance * target_size, max(map(size, rows)) / 2)
    cumulative_sizes = accumulate(
        sum(map(size, shard)) for shard in group_by_shard(rows, num_shards)
    )
    assert all(
        abs(total - target_size * n) <= max_deviation + 1e-6
        for n, total in enumerate(cumulative_sizes, 1)
    )


@pytest.mark.parametrize("partitions", ["2", "23"])
def test_splits_hot_text_key_across_shards(spark, partitions):
    rows = [
        make_doc(n, generate_text(n, n % 40) if n % 3 else "the same é" * 9)
        for n in range(6000)
    ]
    with overriding(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_balanced(collect_rows(assign_shards(documents(spark, rows), 7)), 7)


def test_splits_heavily_duplicated_row_across_shards(spark):
    rows = [
        (
            make_doc(n, generate_text(n, n % 40))
            if n % 3
            else make_doc(None, "the same é" * 9)
        )
        for n in range(3000)
    ]
    assert_balanced(collect_rows(assign_shards(documents(spark, rows), 7)), 7)


def test_keeps_small_duplicate_groups_in_one_shard(spark):
    rows = [make_doc(n, generate_text(n // 3, 10)) for n in range(900)] + [
        make_doc(900, generate_text(900, 60))
    ]
    result = collect_rows(assign_shards(documents(spark, rows), 16))
    shards_by_text = defaultdict(set)
    for row in result:
        shards_by_text[row["text"]].add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert_balanced(result, 16)


def test_range_partitions_skewed_key_with_one_shuffle(spark, tmp_path):
    rows = [make_doc(n**5, generate_text(n, n % 9)) for n in range(-200, 2000)]
    sharded_df = assign_shards(
        documents(spark, rows), 5, key=col("doc_id"), tolerance=0
    )
    assert get_executed_plan(sharded_df).count("Exchange") == 1 + get_executed_plan(
        documents(spark, rows)
    ).count("Exchange")
    write_shards(sharded_df, f"{tmp_path}/shards")
    written_rows = collect_rows(spark.read.parquet(f"{tmp_path}/shards"))
    assert [
        row["doc_id"] for shard in group_by_shard(written_rows, 5) for row in shard
    ] == [r["doc_id"] for r in rows]
    assert_balanced(written_rows, 5, tolerance=0)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, EDGE_CASE_DOCS[:1], []])
def test_handles_edge_case_rows(spark, rows):
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "Shard", lit("old")
    )
    result, coalesced_result = (
        collect_and_check_passthrough(assign_shards(df, 4), rows)
        for df in (docs_df, docs_df.coalesce(1))
    )
    group_by_shard(result, 4)
    assert count_by_columns(result, "doc_id", "shard", "slot") == count_by_columns(
        coalesced_result, "doc_id", "shard", "slot"
    )
