import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from claimledger.llm import graph, jaccard, shingles
from claimledger.llm.jaccard import drop_near_duplicates, group_by_jaccard_similarity
from tests.helpers import by, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_doc,
    documents,
    generate_text,
    reference_components,
    count_by_columns,
    with_clashing_columns,
)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + bool(words))
    }


def brute_force_clusters(rows: list[dict], width: int, threshold: str) -> dict:
    shingle_sets = {row["doc_id"]: get_shingles(row["text"], width) for row in rows}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(threshold)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = reference_components(shingle_sets, edges)
    return {
        doc_id: (len(doc_shingles), components[doc_id], degrees[doc_id])
        for doc_id, doc_shingles in shingle_sets.items()
    }


def generate_near_duplicates(seed: int) -> list[dict]:
    """Generate clusters of varying text length by editing earlier texts, plus many short, similar texts."""
    rng, texts = random.Random(seed), []
    for length in (1, 2, 4, 9, 15, 25, 40, 70, 120, 400):
        variants = [generate_text(seed + length, length).split()]
        for _ in range(35):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 2)] = rng.choices(
                "a B c".split(), k=rng.randint(0, 2)
            )
            variants.append(words)
        texts += [rng.choice(" \n\t").join(words) for words in variants]
    texts += [" ".join(rng.choices("xy", k=rng.randint(3, 30))) for _ in range(120)]
    rng.shuffle(texts)
    return [make_doc(doc_id, text) for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "threshold", "boundary", "count_links"),
    [
        (3, "0.9", None, False),
        (5, "0.8", 20, True),
        (2, "0.6", 0, False),
        (3, "0.8", 1000, True),
    ],
)
def test_matches_brute_force_clusters(
    spark, monkeypatch, width, threshold, boundary, count_links
):
    monkeypatch.setattr(jaccard, "TILE_SETS", 6)
    if boundary is not None:
        monkeypatch.setattr(jaccard, "_size_boundary", lambda prefixes_df: boundary)
    rows = generate_near_duplicates(width)
    columns = ("n_shingles", "component_id", "n_links")[: 2 + count_links]
    result = by(
        group_by_jaccard_similarity(
            documents(spark, rows), width, float(threshold), count_links
        ),
        "doc_id",
        *columns,
    )
    assert result == {
        doc_id: expected[: len(columns)]
        for doc_id, expected in brute_force_clusters(rows, width, threshold).items()
    }


def test_size_boundary_depends_on_estimated_cost(spark):
    def compute_boundary(*set_specs: tuple[int, int, int]) -> int:
        rows = [
            (size, [(frequency, 0)] * prefix_length)
            for size, prefix_length, frequency in set_specs
        ]
        prefixes_df = spark.createDataFrame(
            rows, "size long, prefix array<struct<sets: long, shingle: long>>"
        )
        return jaccard._size_boundary(prefixes_df)

    assert compute_boundary((10, 3, 2), (300, 32, 2)) == 0
    assert compute_boundary((10, 3, 50), (300, 32, 50)) == 10
    assert compute_boundary((10, 3, 500), (300, 32, 500), (900, 92, 500)) == 300


def test_near_duplicates_of_one_text_skip_pairwise_comparison(spark, monkeypatch):
    words = generate_text(1, 200).split()
    original_compare = jaccard._compare_cells
    candidate_counts = []
    rows = [make_doc(n, " ".join([*words, f"visit{n}"])) for n in range(3000)]
    monkeypatch.setattr(
        jaccard,
        "_compare_cells",
        lambda cells_df, *args: candidate_counts.append(cells_df.count())
        or original_compare(cells_df, *args),
    )
    assert set(
        by(
            group_by_jaccard_similarity(documents(spark, rows)),
            "doc_id",
            "component_id",
        ).values()
    ) == {0}
    assert candidate_counts == [0]


def test_counts_single_document_shingles_across_packs_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(shingles, "PACK_SHINGLES", 500)
    monkeypatch.setattr(shingles, "BUCKET_BYTES", 5000)
    rows = generate_near_duplicates(1)
    shingle_sets = {row["doc_id"]: get_shingles(row["text"], 3) for row in rows}
    doc_frequencies = Counter(
        shingle for doc_shingles in shingle_sets.values() for shingle in doc_shingles
    )
    assert by(
        shingles.compute_shingle_stats(documents(spark, rows), 3), "doc_id", "private"
    ) == {
        doc_id: sum(doc_frequencies[shingle] == 1 for shingle in doc_shingles)
        for doc_id, doc_shingles in shingle_sets.items()
    }


def test_finds_connected_components_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 50)
    rng = random.Random(3)
    edges = [tuple(rng.sample(range(300), 2)) for _ in range(200)]
    components_df = graph.components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert by(components_df, "node", "component") == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCS))
    expected = [
        (row["doc_id"], len(get_shingles(row["text"], 5))) for row in EDGE_CASE_DOCS
    ]
    assert count_by_columns(
        collect_rows(group_by_jaccard_similarity(docs_df)),
        "doc_id",
        "n_shingles",
        "component_id",
    ) == Counter(
        (doc_id, size, 7 if doc_id == 8 else doc_id) for doc_id, size in expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row["doc_id"] for row in collect_rows(deduplicated_df)) == Counter(
        [*range(1, 8), 9, None, None, -(2**63)]
    )


def test_rejects_unsupported_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        group_by_jaccard_similarity(documents(spark, []), threshold=0.5)
