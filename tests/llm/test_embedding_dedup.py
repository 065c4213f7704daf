import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimledger.llm import embedding_dedup
from claimledger.llm.embedding_dedup import group_by_cosine_similarity, quantise
from tests.helpers import by, collect_rows
from tests.llm.corpus import (
    reference_components,
    count_by_columns,
    with_clashing_columns,
)


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_quantisation_error_bound_holds_for_heavy_tailed_vectors():
    matrix = np.random.default_rng(1).standard_cauchy((300, 12))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = quantise(pa.array(matrix.tolist())).to_pylist()
    dequantised = np.array(
        [np.frombuffer(row["codes"], np.int8) * row["scale"] for row in rows]
    )
    error = np.array([row["error"] for row in rows])
    assert np.all(
        abs(unit_vectors @ unit_vectors.T - dequantised @ dequantised.T)
        <= np.outer(1 + error, 1 + error) - 1 + 1e-12
    )


@pytest.mark.parametrize(("dimensions", "tile_rows"), [(5, 40), (1100, 45)])
def test_matches_brute_force_near_similarity_threshold(
    spark, monkeypatch, dimensions, tile_rows
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 16)
    monkeypatch.setattr(embedding_dedup, "DISTANCES_PER_WAVE", 3)
    rng, vectors = np.random.default_rng(dimensions), []
    for pair_index in range(100):
        base, orthogonal = np.linalg.qr(rng.normal(size=(dimensions, 2)))[0].T
        cosine = 0.9 + (1e-9 if pair_index % 2 else -1e-9)
        vectors += [base * 7, base * cosine + orthogonal * math.sqrt(1 - cosine**2)]
    vectors += [
        vectors[0] + rng.normal(size=dimensions) / 1000 for _ in range(100)
    ] + vectors[:20]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings_df = make_embeddings_df(
        spark, [(vec_id, vector.tolist()) for vec_id, vector in enumerate(vectors)]
    )
    groups_df = group_by_cosine_similarity(
        embeddings_df, tile_bytes=tile_rows * dimensions
    )
    assert by(groups_df, "vec_id", "n_links", "component_id", "kept") == {
        vec_id: (adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in components.items()
    }


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_embeddings),
        (20, [1e300, 1e300]),
        (21, [1e-320, 1e-320]),
        (21, [1e-320, 1e-320]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_embeddings)), 22, 23, None)
    ]
    result = collect_rows(
        group_by_cosine_similarity(
            with_clashing_columns(make_embeddings_df(spark, rows))
        )
    )
    assert count_by_columns(
        result, "vec_id", "n_links", "component_id", "kept"
    ) == Counter(
        [*singletons, (20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)]
    )
