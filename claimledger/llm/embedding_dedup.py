"""Exact grouping of near-duplicate embeddings, using int8 quantisation to generate candidates.

A unit vector u is stored as s * q, with q in int8, along with the norm e of the residual. By the
Cauchy-Schwarz inequality, cosine similarity differs from the dot product of two quantised vectors by at most
e + f + e * f, where f is the other vector's error. All tile pairs are multiplied in quantised form, so only
that form is replicated. Full vectors are fetched only for candidate pairs that may reach the threshold, and
only those pairs are recomputed in double precision. Tasks return counts and groups rather than pairs, so a
large cluster of near-duplicates does not cause a row explosion.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from claimledger.llm import graph
from claimledger.llm.frames import with_struct_fields
from claimledger.scale.keyed import skew_safe_join
from claimledger.session import pin_as_table, shuffle_partitions, working_tables

# Tiles are arranged in a ring and paired in batches (waves), each covering this many ring distances. A wave's
# shuffle files are released before the next, so the disk holds a fixed number of copies of the codes.
DISTANCES_PER_WAVE = 6
# Tiles are multiplied in square blocks of this many vectors.
BLOCK_ROWS = 1024
# Added to every error bound to cover rounding in the few single-precision operations that apply it.
ROUNDING_MARGIN = 1e-5

_QUANTIZATION_LEVELS = 127
# Up to this many dimensions, dot products of codes are integers that float32 represents exactly.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // _QUANTIZATION_LEVELS**2
_RECOMPUTE_BATCH_VALUES = 1 << 20


def group_by_cosine_similarity(
    vectors: DataFrame, threshold: float = 0.9, tile_bytes: int = 4 << 20
) -> DataFrame:
    """Link and group the rows of `vectors` (`vec_id`, `embedding`) with cosine similarity >= `threshold`.

    Returns each row's `vec_id`, `n_links` to other rows, `component_id` (the minimum `vec_id` in its connected
    component) and `kept` (whether the two IDs are equal). There are no false negatives. A tile holds about
    `tile_bytes` of codes and each tile pair is compared in one task, so the cost is quadratic in the number
    of distinct vectors.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never linked, nor are
    vectors of different lengths. A row with a null `vec_id` has no links and a null component, and is kept.
    Rows that share a `vec_id` are each returned and counted, but form a single graph node.
    """
    embedding = when(_is_valid_vector(), col("embedding"))
    rows = vectors.select(col("vec_id").cast("long"), embedding.alias("embedding"))
    unique_vectors = (
        rows.filter(col("embedding").isNotNull())
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    quantise_udf = arrow_udf(quantise, "codes binary, scale double, error double")
    with working_tables(vectors.sparkSession) as persist:
        unique_vectors = persist(
            with_struct_fields(unique_vectors, quantise_udf("embedding"))
        )
        num_tiles = _tile_count(unique_vectors, tile_bytes)
        tiles = persist(_build_tiles(unique_vectors, num_tiles))
        wave_results = [
            persist(
                _verify_candidates(
                    _find_candidates(tiles, num_tiles, distances, threshold),
                    unique_vectors,
                    threshold,
                )
            )
            for distances in batched(range(num_tiles // 2 + 1), DISTANCES_PER_WAVE)
        ]
        verified = reduce(DataFrame.union, wave_results)

        link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
        embedding_lookup = unique_vectors.join(link_counts, "node", "left").select(
            "embedding", "first_id", n_links
        )
        rows_with_counts = persist(
            skew_safe_join(rows, embedding_lookup, ["embedding"])
            .drop("embedding")
            .fillna(0, ["n_links"])
        )
        duplicate_edges = rows_with_counts.filter(
            col("vec_id") != col("first_id")
        ).select("vec_id", "first_id")
        components = graph.components(
            duplicate_edges.union(verified.select("first_id", "root_id"))
        )
        return pin_as_table(
            skew_safe_join(
                rows_with_counts, components.toDF("vec_id", "component"), ["vec_id"]
            )
            .select(
                "vec_id",
                "n_links",
                coalesce("component", "vec_id").alias("component_id"),
            )
            .withColumn("kept", col("component_id").eqNullSafe(col("vec_id")))
        )


def quantise(embeddings: pa.Array) -> pa.Array:
    """Normalise and quantise each vector, returning its int8 `codes`, `scale` and residual norm (`error`)."""
    codes = np.empty(len(embeddings), object)
    scales, errors = np.empty((2, len(embeddings)))
    for indices in _group_indices_by_length(pc.list_value_length(embeddings)):
        matrix, squared_norms = _scale_vectors(embeddings.take(indices))
        unit_vectors = matrix / np.sqrt(squared_norms)[:, None]
        scales[indices] = np.abs(unit_vectors).max(axis=1) / _QUANTIZATION_LEVELS
        quantised = np.rint(unit_vectors / scales[indices, None])
        errors[indices] = np.linalg.norm(
            unit_vectors - quantised * scales[indices, None], axis=1
        )
        codes[indices] = np.array(
            [row.tobytes() for row in quantised.astype(np.int8)], object
        )
    fields = [pa.array(codes, pa.binary()), scales, errors]
    return pa.StructArray.from_arrays(fields, ["codes", "scale", "error"])


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _group_indices_by_length(lengths: pa.Array) -> Iterator[np.ndarray]:
    lengths = lengths.to_numpy()
    return (np.flatnonzero(lengths == length) for length in np.unique(lengths))


def _scale_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Scale equal-length vectors by powers of two to avoid overflow, and return them with their squared norms."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])
    return matrix, np.einsum("ij,ij->i", matrix, matrix)


def _tile_count(unique_vectors: DataFrame, tile_bytes: int) -> int:
    (total_bytes,) = unique_vectors.agg(F.sum(F.length("codes"))).first()
    # Aim for at least two tile pairs per core.
    min_tiles = math.isqrt(
        4 * unique_vectors.sparkSession.sparkContext.defaultParallelism
    )
    return max(math.ceil((total_bytes or 0) / tile_bytes), min_tiles)


def _build_tiles(unique_vectors: DataFrame, num_tiles: int) -> DataFrame:
    members = collect_list(struct("node", "codes", "scale", "error")).alias("members")
    return unique_vectors.groupBy(
        pmod(xxhash64("node"), lit(num_tiles)).alias("tile")
    ).agg(members)


def _find_candidates(
    tiles: DataFrame, num_tiles: int, distances: Sequence[int], threshold: float
) -> DataFrame:
    """Return the candidate `node`s on each `side` of each tile pair (`cell`). `alone` marks a self-paired tile."""
    num_partitions = max(
        num_tiles,
        min(num_tiles * len(distances), shuffle_partitions(tiles.sparkSession)),
    )
    offsets = sorted({sign * distance for distance in distances for sign in (1, -1)})
    distance = F.abs("step").cast("long")
    left_tile = pmod(col("tile") + least("step", lit(0)), lit(num_tiles))

    def find_cell_candidates(cell: pa.Table) -> pa.Table:
        member_lists = cell["members"].combine_chunks()
        members = pa.Table.from_struct_array(member_lists.flatten())
        for name in ("cell", "side", "alone"):
            members = members.append_column(
                name, cell[name].take(member_lists.value_parent_indices())
            )
        is_candidate = np.zeros(len(members), bool)
        for indices in _group_indices_by_length(pc.binary_length(members["codes"])):
            for left, right in _iter_candidate_pairs(members.take(indices), threshold):
                is_candidate[indices[left]] = is_candidate[indices[right]] = True
        return members.select(["cell", "side", "alone", "node"]).filter(is_candidate)

    return (
        tiles.withColumn("step", explode(lit(offsets)))
        # Tiles on opposite sides of the ring would otherwise be paired twice.
        .filter((2 * distance < num_tiles) | (left_tile < distance))
        .withColumns(
            {
                "cell": distance * num_tiles + left_tile,
                "side": col("step") < 0,
                "alone": distance == 0,
            }
        )
        .withColumn("partition", (col("cell") % num_partitions).cast("int"))
        .repartitionById(num_partitions, "partition")
        .groupBy("partition", "cell")
        .applyInArrow(
            find_cell_candidates, "cell long, side boolean, alone boolean, node long"
        )
    )


def _iter_candidate_pairs(
    members: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per block, index pairs of a cell's equal-length vectors whose similarity may reach `threshold`."""
    codes = np.frombuffer(b"".join(members["codes"].to_numpy()), np.int8).reshape(
        len(members), -1
    )
    dtype = np.float32 if codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    scale, error = (
        members[name].to_numpy().astype(dtype) for name in ("scale", "error")
    )
    is_right = members["side"].to_numpy()
    is_self_pair = members["alone"][0].as_py()
    left_indices = np.flatnonzero(~is_right)
    right_indices = np.flatnonzero(~is_right if is_self_pair else is_right)

    for left_start in range(0, len(left_indices), BLOCK_ROWS):
        left = left_indices[left_start : left_start + BLOCK_ROWS]
        left_codes = codes[left].astype(dtype)
        cutoffs = threshold - ROUNDING_MARGIN - error[left]
        for right_start in range(
            left_start if is_self_pair else 0, len(right_indices), BLOCK_ROWS
        ):
            right = right_indices[right_start : right_start + BLOCK_ROWS]
            dot_products = left_codes @ codes[right].astype(dtype).T
            dot_products *= scale[right]
            may_match = (
                dot_products.max(axis=1) * scale[left]
                + (1 + error[left]) * error[right].max()
                >= cutoffs
            )
            candidates = left[may_match]
            upper_bounds = (
                dot_products[may_match] * scale[candidates, None]
                + (1 + error[candidates, None]) * error[right]
            )
            rows, columns = np.nonzero(upper_bounds >= cutoffs[may_match, None])
            pair_left = candidates[rows]
            pair_right = right[columns]
            unique_pairs = pair_left < pair_right if is_self_pair else slice(None)
            yield pair_left[unique_pairs], pair_right[unique_pairs]


def _verify_candidates(
    candidates: DataFrame, unique_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Verify each cell's candidates in full precision, returning each linked vector's link count and group root."""

    def verify_cell(cell: pa.Table) -> pa.Table:
        copy_counts = cell["copies"].to_numpy()
        first_id = cell["first_id"].to_numpy()
        roots = np.arange(len(cell))
        link_counts = np.zeros(len(cell), np.int64)
        for indices in _group_indices_by_length(pc.binary_length(cell["codes"])):
            for left, right in _iter_similar_pairs(cell.take(indices), threshold):
                np.add.at(link_counts, indices[left], copy_counts[indices[right]])
                np.add.at(link_counts, indices[right], copy_counts[indices[left]])
                graph.merge(roots, indices[left], indices[right])
        result = {
            "node": cell["node"],
            "first_id": first_id,
            "root_id": first_id[roots],
            "links": link_counts,
        }
        return pa.table(result).filter(link_counts > 0)

    return (
        skew_safe_join(candidates, unique_vectors, ["node"], "inner")
        .repartition(shuffle_partitions(unique_vectors.sparkSession), "cell")
        .groupBy("cell")
        .applyInArrow(verify_cell, "node long, first_id long, root_id long, links long")
    )


def _iter_similar_pairs(
    members: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    matrix, squared_norms = _scale_vectors(members["embedding"])
    batch_size = max(_RECOMPUTE_BATCH_VALUES // matrix.shape[1], 1)
    for left_indices, right_indices in _iter_candidate_pairs(members, threshold):
        for start in range(0, len(left_indices), batch_size):
            left = left_indices[start : start + batch_size]
            right = right_indices[start : start + batch_size]
            dot_products = np.einsum("ij,ij->i", matrix[left], matrix[right])
            is_similar = (
                dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
                >= threshold
            )
            yield left[is_similar], right[is_similar]
