"""Exact Jaccard self-join of shingle sets using the size-aware method (Deng, Tao and Li, 2018).

1. Prune documents with too many unshared shingles to have a match, and deduplicate identical sets.
2. Apply prefix filtering: with shingles ordered rarest first, similar sets share two prefix shingles.
   Small sets enumerate the two-element subsets of their prefix. Large sets, which would have too many,
   scan the inverted list of each prefix shingle. The size boundary is chosen to minimize total cost.
3. Compare each set with the leader of its most frequent signature (subset or list). Matching sets are
   connected through the leader, so a large cluster of near duplicates costs one comparison per member.
4. Split each leader's sets into tiles of bounded size. Signatures identify the candidates in each cell
   (pair of tiles), and one task compares them exactly. It returns components, never individual pairs.
"""

from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from claimledger.llm import graph
from claimledger.llm.frames import unique_column_name, with_lookup
from claimledger.llm.shingles import compute_shingle_stats, shingle_set_column
from claimledger.llm.words import bounds_to_run_ids, run_bounds
from claimledger.scale.keyed import skew_safe_join
from claimledger.session import pin_as_table, working_tables

# Mean size of a full tile, in sets and in shingles.
TILE_SETS = 512
TILE_SHINGLES = 1 << 19
# Relative cost of a subset: it is shuffled several times, while an inverted list entry is only read in a join.
SUBSET_COST = 8
# Sets with a longer prefix always scan inverted lists, which bounds the number of subsets per set.
LONGEST_ENUMERATED_PREFIX = 64

_MATRIX_COLUMNS = 2048


def group_by_jaccard_similarity(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest `doc_id` in its component).

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct n-grams
    of `width` words, or a single shingle of all its words if there are fewer. Two documents are linked when
    their Jaccard similarity is at least `threshold`, which must exceed 0.5. There are no false negatives.

    `count_links` adds `n_links`, the number of rows directly linked to each row. This requires comparing
    all near duplicates pairwise, in tiles, so the cost is quadratic in their number.

    Rows whose text is null or has no words are never linked. Neither are rows with a null `doc_id`, whose
    component is null. Rows that share a `doc_id` are all returned and form a single node in the graph.
    """
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    if width < 1 or not 0.5 < ratio <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0.5 and at most 1"
        )
    with working_tables(docs.sparkSession) as pin:
        shingle_stats = pin(compute_shingle_stats(docs, width))
        classes = pin(_get_candidate_classes(shingle_stats, ratio))
        sets = pin(_build_class_sets(docs, classes, width))
        prefixes = pin(_build_prefixes(sets, ratio))
        postings = pin(_build_postings(prefixes, _size_boundary(prefixes), ratio))
        assignments = pin(
            _assign_leaders(postings, sets, None if count_links else ratio)
        )
        cells = _find_candidate_cells(
            pin(_group_postings_by_tile(postings, assignments))
        )
        matches = pin(_compare_cells(cells, sets, ratio))

        members = pin(_expand_class_members(shingle_stats, classes, matches))
        links = (
            members.filter(col("doc_id") != col("first_doc_id"))
            .select("doc_id", "first_doc_id")
            .union(assignments.filter("follows").select("doc_id", "leader_doc_id"))
            .union(matches.select("doc_id", "root_doc_id"))
        )
        components = graph.components(links).toDF("doc_id", "component")
        result = skew_safe_join(members, components, ["doc_id"]).select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
            "n_links",
        )
        return pin_as_table(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component found by `group_by_jaccard_similarity`.

    Rows with a null `doc_id` are all kept. Ties on `doc_id` go to the row whose text sorts first.
    """
    components = group_by_jaccard_similarity(docs, width, threshold).filter(
        col("doc_id").isNotNull()
    )
    root_count = count_if(col("doc_id") == col("component_id"))
    duplicates = pin_as_table(
        components.groupBy("doc_id")
        .agg(root_count.alias("rows"))
        .filter(col("rows") != 1)
    )
    count_col = unique_column_name(docs, "rows")
    unique = (
        with_lookup(docs, col("doc_id"), duplicates, count_col)
        .filter(col(count_col).isNull())
        .drop(count_col)
    )
    tied_ids = pin_as_table(duplicates.filter(col("rows") > 1).select("doc_id"))
    packed = docs.select("doc_id", struct("*").alias("whole"))
    tied_rows = skew_safe_join(packed, tied_ids, ["doc_id"], "left_semi")
    first_rows = tied_rows.groupBy("doc_id").agg(
        min_by("whole", struct("whole.text")).alias("first")
    )
    return unique.union(first_rows.select("first.*"))


def _ceil_times(value: Column, ratio: Fraction) -> Column:
    return _floor_times(
        value * ratio.numerator + ratio.denominator - 1, Fraction(1, ratio.denominator)
    )


def _floor_times(value: Column, ratio: Fraction) -> Column:
    return call_function(
        "div", value.cast("long") * ratio.numerator, lit(ratio.denominator)
    )


def _meets_threshold[T: (Column, np.ndarray)](
    overlap: T, size: T, other_size: T, ratio: Fraction
) -> T:
    """Check whether the Jaccard similarity is at least `ratio`, using integer arithmetic."""
    return (
        overlap * ratio.denominator >= (size + other_size - overlap) * ratio.numerator
    )


def _get_candidate_classes(shingle_stats: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the distinct sets with enough shared shingles to match another, each with its smallest `doc_id`."""
    size = col("size")
    return (
        shingle_stats.filter(col("doc_id").isNotNull() & (size > 0))
        .filter(size - col("private") >= _ceil_times(size, ratio))
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("set_id", monotonically_increasing_id())
    )


def _build_class_sets(docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text")
    first_docs = skew_safe_join(
        texts, classes.select("doc_id"), ["doc_id"], "left_semi"
    )
    sets = (
        first_docs.select(shingle_set_column(width).alias("set"))
        .select("set.*")
        .dropDuplicates(["digest"])
    )
    return sets.join(classes, "digest").drop("digest")


def _build_prefixes(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Build each set's prefix: enough of its rarest shared shingles that every matching set contains two."""
    shingles = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    frequencies = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("sets"))
        .filter(col("sets") > 1)
    )
    prefix_length = (col("shared") - _ceil_times(col("size"), ratio) + 2).cast("int")
    return (
        skew_safe_join(shingles, frequencies, ["shingle"], "inner")
        .groupBy("set_id", "size")
        .agg(
            collect_list(struct("sets", "shingle")).alias("prefix"),
            count("*").alias("shared"),
            (F.sum(log("sets")) / col("size")).alias("typicality"),
        )
        .filter(prefix_length >= 2)
        .withColumn("prefix", F.slice(sort_array("prefix"), 1, prefix_length))
    )


def _size_boundary(prefixes: DataFrame) -> int:
    """Return the maximum size of a small set, chosen to minimize total enumeration and scan cost."""
    prefix_length = F.size("prefix").cast("long")
    enumeration_cost = prefix_length * (prefix_length - 1) / 2 * SUBSET_COST
    # Inverted lists are read tile by tile, so the scan cost levels off once their sets fill a tile.
    scan_cost = aggregate(
        "prefix.sets", lit(0.0), lambda acc, n: acc + least(n, lit(TILE_SETS))
    )
    # Four size classes per doubling, so at most about a hundred rows are collected.
    costs = sorted(
        prefixes.groupBy(floor(log2("size") * 4).alias("size_class"))
        .agg(F.max("size"), F.max(prefix_length), F.sum(enumeration_cost - scan_cost))
        .drop("size_class")
        .collect()
    )
    candidates = [(0.0, 0)]
    for (size, max_prefix_length, _), cost in zip(
        costs, accumulate(delta for *_, delta in costs)
    ):
        if max_prefix_length > LONGEST_ENUMERATED_PREFIX:
            break
        candidates.append((cost, size))
    return min(candidates)[1]


def _build_postings(prefixes: DataFrame, boundary: int, ratio: Fraction) -> DataFrame:
    """Emit a posting per prefix subset of small sets, and per prefix shingle of large sets or their candidates.

    `evidence` is the number of shared shingles that `signature` represents. `largest` is the maximum size
    of a matching set, assuming this shingle is among the first two that the sets share.
    """
    prefix = col("prefix")
    size = col("size")
    shared = col("shared")

    def make_posting(position: Column, *entries: Column) -> Column:
        max_overlap = least(shared, shared - position + 1)
        return struct(
            xxhash64(*[entry.shingle for entry in entries]).alias("signature"),
            lit(len(entries)).alias("evidence"),
            (_floor_times(max_overlap, (1 + ratio) / ratio) - size).alias("largest"),
        )

    def make_subset_postings(last: Column, position: Column) -> Column:
        return transform(
            F.slice(prefix, 1, position),
            lambda first: make_posting(position, first, last),
        )

    list_postings = transform(
        prefix, lambda entry, position: make_posting(position, entry)
    )
    subset_postings = flatten(transform(prefix, make_subset_postings))
    small_set_postings = concat(
        subset_postings, F.filter(list_postings, lambda entry: entry.largest > boundary)
    )
    postings = when(size <= boundary, small_set_postings).otherwise(list_postings)
    return prefixes.select("set_id", "size", "typicality", inline(postings))


def _assign_leaders(
    postings: DataFrame, sets: DataFrame, ratio: Fraction | None
) -> DataFrame:
    """Assign a `leader` to each set that has a candidate, and flag in `follows` whether the two match.

    A signature's leader is its set with the highest `typicality`. If `ratio` is None, `follows` is false.
    """
    signature_stats = postings.groupBy("signature").agg(
        count("*").alias("sets"), F.max(struct("typicality", "set_id")).alias("leader")
    )
    assignments = (
        skew_safe_join(
            postings, signature_stats.filter(col("sets") > 1), ["signature"], "inner"
        )
        .groupBy("set_id")
        .agg(F.max(struct("sets", "leader")).leader.set_id.alias("leader"))
    )
    leaders = sets.select("set_id", "doc_id", "shingles").toDF(
        "leader", "leader_doc_id", "theirs"
    )
    paired = skew_safe_join(
        sets.join(assignments, "set_id"), leaders, ["leader"], "inner"
    )
    overlap = F.size(array_intersect("shingles", "theirs")).cast("long")
    is_match = (
        _meets_threshold(overlap, col("size"), F.size("theirs"), ratio)
        if ratio
        else lit(False)
    )
    return paired.select(
        "set_id", "doc_id", "size", "leader", "leader_doc_id", is_match.alias("follows")
    )


def _group_postings_by_tile(postings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate postings by signature and tile. A tile is one hash bucket (`part`) of a `family`."""
    members = assignments.select(
        "set_id", "size", struct("leader", "follows").alias("family")
    )
    num_tiles = ceil(greatest(count("*") / TILE_SETS, F.sum("size") / TILE_SHINGLES))
    tile_counts = members.groupBy("family").agg(num_tiles.alias("parts"))
    tiles = skew_safe_join(members, tile_counts, ["family"]).select(
        "set_id", "family", pmod(xxhash64("set_id"), col("parts")).alias("part")
    )
    return (
        skew_safe_join(postings, tiles, ["set_id"], "inner")
        .groupBy("signature", "evidence", "family", "part")
        .agg(
            F.min("size").alias("smallest"),
            F.max("largest").alias("largest"),
            collect_list("set_id").alias("members"),
        )
    )


def _find_candidate_cells(postings: DataFrame) -> DataFrame:
    """Find tile pairs that share a subset or two inverted lists, and return the `set_id`s on each `side`."""
    other_postings = postings.toDF(
        *[name if name == "signature" else f"other_{name}" for name in postings.columns]
    )
    family = col("family")
    other_family = col("other_family")
    tile = struct(family, "part")
    other_tile = struct(other_family.alias("family"), col("other_part").alias("part"))
    # Join families before tiles to avoid pairing sets that already match the same leader.
    families = other_postings.select("signature", "other_family").distinct()
    probes = skew_safe_join(postings, families, ["signature"], "inner").filter(
        (family < other_family) | ((family == other_family) & ~family.follows)
    )
    tile_pairs = (
        skew_safe_join(probes, other_postings, ["signature", "other_family"], "inner")
        .filter((tile < other_tile) | ((tile == other_tile) & (F.size("members") > 1)))
        .filter(
            (col("smallest") <= col("other_largest"))
            & (col("other_smallest") <= col("largest"))
        )
    )

    def union(members: Column) -> Column:
        return array_distinct(flatten(collect_list(members)))

    sides = array(
        union(col("members")), union(when(tile != other_tile, col("other_members")))
    )
    return (
        tile_pairs.groupBy(array(tile, other_tile).cast("string").alias("cell"))
        .agg(F.sum("evidence").alias("evidence"), sides.alias("sides"))
        .filter(col("evidence") >= 2)
        .select("cell", posexplode("sides").alias("side", "members"))
        .select("cell", "side", explode("members").alias("set_id"))
    )


def _compare_cells(cells: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Compare the sets in each cell, returning each matched set's linked row count and local component root."""

    def compare_cell(cell: pa.Table) -> pa.Table:
        side, size, copies, doc_id = (
            cell[name].to_numpy() for name in ("side", "size", "copies", "doc_id")
        )
        left = np.flatnonzero(side == 0)
        right = np.flatnonzero(side == 1) if side.any() else left
        overlaps = _count_overlaps(
            pc.list_flatten(cell["shingles"]).to_numpy(), size, left, right
        )
        is_match = _meets_threshold(
            overlaps, size[left, None], size[None, right], ratio
        )
        rows, columns = np.nonzero(is_match if side.any() else np.triu(is_match, 1))
        src, dst = left[rows], right[columns]

        roots = np.arange(len(cell))
        graph.merge(roots, src, dst)
        sum_by_set = partial(np.bincount, minlength=len(cell))
        link_counts = (
            sum_by_set(src, copies[dst]) + sum_by_set(dst, copies[src])
        ).astype(np.int64)
        result = {
            "set_id": cell["set_id"],
            "doc_id": doc_id,
            "root_doc_id": doc_id[roots],
            "links": link_counts,
        }
        return pa.table(result).filter(link_counts > 0)

    sets_by_cell = skew_safe_join(cells, sets, ["set_id"], "inner").groupBy("cell")
    return sets_by_cell.applyInArrow(
        compare_cell, "set_id long, doc_id long, root_doc_id long, links long"
    )


def _count_overlaps(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles each `left` set shares with every other set in `right`, using a matrix product."""
    order = np.argsort(shingles)
    occurrences = np.diff(run_bounds(shingles[order]))
    order = order[np.repeat(occurrences > 1, occurrences)]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    runs = run_bounds(shingles[order])

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(runs) - 1, _MATRIX_COLUMNS):
        bounds = runs[start : start + _MATRIX_COLUMNS + 1]
        incidence = np.zeros((len(sizes), len(bounds) - 1), np.float32)
        incidence[set_indices[bounds[0] : bounds[-1]], bounds_to_run_ids(bounds)] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _expand_class_members(
    shingle_stats: DataFrame, classes: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return every row with the first `doc_id` that has the same shingle set, and that set's link count."""
    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    class_stats = classes.join(link_counts, "set_id", "left").select(
        "digest",
        col("doc_id").alias("first_doc_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    digest = when(col("doc_id").isNotNull(), col("digest"))
    doc_stats = shingle_stats.select(
        "doc_id", col("size").alias("n_shingles"), digest.alias("digest")
    )
    return (
        skew_safe_join(doc_stats, class_stats, ["digest"])
        .drop("digest")
        .fillna(0, ["n_links"])
    )
