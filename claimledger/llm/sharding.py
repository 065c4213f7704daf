"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Splitters are found without shuffling the documents. Each pass scans a narrow table of keys and sizes
and counts the exact bytes between candidate boundaries (probes). The next pass refines only the bins
where a splitter is still too far from its target. The full rows are then shuffled once.
"""

import bisect
import math
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from claimledger.llm.frames import unique_column_name
from claimledger.session import pin_as_table, shuffle_partitions, working_tables

PROBES_PER_CELL = 32
# Within a shard, tied rows totalling at most this many bytes are not worth splitting across tasks.
_SMALL_PARTITION_BYTES = 16 << 20

# A row's sort key is a 128-bit integer: its key in the high 64 bits and its tiebreaker in the low 64.
_UINT64_RANGE = 1 << 64
_SIGN_OFFSET = 1 << 63
_MAX_SORT_KEY = _UINT64_RANGE**2 - 1


class _HistogramBin(NamedTuple):
    """Stats for the rows between two probes: min and max sort key, row count, total bytes and max row size."""

    first: int
    last: int
    rows: int
    bytes: int
    largest: int

    @property
    def one_key(self) -> bool:
        return self.first // _UINT64_RANGE == self.last // _UINT64_RANGE

    def probes(self) -> set[int]:
        """Return evenly spaced probes that subdivide the bin, on key boundaries if it spans multiple keys."""
        unit = 1 if self.one_key else _UINT64_RANGE
        first = self.first // unit
        span = self.last // unit - self.first // unit
        return {
            (first + 1 + span * step // PROBES_PER_CELL) * unit
            for step in range(PROBES_PER_CELL)
        }


class _Splitters(NamedTuple):
    """Lower bounds of all partitions but the first, the row count below each, and whether shards are balanced."""

    places: list[int]
    rows_below: list[int]
    are_close: bool


def stored_bytes() -> Column:
    """Return a document's stored size in bytes: its UTF-8 text plus one separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add a zero-based `shard` and `slot` (row index within the shard), and return the rows in that order.

    Shards are ranges of the integer `key`. It defaults to a hash of the text, which randomises the corpus
    order and keeps identical texts adjacent. Each splitter is within `tolerance` times the mean shard size
    of its target, or half the largest row size if that is greater. Rows sharing a key are split, by
    `doc_id`, only when needed to meet this bound. Each shard is sorted in enough partitions to use all of
    the session's shuffle partitions, so it does not have to fit in a single task.

    Null text is treated as empty, and null keys sort first. Small inputs may leave some shards empty. Rows
    with the same key and `doc_id` (which may be null) are consecutive. If a splitter has to separate them,
    the corpus is first materialised with a per-row ID that serves as the final tiebreaker.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = docs.sparkSession
    key = xxhash64(coalesce("text", lit(""))) if key is None else key.cast("long")
    key = coalesce(key, lit(-_SIGN_OFFSET)).alias("key")
    tiebreaker = xxhash64("doc_id")
    sort_key_col = unique_column_name(docs, "place")
    partition_col = unique_column_name(docs, "piece")
    partitions_per_shard = math.ceil(shuffle_partitions(spark) / num_shards)

    def compute_splitters(df: DataFrame) -> _Splitters:
        with working_tables(spark) as materialize:
            sizes = materialize(
                df.select(
                    col(sort_key_col).alias("place"), stored_bytes().alias("bytes")
                )
            )
            return _find_splitters(sizes, num_shards, partitions_per_shard, tolerance)

    keyed_docs = docs.withColumn(sort_key_col, struct(key, tiebreaker.alias("tie")))
    if not (splitters := compute_splitters(keyed_docs)).are_close:
        salted_tiebreaker = tiebreaker.bitwiseXOR(
            shiftrightunsigned(xxhash64(monotonically_increasing_id()), 16)
        )
        keyed_docs = pin_as_table(
            docs.withColumn(sort_key_col, struct(key, salted_tiebreaker.alias("tie")))
        )
        splitters = compute_splitters(keyed_docs)

    row_offsets = [0, *splitters.rows_below]
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    slot_offset = get(from_json(lit(str(slot_offsets)), "array<long>"), partition_col)
    window = Window.partitionBy(partition_col).orderBy(
        f"{sort_key_col}.key", f"{sort_key_col}.tie"
    )
    return (
        keyed_docs.withColumn(
            partition_col, _make_range_partitioner(splitters.places)(sort_key_col)
        )
        .repartitionById(len(row_offsets), partition_col)
        .withColumn("shard", (col(partition_col) / partitions_per_shard).cast("int"))
        .withColumn("slot", slot_offset + row_number().over(window) - 1)
        .drop(sort_key_col, partition_col)
    )


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)


def _find_splitters(
    sizes: DataFrame, num_shards: int, partitions_per_shard: int, tolerance: float
) -> _Splitters:
    num_partitions = num_shards * partitions_per_shard
    num_bins = num_partitions * PROBES_PER_CELL
    bins = _build_histogram(
        sizes,
        [
            _UINT64_RANGE * step // num_bins * _UINT64_RANGE
            for step in range(1, num_bins)
        ],
    )
    if not bins:
        return _Splitters([], [], True)
    total_bytes = sum(bin_.bytes for bin_ in bins)
    max_error = tolerance * total_bytes / num_shards
    max_single_key_error = max(max_error, max(bin_.largest for bin_ in bins) / 2)
    while True:
        bytes_below = [0, *accumulate(bin_.bytes for bin_ in bins)]
        splits, bin_edges, probes, is_balanced = [], set(), set(), True
        for partition in range(1, num_partitions):
            target = total_bytes * partition / num_partitions
            index = bisect.bisect_right(bytes_below, target) - 1
            error, split = min(
                (target - bytes_below[index], index),
                (bytes_below[index + 1] - target, index + 1),
            )
            bin_ = bins[index]
            splits.append(split)
            bin_edges |= {bin_.first, min(bin_.last + 1, _MAX_SORT_KEY)}
            if error <= (max_single_key_error if bin_.one_key else max_error):
                continue
            if bin_.first < bin_.last:
                probes |= bin_.probes()
            elif partition % partitions_per_shard == 0 or bin_.bytes > max(
                total_bytes / num_partitions, _SMALL_PARTITION_BYTES
            ):
                is_balanced = False
        if not probes:
            bin_starts = [*(bin_.first for bin_ in bins), _MAX_SORT_KEY]
            rows_below = [0, *accumulate(bin_.rows for bin_ in bins)]
            return _Splitters(
                [bin_starts[i] for i in splits],
                [rows_below[i] for i in splits],
                is_balanced,
            )
        bins = _build_histogram(sizes, sorted(bin_edges | probes))


def _build_histogram(sizes: DataFrame, probes: Sequence[int]) -> list[_HistogramBin]:
    """Return the non-empty bins between the sorted `probes`. Collects at most one row per bin to the driver."""
    bins = sizes.groupBy(_make_range_partitioner(probes)("place").alias("cell")).agg(
        F.min("place"), F.max("place"), count("*"), F.sum("bytes"), F.max("bytes")
    )
    return sorted(
        _HistogramBin(_encode_sort_key(*first), _encode_sort_key(*last), *stats)
        for _, first, last, *stats in bins.collect()
    )


def _encode_sort_key(key: int, tiebreaker: int) -> int:
    return (key + _SIGN_OFFSET) * _UINT64_RANGE + tiebreaker + _SIGN_OFFSET


def _make_range_partitioner(boundaries: Sequence[int]) -> Callable[[str], Column]:
    """Build a UDF that maps a sort key to its range index: the number of sorted `boundaries` at or below it."""
    encoded_boundaries = np.array(
        [boundary.to_bytes(16) for boundary in boundaries], "S16"
    )

    @arrow_udf("int")
    def find_range_index(sort_keys: pa.Array) -> pa.Array:
        fields = np.column_stack(
            [field.to_numpy() for field in sort_keys.flatten()]
        ).view(np.uint64)
        encoded_keys = (
            (fields ^ np.uint64(_SIGN_OFFSET)).astype(">u8").view("S16").ravel()
        )
        return pa.array(
            np.searchsorted(encoded_boundaries, encoded_keys, "right"), pa.int32()
        )

    return find_range_index
