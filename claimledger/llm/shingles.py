"""Word shingle sets and counts of the shingles unique to each document.

Each shingle is represented by a 64-bit hash, and each set by a 128-bit digest of its sorted hashes.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from claimledger.llm.frames import make_sliced_udf, text_column, use_small_batches
from claimledger.llm.words import (
    WHITESPACE,
    lengths_to_bounds,
    make_translation_table,
    run_bounds,
    iter_slices,
    split_words,
)
from claimledger.session import shuffle_partitions

# Each task buffers shingles into packs and emits each pack as one block per hash bucket. A bucket holds the
# shingles of about BUCKET_BYTES of text. Beyond a few terabytes, pack and bucket sizes grow with the square root
# of the corpus size so that blocks amortise per-row overhead: 23 million shingles and 140 MB at 100 TB.
PACK_SHINGLES = 1 << 20
BUCKET_BYTES = 16 << 20
BLOCK_SHINGLES = 32
_BYTES_PER_WORD = 6

_WORD_TRANSLATION = make_translation_table(WHITESPACE)
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The low bits of a hash are replaced with its owner: the document's index within the pack.
_OWNER_BITS = 16

_MEMBER_TYPE = pa.struct(
    {"doc_id": pa.int64(), "size": pa.int64(), "digest": pa.binary()}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "pack": pa.int64(),
        "keys": pa.binary(),
        "owners": pa.binary(),
        "members": pa.list_(_MEMBER_TYPE),
    }
)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes.

    A text with fewer than `width` words has one shingle, or none if it has no words.
    """
    for row_slice in iter_slices(texts):
        words = split_words(texts[row_slice], _WORD_TRANSLATION)
        distinct_words = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)[
            words.codes
        ]
        window_hashes = _hash_windows(word_hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= width:
                sorted_hashes = np.sort(window_hashes[start : end - width + 1])
                yield sorted_hashes[run_bounds(sorted_hashes)[:-1]]
            else:
                yield _hash_windows(word_hashes[start:end], max(end - start, 1))


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    window_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes += word_hashes[offset : offset + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> 29
    return window_hashes


def shingle_set_column(width: int) -> Column:
    """Return a struct column with the `shingles` of `text` and their `digest`."""

    def compute_shingles(texts: pa.Array) -> tuple[list[bytes], list[np.ndarray]]:
        shingle_sets = [
            shingles.view(np.int64) for shingles in iter_shingle_sets(texts, width)
        ]
        return list(map(xxh3_128_digest, shingle_sets)), shingle_sets

    return make_sliced_udf(compute_shingles, "digest binary, shingles array<long>")(
        text_column()
    )


def compute_shingle_stats(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's `doc_id`, shingle set `size` and `digest`, and count of unshared shingles (`private`).

    This is the only shuffle that includes every shingle, so each is reduced to six bytes: a truncated hash
    and the document's index within its pack. Shingles are deduplicated per pack, so common ones do not become
    hot keys. Shingles whose truncated hashes collide are counted as shared, which makes `private` a
    lower bound.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), text_column().alias("text"))
    num_partitions = shuffle_partitions(docs.sparkSession)
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    bucket_bytes = max(
        BUCKET_BYTES, math.isqrt(total_bytes * BLOCK_SHINGLES * _BYTES_PER_WORD)
    )
    num_buckets = num_partitions * math.ceil(
        total_bytes / bucket_bytes / num_partitions
    )
    block_schema = from_arrow_schema(_BLOCK_SCHEMA)
    return (
        texts.mapInArrow(
            partial(_emit_packs, width=width, buckets=num_buckets), block_schema
        )
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_keep_unique_shingles, block_schema)
        .groupBy("pack")
        .applyInArrow(
            _count_unique_shingles,
            "doc_id long, size long, digest binary, private long",
        )
    )


def _emit_packs(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    flush_threshold = max(PACK_SHINGLES, buckets * BLOCK_SHINGLES)
    partition_id = TaskContext.get().partitionId()
    doc_ids = []
    shingle_sets = []
    num_buffered = 0
    pack_index = 0
    for batch in batches:
        for doc_id, shingles in zip(
            batch["doc_id"].to_pylist(), iter_shingle_sets(batch["text"], width)
        ):
            doc_ids.append(doc_id)
            shingle_sets.append(shingles)
            num_buffered += len(shingles)
            if num_buffered >= flush_threshold or len(shingle_sets) == 2**_OWNER_BITS:
                yield _partition_pack(
                    (partition_id, pack_index), doc_ids, shingle_sets, buckets
                )
                doc_ids = []
                shingle_sets = []
                num_buffered = 0
                pack_index = pack_index + 1
    if shingle_sets:
        yield _partition_pack(
            (partition_id, pack_index), doc_ids, shingle_sets, buckets
        )


def _partition_pack(
    origin: tuple[int, int],
    doc_ids: list[int | None],
    shingle_sets: list[np.ndarray],
    buckets: int,
) -> pa.RecordBatch:
    """Split a pack into one block per non-empty bucket, plus a metadata block listing its documents.

    Within a block, keys that occur once in the pack come first and are aligned with `owners`.
    """
    members = list(
        zip(doc_ids, map(len, shingle_sets), map(xxh3_128_digest, shingle_sets))
    )
    # A retried task may build different packs. A content-based ID stops one from receiving another's counts.
    pack_id = xxh3_64_intdigest(repr((origin, members)).encode()) >> 1
    blocks = [
        {
            "bucket": pack_id % buckets,
            "pack": pack_id,
            "keys": b"",
            "owners": b"",
            "members": members,
        }
    ]

    entries = np.concatenate(
        [
            hashes >> _OWNER_BITS << _OWNER_BITS | owner
            for owner, hashes in enumerate(shingle_sets)
        ]
    )
    entries.sort()
    bucket_starts = (
        np.arange(buckets, dtype=np.uint64) * (2 ** (64 - _OWNER_BITS) // buckets)
        << _OWNER_BITS
    )
    bounds = np.append(np.searchsorted(entries, bucket_starts), len(entries))
    for bucket in np.flatnonzero(np.diff(bounds)).tolist():
        bucket_entries = entries[bounds[bucket] : bounds[bucket + 1]]
        runs = run_bounds(bucket_entries >> _OWNER_BITS)
        distinct = bucket_entries[runs[:-1]]
        is_unique = np.diff(runs) == 1
        keys = (
            np.concatenate([distinct[is_unique], distinct[~is_unique]]) >> _OWNER_BITS
        ).astype(np.uint32)
        owners = distinct[is_unique].astype(np.uint16)
        blocks.append(
            {
                "bucket": bucket,
                "pack": pack_id,
                "keys": keys.tobytes(),
                "owners": owners.tobytes(),
            }
        )
    return pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def _keep_unique_shingles(blocks: pa.Table) -> pa.Table:
    """Filter each block's owners to those whose key occurs exactly once in the bucket."""
    keys = [np.frombuffer(block, np.uint32) for block in blocks["keys"].to_pylist()]
    starts = lengths_to_bounds(np.array([len(block) for block in keys]))
    indexed_keys = np.concatenate(keys, dtype=np.uint64)
    indexed_keys <<= 32
    indexed_keys |= np.arange(len(indexed_keys), dtype=np.uint32)
    indexed_keys.sort()
    is_boundary = np.ones(len(indexed_keys) + 1, bool)
    is_boundary[1:-1] = (indexed_keys[1:] ^ indexed_keys[:-1]) >= 2**32
    is_unique = np.zeros(len(indexed_keys), bool)
    is_unique[indexed_keys.astype(np.uint32)] = is_boundary[:-1] & is_boundary[1:]

    filtered_owners = []
    for start, block in zip(starts, blocks["owners"].to_pylist()):
        owners = np.frombuffer(block, np.uint16)
        filtered_owners.append(
            np.sort(
                owners[is_unique[start : start + len(owners)]], kind="stable"
            ).tobytes()
        )
    columns = [
        blocks["bucket"],
        blocks["pack"],
        [b""] * len(blocks),
        filtered_owners,
        blocks["members"],
    ]
    return pa.table(columns, schema=_BLOCK_SCHEMA)


def _count_unique_shingles(blocks: pa.Table) -> pa.Table:
    """Count each document's unshared shingles across the filtered blocks of one pack."""
    members = pa.Table.from_struct_array(
        pc.list_flatten(blocks["members"].combine_chunks())
    )
    owners = np.frombuffer(b"".join(blocks["owners"].to_pylist()), np.uint16)
    return members.append_column(
        "private", [np.bincount(owners, minlength=len(members))[: len(members)]]
    )
