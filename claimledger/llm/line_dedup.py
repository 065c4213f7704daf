"""Deduplicate paragraphs, lines and passages across a corpus by hashing units of text.

Each unit is normalized and hashed, the digests are grouped over the whole corpus, and every occurrence but
the first is removed. Only digests and offsets are grouped, never text. A passage pasted into the middle of
a line does not produce a duplicate line, so sentences are also treated as units by default.
"""

import re
import unicodedata
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate, pairwise
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from claimledger.llm.frames import unique_column_name, text_column, use_small_batches, with_lookup
from claimledger.llm.spans import SPANS_TYPE, remove_spans
from claimledger.llm.words import iter_slices
from claimledger.scale.keyed import skew_safe_join
from claimledger.session import pin_as_table, working_tables

# Delimiter for each unit type. A unit includes its trailing whitespace.
UNIT_DELIMITERS = {
    "paragraph": re.compile(r"\n[^\S\n]*\n\s*"),
    "line": re.compile(r"\n\s*"),
    "sentence": re.compile(r"[\n.!?。！？](?:\s+|(?<![.!?]))"),
}
# Unit types to compare, each with the minimum word count needed to rule out a coincidental match.
DEFAULT_UNITS = MappingProxyType({"line": 4, "sentence": 8})

# Units are keyed by 96 bits of their digest.
_DIGEST_DTYPE = np.dtype([("high", np.int64), ("low", np.int32), ("unused", np.int32)])
_UNIT_KEY = ["high", "low"]
_DOCUMENT_KEY = ["rank", "doc_id", "version"]
# A unit's character and word offsets, whether it ends the text, and whether it meets the minimum word count.
_SPAN_COLUMNS = ["start", "end", "start_word", "end_word", "closing", "telling"]


def remove_duplicate_units(
    docs: DataFrame, units: Mapping[str, int] = DEFAULT_UNITS, rank: Column | None = None
) -> DataFrame:
    """Remove duplicate units from `text`, and add their character spans in the original text as `removed`.

    `units` maps unit types (paragraph, line, sentence) to a minimum word count. A duplicate that meets the
    minimum is removed along with any adjacent shorter duplicates. A run of only short duplicates is removed
    if its total word count reaches the largest minimum, or if it covers the whole text.

    Units are compared ignoring differences in case, Unicode compatibility form and whitespace. The first
    occurrence is kept, ordered by `rank` (an integer), then `doc_id`, nulls last, then position. Duplicates
    within a single document are therefore removed too.

    Every row is returned. Null text stays null, and fully duplicated text becomes empty. Rows with the same
    rank, `doc_id` and text are treated as one document and all get the same result.
    """
    if not units or not units.keys() <= UNIT_DELIMITERS.keys():
        raise ValueError(f"The kinds of unit are {', '.join(UNIT_DELIMITERS)}")
    use_small_batches(docs.sparkSession)
    max_long = F.lit(2**63 - 1)
    doc_key = F.struct(
        F.coalesce(F.lit(0) if rank is None else rank.cast("long"), max_long).alias("rank"),
        F.coalesce(F.col("doc_id").cast("long"), max_long).alias("doc_id"),
        F.xxhash64("text").alias("version"),
    )
    texts = docs.select(doc_key.alias("document"), text_column().alias("text")).select("document.*", "text")
    schema = (
        "rank long, doc_id long, version long, start int, end int, start_word int, end_word int, "
        "closing boolean, telling boolean, high long, low int"
    )
    position = F.struct(*_DOCUMENT_KEY, "start")

    with working_tables(docs.sparkSession) as pin:
        occurrences = pin(texts.mapInArrow(partial(_hash_units, units=dict(units)), schema))
        # Filter by count first: most units occur once, and counting is far cheaper than finding the earliest.
        duplicate_keys = pin(occurrences.groupBy(*_UNIT_KEY).count().where(F.col("count") > 1).drop("count"))
        candidates = pin(skew_safe_join(occurrences, duplicate_keys, _UNIT_KEY, "left_semi"))
        earliest = candidates.groupBy(*_UNIT_KEY).agg(F.min(position).alias("earliest"))
        duplicates = skew_safe_join(candidates, earliest, _UNIT_KEY).where(position != F.col("earliest"))
        removal_spans = pin_as_table(_find_removable_runs(duplicates, max(units.values())))

    spans_col = unique_column_name(docs, "spans")
    removed = F.coalesce(spans_col, F.array().cast(SPANS_TYPE))
    docs_with_spans = with_lookup(docs, doc_key, removal_spans, spans_col)
    return docs_with_spans.withColumns({"text": remove_spans(removed), "removed": removed}).drop(spans_col)


def _split_units(text: str, units: dict[str, int]) -> Iterator[tuple[tuple[int, ...], bytes]]:
    """Yield the `_SPAN_COLUMNS` values and the digest of each unit that contains words."""
    min_words_by_span = {}
    for unit_type, min_words in sorted(units.items(), key=lambda unit: -unit[1]):
        ends = [match.end() for match in UNIT_DELIMITERS[unit_type].finditer(text)]
        min_words_by_span |= dict.fromkeys(zip([0, *ends], [*ends, len(text)]), min_words)
    bounds = sorted({offset for span in min_words_by_span for offset in span})
    word_counts = (len(text[start:end].split()) for start, end in pairwise(bounds))
    word_offsets = dict(zip(bounds, accumulate(word_counts, initial=0)))
    for (start, end), min_words in min_words_by_span.items():
        if words := unicodedata.normalize("NFKC", text[start:end]).casefold().split():
            span_values = start, end, word_offsets[start], word_offsets[end], end == len(text), len(words) >= min_words
            yield span_values, xxh3_128_digest(" ".join(words).encode())


def _hash_units(batches: Iterator[pa.RecordBatch], units: dict[str, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            flat_values, digests = [], []
            for row, text in enumerate(batch["text"][row_slice].to_pylist(), row_slice.start):
                for span_values, digest in _split_units(text or "", units):
                    flat_values += row, *span_values
                    digests.append(digest)
            rows, *offsets, is_last, is_long = np.array(flat_values, np.int32).reshape(-1, 1 + len(_SPAN_COLUMNS)).T
            digest_parts = np.frombuffer(b"".join(digests), _DIGEST_DTYPE)
            doc_keys = {name: batch[name].take(rows) for name in _DOCUMENT_KEY}
            spans = dict(zip(_SPAN_COLUMNS, [*offsets, is_last > 0, is_long > 0]))
            yield pa.record_batch(doc_keys | spans | {name: digest_parts[name] for name in _UNIT_KEY})


def _find_removable_runs(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Find each document's runs of adjacent duplicates that cover a long unit, `min_words` or the whole text.

    A run's word count is a difference of offsets, so words in both a line and a sentence are counted once.
    Rows are deduplicated first, so a window partition covers one text no matter how often its row occurs.
    """
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    is_whole_text = (F.min("start_word") == 0) & F.bool_or("closing")
    is_removable = F.bool_or("telling") | (F.max("end_word") - F.min("start_word") >= min_words) | is_whole_text
    # Leading blank lines belong to no unit, so they are removed only when the whole text is.
    start = F.when(is_whole_text, 0).otherwise(F.min("start"))
    return (
        duplicates.select(*_DOCUMENT_KEY, *_SPAN_COLUMNS)
        .distinct()
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "run")
        .agg(start.alias("start"), F.max("end").alias("end"), is_removable.alias("telling"))
        .where("telling")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
        .select(F.struct(*_DOCUMENT_KEY).alias("document"), "spans")
    )
