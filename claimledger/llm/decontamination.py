"""Detect and remove benchmark text in a corpus using a generalised suffix automaton of the test items.

Each document's words are streamed through the automaton, which reports the length of the longest item
substring ending at each word. Documents are never shuffled. A benchmark too large for one automaton
is split into shards, with one pass over the corpus per shard.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from claimledger.llm.frames import (
    make_sliced_udf,
    unique_column_name,
    text_column,
    flatten_struct,
    use_small_batches,
)
from claimledger.llm.spans import SPANS_TYPE, Span, merge_spans, remove_spans
from claimledger.llm.suffix_automaton import SuffixAutomaton
from claimledger.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    make_translation_table,
    split_words,
)
from claimledger.session import pin_as_table

_WORD_TRANSLATION = make_translation_table(ASCII_NON_ALPHANUMERIC)
_MATCH_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}"


class _BenchmarkIndex(NamedTuple):
    """A suffix automaton over the word IDs of a benchmark shard, with n-gram windows indexed by state.

    `windows[state]` maps a window's length to the items that contain it. `marked_suffix[state]` is the
    nearest state with windows along the suffix links, including `state` itself, or 0 if there is none.
    """

    vocabulary: pa.Array
    automaton: tuple
    windows: dict[int, dict[int, set[str | None]]]
    marked_suffix: list[int]
    shortest_window: int


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    item_coverage: float = 1.0,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Annotate each document with its matches against the benchmark `items` (`item_id`, `text`).

    Text is split into words on non-alphanumeric ASCII characters, with A-Z lowercased. A match must span at
    least `window` words or the fraction `item_coverage` of its item. The added columns are `n_words`;
    `n_hit`, the number of matched words; `item_ids`, sorted as strings; and the merged matches as
    `word_spans` (word offsets) and `spans` (character offsets). Each automaton indexes about
    `automaton_bytes` of item text.

    Null and empty texts have no words and match nothing. Items are deduplicated. An item with a null ID
    still matches but is omitted from `item_ids`. Every row of `docs` is returned, including duplicates.
    """
    matches_col = unique_column_name(docs, "findings")
    return flatten_struct(
        _with_matches(docs, matches_col, items, window, item_coverage, automaton_bytes),
        matches_col,
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    max_share: float = 0.5,
    window: int = 10,
    item_coverage: float = 1.0,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove the spans matched by `find_contamination` from each text, leaving other columns unchanged.

    A document is dropped if more than `max_share` of its words match. At 0, any match drops the document.
    """
    matches_col = unique_column_name(docs, "findings")
    matches = col(matches_col)
    result = _with_matches(
        docs, matches_col, items, window, item_coverage, automaton_bytes
    )
    result = result.filter(matches.n_hit <= matches.n_words * max_share)
    return (
        result.withColumn("text", remove_spans(matches.spans)) if max_share else result
    ).drop(matches_col)


def _with_matches(
    docs: DataFrame,
    matches_col: str,
    items: DataFrame,
    window: int,
    item_coverage: float,
    automaton_bytes: int,
) -> DataFrame:
    if window < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "The window must be positive, and the coverage above 0 and at most 1"
        )
    use_small_batches(docs.sparkSession)
    items = items.select(
        col("item_id").cast("string"), text_column().alias("text")
    ).distinct()
    (total_bytes,) = items.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + 1)
    ).first()
    num_shards = math.ceil((total_bytes or 1) / automaton_bytes)
    for shard in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
        matches = _search_index(
            docs,
            _build_index(shard_items, window, item_coverage),
            col(matches_col) if shard else None,
        )
        # Materialize the previous pass so that a task holds only one automaton at a time.
        docs = (pin_as_table(docs) if shard else docs).withColumn(matches_col, matches)
    return docs


def _build_index(items: pa.Table, window: int, item_coverage: float) -> _BenchmarkIndex:
    words = split_words(items["text"].combine_chunks(), _WORD_TRANSLATION)
    sequences = [
        words.codes[start:end].tolist() for start, end in pairwise(words.bounds)
    ]
    automaton = SuffixAutomaton.of(sequences)
    transitions, suffix_links, lengths = automaton

    windows: dict[int, dict[int, set[str | None]]] = {}
    for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
        width = min(window, max(math.ceil(round(item_coverage * len(sequence), 9)), 1))
        state = 0
        for position, word_id in enumerate(sequence, 1):
            state = transitions[state][word_id]
            while lengths[suffix_links[state]] >= width:
                state = suffix_links[state]
            if position >= width:
                windows.setdefault(state, {}).setdefault(width, set()).add(item_id)

    marked_suffix = [0] * len(suffix_links)
    for state in sorted(range(1, len(suffix_links)), key=lengths.__getitem__):
        marked_suffix[state] = (
            state if state in windows else marked_suffix[suffix_links[state]]
        )
    shortest_window = min((min(widths) for widths in windows.values()), default=window)
    return _BenchmarkIndex(
        words.distinct, tuple(automaton), windows, marked_suffix, shortest_window
    )


def _search_index(
    docs: DataFrame, index: _BenchmarkIndex, previous_matches: Column | None
) -> Column:
    """Return a column of the matches of `text` against `index`, merged with any `previous_matches`."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))

    def match_batch(texts: pa.Array, previous_results: pa.Array | None = None) -> tuple:
        words = split_words(texts, _WORD_TRANSLATION)
        spans = defaultdict(list)
        item_ids = defaultdict(set)
        for row, result in enumerate(
            [] if previous_results is None else previous_results.to_pylist()
        ):
            spans[row] += [
                (span["start"], span["end"]) for span in result["word_spans"]
            ]
            item_ids[row].update(result["item_ids"])
        for row, span, matched_ids in _find_occurrences(
            words, _BenchmarkIndex(*broadcast_index.value)
        ):
            spans[row].append(span)
            item_ids[row] |= matched_ids
        word_spans = [merge_spans(spans[row]) for row in range(len(texts))]
        return (
            np.diff(words.bounds),
            [sum(end - start for start, end in row_spans) for row_spans in word_spans],
            [sorted(item_ids[row] - {None}) for row in range(len(texts))],
            word_spans,
            [
                _to_char_spans(texts, words, row, row_spans) if row_spans else []
                for row, row_spans in enumerate(word_spans)
            ],
        )

    return make_sliced_udf(match_batch, _MATCH_SCHEMA)(
        text_column(), *([] if previous_matches is None else [previous_matches])
    )


def _find_occurrences(
    words: TokenizedTexts, index: _BenchmarkIndex
) -> Iterator[tuple[int, Span, set[str | None]]]:
    """Yield the row index, word span and item IDs for every occurrence of an indexed window."""
    automaton = SuffixAutomaton(*index.automaton)
    word_ids = (
        pc.index_in(words.distinct, index.vocabulary)
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    # Out-of-vocabulary words reset the automaton, so only scan the segments between them.
    oov_positions = np.flatnonzero(word_ids < 0)
    starts = np.sort(
        np.concatenate([words.bounds[:-1], oov_positions + 1]), kind="stable"
    )
    ends = np.sort(np.concatenate([words.bounds[1:], oov_positions]), kind="stable")
    is_long_enough = ends - starts >= index.shortest_window
    starts = starts[is_long_enough]
    ends = ends[is_long_enough]
    rows = np.searchsorted(words.bounds, starts, "right") - 1

    for row, row_offset, start, end in np.column_stack(
        [rows, words.bounds[rows], starts, ends]
    ).tolist():
        matches = automaton.matches(word_ids[start:end].tolist())
        for position, (state, match_length) in enumerate(
            matches, start - row_offset + 1
        ):
            while state := index.marked_suffix[state]:
                for width, item_ids in index.windows[state].items():
                    if width <= match_length:
                        yield row, (position - width, position), item_ids
                state = automaton.links[state]


def _to_char_spans(
    texts: pa.Array, words: TokenizedTexts, row: int, word_spans: list[Span]
) -> list[Span]:
    encoded = texts[row].as_py().encode()
    row_offset = words.bounds[row]
    char_spans, byte_offset, char_offset = [], 0, 0
    for word_start, word_end in word_spans:
        byte_start, byte_end = words.byte_span(
            row, row_offset + word_start, row_offset + word_end
        )
        char_start = char_offset + len(encoded[byte_offset:byte_start].decode())
        byte_offset = byte_end
        char_offset = char_start + len(encoded[byte_start:byte_end].decode())
        char_spans.append((char_start, char_offset))
    return char_spans
