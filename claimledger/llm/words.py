"""Tokenize a batch of texts within a task, without allocating a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take about 20x the memory of the input text, so tasks process texts in slices.
SLICE_BYTES = 2 << 20

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def make_translation_table(separators: bytes, lower: bool = True) -> bytes:
    """Build a `bytes.translate` table that maps `separators` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about `slice_bytes` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in pairwise(run_bounds((np.cumsum(sizes) - sizes) // slice_bytes)):
        yield slice(int(start), int(end))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_by_run(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each run. Empty runs sum to 0."""
    return np.diff(lengths_to_bounds(values)[bounds])


def translate_texts(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated texts as one UTF-8 buffer, each followed by a space, and their boundary offsets."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([*parts, b""]).translate(table)
    return np.frombuffer(data, np.uint8), lengths_to_bounds(
        np.array([len(part) + 1 for part in parts])
    )


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words of a batch of texts. Text `i` is `codes[bounds[i]:bounds[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    text_starts: np.ndarray

    def byte_span(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Return the UTF-8 byte range of words `start` to `end` (exclusive), relative to their text."""
        text_offset = self.text_starts[text_index]
        return int(self.edges[2 * start] - text_offset), int(
            self.edges[2 * end - 1] - text_offset
        )


def split_words(texts: pa.Array, table: bytes) -> TokenizedTexts:
    """Tokenize `texts` on the separators in a table from `make_translation_table`.

    Each word is dictionary-encoded as its index in `distinct`, so work that depends only on its
    spelling can be done once per distinct word. Null texts produce no words.
    """
    data, text_bounds = translate_texts(texts, table)
    edges = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    offsets = np.append(edges, len(data))
    words_and_gaps = pa.LargeStringArray.from_buffers(
        len(edges), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    encoded = words_and_gaps.take(np.arange(0, len(edges), 2)).dictionary_encode()
    bounds = np.searchsorted(edges[::2], text_bounds)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, edges, text_bounds[:-1]
    )
