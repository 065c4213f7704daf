"""Helpers for merging and removing text spans, given as zero-based, half-open `[start, end)` ranges."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, size, when

from claimledger.llm.frames import make_sliced_udf, text_column

SPANS_TYPE = "array<struct<start: int, end: int>>"

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort the spans and merge any that overlap or are adjacent."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_spans(spans: Column) -> Column:
    """Remove sorted, non-overlapping `spans` from `text`. Only texts with spans are sent to the Python worker."""
    has_spans = size(spans) > 0
    cleaned_text = make_sliced_udf(_remove_spans_batch, "text string")(
        when(has_spans, text_column()), spans
    )["text"]
    return when(has_spans, cleaned_text).otherwise(col("text"))


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> tuple[list[str | None]]:
    # Slice in Python: Spark's `substring` rescans from the start on every call, which is quadratic on long texts.
    results = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        bounds = [
            0,
            *(
                bound
                for span in text_spans or []
                for bound in (span["start"], span["end"])
            ),
            None,
        ]
        results.append(
            text
            and "".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
        )
    return (results,)
