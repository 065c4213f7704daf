"""Window functions for groups too large for one task.

A standard window sends a whole group to a single task. Here the rows are range-partitioned by key
and sort order into partitions of equal size, called slices, so a skewed group spans many slices.
Each measure is computed within its slice and then corrected using one summary row per slice of the
same group.

The sort order must be unique (end it with an ID as a tiebreaker), because tied rows share a slice.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from claimledger.session import materialize

# `monotonically_increasing_id` stores the row's index within its partition in the low 33 bits.
_ROW_BITS = 33

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class WindowMeasure(NamedTuple):
    """A window function decomposed into within-slice and cross-slice computations."""

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _add(within: Column, across: Column) -> Column:
    return coalesce(within + across, within, across)


def _prefer_across(within: Column, across: Column) -> Column:
    return coalesce(across, within)


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum of `value` up to and including the current row."""
    return WindowMeasure(
        lambda window: F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        _add,
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum of `value` over the whole group."""
    return WindowMeasure(
        lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        _prefer_across,
    )


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return running_sum(lit(1))


def group_size() -> WindowMeasure:
    return group_sum(lit(1))


def first_value(value: Column | str) -> WindowMeasure:
    """Return a measure for `value` in the group's first row. That value must not be null."""
    return WindowMeasure(
        lambda window: first(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
        min_by(value, "_sequence"),
        lambda summary, window: first(summary).over(window),
        _prefer_across,
    )


def last_non_null(value: str) -> WindowMeasure:
    """Return a measure that forward-fills the last non-null `value`, as used in as-of joins."""
    return WindowMeasure(
        lambda window: last(value, ignorenulls=True).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        max_by(value, when(col(value).isNotNull(), col("_sequence"))),
        lambda summary, window: last(summary, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        coalesce,
    )


def previous(value: Column | str) -> WindowMeasure:
    """Return a measure for `value` in the previous row (lag). That value must not be null."""
    return WindowMeasure(
        lambda window: lag(value).over(window),
        max_by(value, "_sequence"),
        lambda summary, window: lag(summary).over(window),
        coalesce,
    )


def lead_value(value: Column | str) -> WindowMeasure:
    """Return a measure for `value` in the next row (lead). That value must not be null."""
    return WindowMeasure(
        lambda window: lead(value).over(window),
        min_by(value, "_sequence"),
        lambda summary, window: lead(summary).over(window),
        coalesce,
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, equivalent to a window partitioned by `keys` and sorted by `order`."""
    sliced = _slice(rows, [*keys, *order])
    group_key = struct(*keys)

    # A group that spans slices must be the first group in some slice. There are thus no more such
    # groups than slices, and at most two summaries per slice, so both broadcasts are safe.
    leading_groups = sliced.filter(_row_in_slice() == 0).select(
        group_key.alias("_group")
    )
    summaries = (
        sliced.join(broadcast(leading_groups), group_key == col("_group"), "left_semi")
        .groupBy(group_key.alias("_group"), "_slice")
        .agg(*[measure.summary.alias(name) for name, measure in measures.items()])
    )
    cross_slice_window = Window.partitionBy("_group").orderBy("_slice")
    corrections = summaries.select(
        "_group",
        col("_slice").alias("_corrected_slice"),
        *[
            m.across(col(name), cross_slice_window).alias(f"_across_{name}")
            for name, m in measures.items()
        ],
    )

    within_slice_window = Window.partitionBy(*keys, "_slice").orderBy("_sequence")
    join_condition = (group_key == col("_group")) & (
        col("_slice") == col("_corrected_slice")
    )
    return (
        sliced.withColumns(
            {
                f"_within_{name}": m.within(within_slice_window)
                for name, m in measures.items()
            }
        )
        .join(broadcast(corrections), join_condition, "left")
        .select(
            *rows.columns,
            *[
                measure.merge(col(f"_within_{name}"), col(f"_across_{name}")).alias(
                    name
                )
                for name, measure in measures.items()
            ],
        )
    )


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add consecutive 1-based row numbers, sorted by `order`, using a single shuffle."""
    sliced = _slice(rows, order)
    preceding_window = Window.orderBy("_slice").rowsBetween(*_PRECEDING_FRAME)
    # The offsets table has one row per slice, regardless of data volume.
    offsets = (
        sliced.groupBy("_slice")
        .count()
        .select(
            "_slice",
            coalesce(F.sum("count").over(preceding_window), lit(0)).alias("_offset"),
        )
    )
    row_number = col("_offset") + _row_in_slice() + 1
    return sliced.join(broadcast(offsets), "_slice").select(
        *rows.columns, row_number.alias(output_column)
    )


def _slice(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort `rows`. Range bounds are sampled, so the result must be materialized."""
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(
        partitioned.withColumn("_sequence", monotonically_increasing_id())
    )
    return numbered.withColumn("_slice", shiftright("_sequence", _ROW_BITS))


def _row_in_slice() -> Column:
    return col("_sequence").bitwiseAND((1 << _ROW_BITS) - 1)
