"""Exact quantiles that, unlike `percentile`, do not collect a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from claimledger.scale.ordered import group_sum, with_window_measures, running_sum


def compute_exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    frequency: str | None = None,
    **probabilities: float
) -> DataFrame:
    """Return one row per key with the named quantiles of `value`, using linear interpolation.

    Nulls are ignored. For pre-aggregated input, `frequency` names the column of occurrence counts.
    """
    count = F.sum(frequency) if frequency else F.count("*")
    value_counts = (
        rows.filter(value.isNotNull())
        .groupBy(*keys, value.alias("_value"))
        .agg(count.alias("_times"))
    )
    cumulative_counts = with_window_measures(
        value_counts,
        keys,
        ["_value"],
        _through=running_sum("_times"),
        _total=group_sum("_times"),
    )

    def value_at(index: Column) -> Column:
        contains_index = (col("_through") - col("_times") <= index) & (
            index < col("_through")
        )
        return F.max(when(contains_index, col("_value")))

    def quantile(probability: float) -> Column:
        index = (col("_total") - 1) * float(probability)
        lower = value_at(floor(index))
        upper = value_at(ceil(index))
        return lower + F.max(index - floor(index)) * (upper - lower)

    return cumulative_counts.groupBy(*keys).agg(
        *[quantile(p).alias(name) for name, p in probabilities.items()]
    )
