"""Skew-safe deduplication and joins that never need all rows of a key in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
)

from claimledger.session import materialize, shuffle_partitions, is_skew_join_enabled


def deduplicate_by_id(rows: DataFrame, id_column: str = "submission_id") -> DataFrame:
    """Drop redelivered rows. Rows with the same `id_column` value must be exact duplicates."""
    if rows.isStreaming:
        # Streaming deduplication has no partial aggregation, so deduplicate per partition first
        # to avoid sending every copy of a row to one task.
        with_partition_id = rows.withColumn("_task", spark_partition_id())
        rows = with_partition_id.dropDuplicates([id_column, "_task"]).drop("_task")
    return rows.dropDuplicates([id_column])


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`. Each task shuffles only one row per key."""
    return _select_row_per_key(rows, keys, order, min_by)


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`; see `get_first_per_key`."""
    return _select_row_per_key(rows, keys, order, max_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*[name for name in rows.columns if name not in keys])
    selected = rows.groupBy(*keys).agg(agg_fn(values, struct(*order)).alias("_row"))
    return selected.select(*keys, "_row.*")


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may contain hot keys, to a `lookup` with few rows per key.

    `how` is left, inner, left_semi or left_anti. Null keys match one another, as in a `groupBy`.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions across tasks, but only if no other operator shares the join's shuffles.
    The null-safe condition prevents sharing with an upstream or downstream aggregation on the same
    keys. It does not prevent sharing with another `skew_safe_join` on the same keys, so join two
    lookups to each other first. Falls back to a salted join if the session cannot detect skew.
    """
    join_fn = (
        _null_safe_join if is_skew_join_enabled(rows.sparkSession) else salted_join
    )
    return join_fn(rows, lookup, keys, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like `skew_safe_join` by salting hot keys. Needs an extra pass to count keys, but no AQE.

    Each key gets one salt value per partition that its rows would fill, and its lookup rows are
    replicated once per salt value.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    key_counts = materialize(rows.groupBy(*keys).agg(count("*").alias("_rows")))
    rows_per_partition = max(
        (key_counts.agg(F.sum("_rows")).first()[0] or 0) / num_partitions, 1.0
    )
    # There are always fewer hot keys than partitions, which bounds the broadcast size.
    hot_keys = key_counts.filter(col("_rows") > rows_per_partition)
    hot_keys = broadcast(
        hot_keys.select(*keys, ceil(col("_rows") / rows_per_partition).alias("_salts"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            _null_safe_join(df, hot_keys, keys).withColumn("_salt", salt).drop("_salts")
        )

    num_salts = coalesce("_salts", lit(1))
    salted_rows = with_salt(rows, spark_partition_id() % num_salts)
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return _null_safe_join(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(lookup_key)) for key, lookup_key in key_aliases.items()
    ]
    aliased_lookup = lookup.toDF(
        *[key_aliases.get(name, name) for name in lookup.columns]
    )
    return rows.join(aliased_lookup, join_conditions, how).drop(*key_aliases.values())
