"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    make_valid_utf8,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from claimledger.llm.words import SLICE_BYTES, iter_slices
from claimledger.scale.keyed import skew_safe_join
from claimledger.session import Pin

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `SLICE_BYTES`, unless the session already sets a limit.

    A task holds several copies of each batch outside the JVM heap. The setting cannot be restored
    afterwards because results are evaluated lazily.
    """
    if _BATCH_BYTES_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def text_column() -> Column:
    """Return `text` as a string that Python can decode, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col("text").cast("string"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing existing columns with the same names."""
    struct_col = unique_column_name(df, "result")
    return flatten_struct(df.withColumn(struct_col, struct), struct_col)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace the struct column `struct_col` with one column per field."""
    fields = df.schema[struct_col].dataType.fieldNames()
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def make_sliced_udf(
    func: Callable[..., Sequence], return_schema: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a text column, and any extra columns, to a `return_schema` struct.

    `func` receives Arrow arrays for one slice of the texts at a time and returns one sequence per field.
    """
    return_type = StructType.fromDDL(return_schema)
    fields = list(to_arrow_type(return_type))

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in iter_slices(columns[0]):
            results = zip(
                func(*[column[row_slice] for column in columns]), fields, strict=True
            )
            arrays = [pa.array(values, field.type) for values, field in results]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    # Mark as nondeterministic so the optimizer does not copy the call into every filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def with_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` by looking up `key` in `lookup_df`, a (key, value) table with unique keys."""
    key_col = unique_column_name(df, f"{output_col}_key")
    return skew_safe_join(
        df.withColumn(key_col, key), lookup_df.toDF(key_col, output_col), [key_col]
    ).drop(key_col)


def sample_texts(examples: DataFrame, per_label: int | Column, pin: Pin) -> DataFrame:
    """Deterministically sample up to `per_label` distinct texts for each `label` in `examples`.

    Texts are sampled by their hash, which is returned as `draw`. Only the hashes are ranked.
    """
    hashed = examples.select("label", "text", xxhash64("text").alias("draw"))
    hashes = pin(hashed.select("label", "draw").distinct())
    counts = hashes.groupBy("label").agg(count("*").alias("texts"))
    # Hashes are uniform, so prefiltering on expected rank keeps the window small regardless of input size.
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("texts")
    candidates = skew_safe_join(hashes, counts, ["label"]).where(
        expected_rank <= per_label * 2 + 100
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    sample_keys = (
        candidates.withColumn("place", rank)
        .where(col("place") <= per_label)
        .select("label", "draw")
    )
    sampled = hashed.join(broadcast(sample_keys), ["label", "draw"], "left_semi")
    return pin(sampled.dropDuplicates(["label", "draw"]))
