"""Helpers for running row-wise Python functions over Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from claimledger.session import task_slots


def repartition_across_slots(rows: DataFrame, key: str) -> DataFrame:
    """Repartition small rows across all task slots before slow per-row work, such as moving files.

    If the data is already partitioned by a column, Spark optimizes away a repartition on it and
    then coalesces the small partitions into one. Partitioning by the column's hash prevents this.
    """
    return rows.repartition(task_slots(rows.sparkSession), xxhash64(key))


def map_rows(
    rows: DataFrame,
    mapper_factory: Callable[[], Callable[..., tuple]],
    input_columns: Sequence[str],
    result_ddl: str,
    drop: Sequence[str] = (),
    batch_rows: int = 1024,
) -> DataFrame:
    """Append the columns declared in `result_ddl`, computed from each row's `input_columns`.

    `mapper_factory` is called once per task and returns the per-row function, so connections can be
    reused. Unlike a UDF, the call is never duplicated or reordered by the optimizer. Columns in
    `drop` are omitted from the output, which is yielded in batches of at most `batch_rows` rows.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_fields = [field for field in rows.schema if field.name not in drop]
    passthrough_names = [field.name for field in passthrough_fields]
    result_names = result_schema.fieldNames()
    result_type = to_arrow_type(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = mapper_factory()
        for input_batch in batches:
            for offset in range(0, input_batch.num_rows, batch_rows):
                batch = input_batch.slice(offset, batch_rows)
                results = list(
                    map(mapper, *[batch[name].to_pylist() for name in input_columns])
                )
                columns = [batch[name] for name in passthrough_names]
                columns += pa.array(results, result_type).flatten()
                yield pa.RecordBatch.from_arrays(
                    columns, passthrough_names + result_names
                )

    return rows.mapInArrow(
        map_batches, StructType(passthrough_fields + result_schema.fields)
    )
