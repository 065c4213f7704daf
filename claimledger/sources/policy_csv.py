"""Policy CSV I/O for the policy master export and for files submitted by branches."""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    bool_or,
    col,
    concat_ws,
    count_if,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    when,
)

from claimledger.functions.money import plain_decimal
from claimledger.functions.text import empty_to_null, format_template, fill_null
from claimledger.functions.times import parse_iso_date
from claimledger.scale.keyed import skew_safe_join
from claimledger.schemas import POLICY_SCHEMA, to_ddl
from claimledger.session import pin_as_table
from claimledger.sources import storage

# Matches one field and its trailing comma. An opening quote requires a closing quote.
_FIELD_PATTERN = r'\G((?:"(?:[^"]++|"")*+"|(?!"))[^,]*+),'
_QUOTED_FIELD_PATTERN = r'\A"(?:[^"]++|"")*+"\z'
_PLAIN_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"


def read_policies(spark: SparkSession, path: str) -> DataFrame:
    """Read a trusted policy CSV file or folder, failing on a header mismatch or malformed value.

    `row_no` orders records by file name, then by position within the file.
    """
    policies = spark.read.csv(
        storage.current_version(spark, path),
        schema=to_ddl(POLICY_SCHEMA),
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    )
    sort_key = struct(
        col("_metadata.file_path"), monotonically_increasing_id().alias("record")
    )
    return policies.select(sort_key.alias("row_no"), *POLICY_SCHEMA)


def make_policy_reader(spark: SparkSession, path: str) -> Callable[[], DataFrame]:
    """Return a function that a stream can call in each micro-batch to get the current policies.

    Fields may contain line breaks, so the CSV is not splittable. Each version is parsed once and cached as Parquet.
    """

    @lru_cache(maxsize=1)
    def load_version(version: tuple) -> DataFrame:
        return pin_as_table(read_policies(spark, path))

    return lambda: load_version(
        storage.version(spark, storage.current_version(spark, path))
    )


def export_policies(policies: DataFrame, path: str) -> None:
    """Publish `policies` as a CSV folder in `row_no` order, replacing the previous export."""
    storage.replace(
        policies.sparkSession, path, lambda folder: _write(policies, folder)
    )


def seed_policies(policies: DataFrame, path: str) -> bool:
    """Publish `policies` as a CSV folder unless one exists. Return whether it was written."""
    return storage.write_if_absent(
        policies.sparkSession, path, lambda folder: _write(policies, folder)
    )


def _write(policies: DataFrame, folder: str) -> None:
    if "row_no" in policies.columns:
        policies = policies.orderBy(asc_nulls_last("row_no"), "reference_no")
    policies.select(
        *[text.alias(name) for name, text in _format_fields().items()]
    ).write.options(
        header=True,
        encoding="UTF-8",
        escape='"',
        emptyValue="",
        comment="\0",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(
        folder
    )


def _format_fields() -> dict[str, Column]:
    string_cols = {name: col(name).cast("string") for name in POLICY_SCHEMA}
    return {**string_cols, "coverage_limit": plain_decimal(col("coverage_limit"))}


def format_csv_line() -> Column:
    """Format a policy row as the CSV record that `export_policies` writes, without the line ending."""
    fields = []
    for text in _format_fields().values():
        quoted = format_template('"{text}"', text=replace(text, lit('"'), lit('""')))
        fields.append(
            when(text.rlike('[,"\r\n]'), quoted).otherwise(fill_null(text, ""))
        )
    return concat_ws(",", *fields)


def validate_files(files: DataFrame) -> DataFrame:
    """Return one row per CSV file (`path`, `content`) with its validation result and first malformed line."""
    is_record = col("line_no") > col("header_line")
    is_malformed = is_record & ~col("is_well_formed")
    return (
        _parse_lines(files)
        .groupBy("path")
        .agg(
            bool_or(~is_record & col("names_the_columns")).alias("header_ok"),
            count_if(is_record).alias("records"),
            count_if(is_malformed).alias("bad_records"),
            F.min(when(is_malformed, col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("accepted", col("header_ok") & (col("bad_records") == 0))
    )


def load_files(files: DataFrame, report_path: str) -> DataFrame:
    """Load typed records from the CSV files that pass `validate_files`.

    Rejected files are skipped entirely, and their validation results are written to `report_path`.
    """
    spark = files.sparkSession
    failures_df = validate_files(files).filter(~col("accepted"))
    storage.replace(spark, report_path, failures_df.write.parquet)
    rejected_df = spark.read.schema(failures_df.schema).parquet(report_path)

    records_df = _parse_lines(files).filter(col("line_no") > col("header_line"))
    typed_cols = {
        name: empty_to_null(name).try_cast(data_type)
        for name, data_type in POLICY_SCHEMA.items()
    }
    typed_cols["coverage_limit"] = fill_null(typed_cols["coverage_limit"], 0.0)
    typed_df = records_df.withColumns(typed_cols).select(
        "path", "line_no", *POLICY_SCHEMA
    )
    return skew_safe_join(typed_df, rejected_df.select("path"), ["path"], "left_anti")


def _parse_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty line into the policy columns as strings.

    Line 1 is always retained so that empty files are still reported.
    """
    leading_newlines = regexp_extract("content", r"\A(?:\r?\n)*+", 0)
    header_line = regexp_count(leading_newlines, lit("\n")) + 1
    lines_df = (
        files.withColumn("header_line", header_line)
        .select("path", "header_line", posexplode(split("content", r"\r?\n")))
        .filter((col("col") != "") | (col("pos") == 0))
    )
    raw_fields = regexp_extract_all(format_template("{col},"), lit(_FIELD_PATTERN))
    parsed_df = lines_df.withColumn("raw", raw_fields).select(
        "path",
        "header_line",
        (col("pos") + 1).cast("bigint").alias("line_no"),
        (
            (size("raw") == len(POLICY_SCHEMA)) & (array_join("raw", ",") == col("col"))
        ).alias("fits"),
        *[
            _unquote(get("raw", index)).alias(name)
            for index, name in enumerate(POLICY_SCHEMA)
        ],
    )
    limit = col("coverage_limit")
    date = col("effective_date")
    is_valid_limit = (limit == "") | limit.rlike(_PLAIN_DECIMAL_PATTERN)
    is_valid_date = (date == "") | parse_iso_date(date).isNotNull()
    return parsed_df.withColumns(
        {
            "is_well_formed": col("fits") & is_valid_limit & is_valid_date,
            "names_the_columns": col("fits")
            & (array(*POLICY_SCHEMA) == lit(list(POLICY_SCHEMA))),
        }
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(_QUOTED_FIELD_PATTERN), unescaped).otherwise(field)
