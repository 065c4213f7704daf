"""JSON I/O for the desk's legacy store of single-record files and for JSON Lines layers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    from_json,
    get,
    inline,
    length,
    map_entries,
    map_from_entries,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from claimledger.functions.text import format_template, fill_null
from claimledger.functions.times import iso_instant
from claimledger.schemas import to_ddl
from claimledger.sources.tables import read_or_empty

# Matches the part files that Spark writes to a JSON Lines layer.
PART_FILE_GLOB = "part-*"
# Gzip files are not splittable, so cap the number of records per file.
RECORDS_PER_COMPRESSED_FILE = 250_000

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {**_ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}

# Parse numbers and booleans as variants and timestamps as strings, so that a type mismatch
# nulls only that field and a parse error always means a corrupt file.
_PARSE_TYPES = {
    "string": "string",
    "timestamp": "string",
    "double": "variant",
    "boolean": "variant",
}


def parse_records(files: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Replace `content` with the parsed `fields` and an `is_complete` flag.

    `is_complete` is true if the file is exactly one JSON object. Spark's parser stops after the first
    value, so the content is wrapped in an array between two sentinels (`_seal`). Truncated content or trailing
    data will not parse as a single element between them. The sentinel is a content hash, so input cannot forge it.
    """
    record_ddl = to_ddl(
        {"_seal": "string"}
        | {name: _PARSE_TYPES[kind] for name, kind in fields.items()}
    )
    envelope = from_json(
        format_template(
            '{{"_records":[{{"_seal":"{_seal}"}},{content},{{"_seal":"{_seal}"}}]}}'
        ),
        f"_records array<struct<{record_ddl}>>, _unparsed string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_unparsed"},
    )
    passthrough_cols = [name for name in files.columns if name != "content"]
    with_sentinel_df = files.withColumn("_seal", xxhash64("content").cast("string"))
    # The generator ensures the JSON is parsed only once, however many downstream filters use its fields.
    parsed_df = with_sentinel_df.select(
        *passthrough_cols, "_seal", inline(array(envelope))
    )
    parsed_df = parsed_df.withColumn("_record", get("_records", 1))
    start_matches, end_matches = (
        get("_records", index)["_seal"] == col("_seal") for index in (0, 2)
    )
    is_complete = (
        start_matches
        & end_matches
        & col("_record").isNotNull()
        & col("_unparsed").isNull()
    )
    return parsed_df.select(
        *passthrough_cols,
        fill_null(is_complete, False).alias("is_complete"),
        *[
            _cast_value(col(f"_record.{name}"), kind).alias(name)
            for name, kind in fields.items()
        ],
    )


def _cast_value(value: Column, kind: str) -> Column:
    if kind == "timestamp":
        return iso_instant(value)
    if kind == "double":
        return to_json(value).try_cast("double")
    if kind == "boolean":
        return when(to_json(value).isin("true", "false"), value.try_cast("boolean"))
    return value


def to_json_object(*members: Column | str) -> Column:
    """Serialize `members` as a JSON object, including null fields."""
    return to_json(struct(*members), _WRITE_OPTIONS)


def update_json_object(content: Column | str, changes: Mapping[str, Column]) -> Column:
    """Apply `changes` to the JSON object `content`, preserving all other fields, including unknown ones."""
    entries = map_entries(from_json(content, "map<string, variant>"))
    unchanged_entries = F.filter(entries, lambda entry: ~entry["key"].isin(*changes))
    json_objects = array_append(
        transform(
            unchanged_entries, lambda entry: to_json(map_from_entries(array(entry)))
        ),
        to_json_object(*[value.alias(name) for name, value in changes.items()]),
    )
    object_bodies = transform(
        json_objects, lambda text: substring(text, 2, length(text) - 2)
    )
    return format_template("{{{members}}}", members=array_join(object_bodies, ","))


def append_json(records: DataFrame, folder: str, compressed: bool = False) -> None:
    """Append `records` to a layer as JSON Lines, including null fields.

    Every line repeats the field names, so set `compressed` to gzip bulk loads. A layer may
    mix compressed and uncompressed files.
    """
    writer = records.write.mode("append").options(**_WRITE_OPTIONS)
    if compressed:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=RECORDS_PER_COMPRESSED_FILE
        )
    writer.json(folder)


def read_json(spark: SparkSession, folder: str, fields: Mapping[str, str]) -> DataFrame:
    """Read the current records of a JSON Lines layer, dropping malformed lines. Create the folder if missing."""
    options = {
        "pathGlobFilter": PART_FILE_GLOB,
        "mode": "DROPMALFORMED",
        "timeZone": "UTC",
    }
    return read_or_empty(spark, folder, to_ddl(fields), "json", **options)
