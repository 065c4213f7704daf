"""Reconstruct PDF text in reading order from the page coordinates of each text run.

Drawing order is not a reliable reading order: PDF producers split words into single letters for kerning,
draw form values last, and draw columns line by line. This module groups text runs into lines, splits lines
into fragments at wide gaps, detects column gutters, attaches values to labels in the same column, and sorts
the result by column. Documents are shuffled once, by path; every subsequent window stays within one page.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    exists,
    lag,
    lead,
    lit,
    ltrim,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from claimledger.functions.text import fill_null, collapse_whitespace
from claimledger.operators.extraction import classify_error
from claimledger.scale.tasks import map_rows
from claimledger.sources import pdf
from claimledger.sources.documents import taken

# Distance thresholds, in multiples of the font size.
LINE_TOLERANCE = 0.5
WORD_GAP = 0.15
COLUMN_GAP = 1.5

_TEXT_RUN_SCHEMA = "text string, x double, y double, width double, size double"
_FILE_COLUMNS = ("path", "pages", "parse_error")
_PAGE_KEY = ("path", "page")
_LINE_KEY = (*_PAGE_KEY, "line")
_LEADING_LABEL_PATTERN = r"\A[\p{L} ]+:(?: |\z)"


def extract_text_in_reading_order(files: DataFrame) -> DataFrame:
    """Return one row per claim PDF with its `text` and the maximum `text_columns` across its pages."""
    fragments = _assign_text_columns(
        _attach_values(_with_gutters(_build_fragments(_extract_text_runs(files))))
    )
    sort_key = struct("page", "band", "column", "line", "left", "text")
    lines = sort_array(collect_list(when(col("text") != "", sort_key)))["text"]
    documents = fragments.groupBy(*_FILE_COLUMNS).agg(
        F.max(when(col("text") != "", col("column") + 1)).alias("text_columns"),
        array_join(array_append(lines, ""), "\n").alias("text"),
    )
    is_readable = col("parse_error").isNull()
    return documents.select(
        "path",
        "pages",
        when(is_readable, fill_null("text_columns", 0)).alias("text_columns"),
        when(is_readable, col("text")).alias("text"),
        "parse_error",
    )


def _extract_text_runs(files: DataFrame) -> DataFrame:
    """Return one row per text run. A file with no text yields one row with null run fields."""

    def parse_pdf(content: bytes) -> tuple:
        try:
            return pdf.page_strings(content), None
        except Exception as error:
            return None, classify_error(error)[1]

    schema = f"shown array<array<struct<{_TEXT_RUN_SCHEMA}>>>, parse_error string"
    contents = taken(files).select("path", "content")
    return (
        map_rows(
            contents,
            lambda: parse_pdf,
            ["content"],
            schema,
            drop=["content"],
            batch_rows=128,
        )
        .repartition("path")
        .withColumn("pages", array_size("shown"))
        .select(*_FILE_COLUMNS, posexplode_outer("shown").alias("page", "pieces"))
        .select(
            *_FILE_COLUMNS, "page", posexplode_outer("pieces").alias("drawn", "piece")
        )
        .select(*_FILE_COLUMNS, "page", "drawn", "piece.*")
    )


def _running_count(condition: Column, window) -> Column:
    return count_if(condition).over(window.rowsBetween(Window.unboundedPreceding, 0))


def _merge_line_parts(
    parts: DataFrame, starts_fragment: Column, text: Column, *extra_keys: str
) -> DataFrame:
    """Concatenate each line's parts left to right, starting a new fragment where `starts_fragment` is true."""
    line_window = Window.partitionBy(*_LINE_KEY).orderBy("left", "drawn")
    words = sort_array(collect_list(struct("left", "drawn", text.alias("text"))))[
        "text"
    ]
    return (
        parts.withColumn("fragment", _running_count(starts_fragment, line_window))
        .groupBy(*_FILE_COLUMNS, "page", "line", "fragment", *extra_keys)
        .agg(
            F.min("left").alias("left"),
            F.max("right").alias("right"),
            F.min("drawn").alias("drawn"),
            collapse_whitespace(array_join(words, "")).alias("text"),
        )
    )


def _build_fragments(text_runs: DataFrame) -> DataFrame:
    """Merge adjacent text runs on a line into fragments. A colon stays with its label at any distance."""
    font_size, left = col("size"), col("x")
    page_window = Window.partitionBy(*_PAGE_KEY).orderBy(desc("y"), "drawn")
    starts_line = lag("y").over(page_window) - col("y") > LINE_TOLERANCE * font_size
    with_lines = text_runs.withColumns(
        {"line": starts_line, "left": left, "right": left + col("width")}
    )
    with_lines = with_lines.withColumn("line", _running_count(col("line"), page_window))

    gap = left - lag("right").over(
        Window.partitionBy(*_LINE_KEY).orderBy("left", "drawn")
    )
    with_gaps = with_lines.withColumn("gap", when(~ltrim("text").startswith(":"), gap))
    spaced_text = concat(
        when(col("gap") > WORD_GAP * font_size, " ").otherwise(""), "text"
    )
    return _merge_line_parts(
        with_gaps, col("gap") > COLUMN_GAP * font_size, spaced_text
    )


def _with_gutters(fragments: DataFrame) -> DataFrame:
    """Add each page's `gutters`: vertical strips that overlap none of its side-by-side fragments.

    A gap between a label and its candidate value is not evidence of a gutter. A strip that crosses more
    label-value gaps than other gaps is treated as a form's tab stop.
    """
    page_window = Window.partitionBy(*_PAGE_KEY)
    line_window = Window.partitionBy(*_LINE_KEY).orderBy("left", "drawn")
    left = col("left")
    right = col("right")
    prev_max_right = col("reach")
    is_separator = col("parts")
    preceding_window = page_window.orderBy("left", "line").rowsBetween(
        Window.unboundedPreceding, -1
    )
    gap = struct(col("gap_start").alias("start"), left.alias("end"), is_separator)
    after_label = col("after_label")
    is_label = col("text").rlike(_LEADING_LABEL_PATTERN)
    midpoint = (left + prev_max_right) / 2
    crossed_gaps = F.filter("gaps", lambda g: (g.start < midpoint) & (midpoint < g.end))
    # A gap that extends past this fragment counts toward a gutter further right.
    supporting_gaps = F.filter(crossed_gaps, lambda g: g.parts & (g.end <= right))
    has_support = size(supporting_gaps) >= size(
        F.filter(crossed_gaps, lambda g: ~g.parts)
    )
    return (
        fragments.withColumn("gap_start", lag(right).over(line_window))
        .withColumn("after_label", lag(col("text").endswith(":")).over(line_window))
        .withColumn("parts", when(after_label, is_label).otherwise(~after_label))
        .withColumn("beside", is_separator | lead(is_separator).over(line_window))
        .withColumn(
            "gaps", collect_list(when(is_separator.isNotNull(), gap)).over(page_window)
        )
        .withColumn("reach", F.max(when(col("beside"), right)).over(preceding_window))
        .withColumn(
            "gutter",
            when(col("beside") & (left > prev_max_right) & has_support, midpoint),
        )
        .withColumn("gutters", collect_list("gutter").over(page_window))
    )


def _attach_values(fragments: DataFrame) -> DataFrame:
    """Merge each label with the next fragment on its line, at any distance, unless a gutter separates them."""
    crosses_gutter = exists(
        "gutters", lambda x: (col("gap_start") < x) & (x < col("left"))
    )
    return _merge_line_parts(
        fragments,
        ~col("after_label") | crosses_gutter,
        concat(lit(" "), "text"),
        "gutters",
    )


def _assign_text_columns(fragments: DataFrame) -> DataFrame:
    """Add `column` and `band` indexes. A band is the page section between two column-spanning lines."""
    left, right = col("left"), col("right")
    running_span_count = count_if("spans").over(
        Window.partitionBy(*_PAGE_KEY).orderBy("line")
    )
    return fragments.withColumn(
        "spans", exists("gutters", lambda x: (left < x) & (x < right))
    ).withColumns(
        {
            "band": 2 * running_span_count - col("spans").cast("int"),
            "column": size(F.filter("gutters", lambda x: x <= left)),
        }
    )
