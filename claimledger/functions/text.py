"""Column expressions for trimming, case conversion and string templates."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    concat,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    rlike,
    substring_index,
    translate,
    upper,
    when,
)

WHITESPACE = " \t\n\x0b\x0c\r"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace. Spark's built-in `trim` only removes spaces."""
    return btrim(text, lit(WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Strip and uppercase a reference or name for comparison."""
    return upper(strip(text))


def collapse_whitespace(text: Column | str) -> Column:
    """Strip `text` and collapse each run of whitespace into a single space."""
    return regexp_replace(strip(text), r"\s+", " ")


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls in `value` with the literal `default`."""
    return coalesce(value, lit(default))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether `text` is null, empty or only whitespace. Never returns null."""
    return fill_null(strip(text), "") == ""


def title_case(text: Column | str) -> Column:
    """Capitalize every run of letters: "d'orlax-vey" becomes "D'Orlax-Vey".

    `initcap` only splits words on spaces, so a temporary space is inserted after any other non-letter.
    """
    spaced = regexp_replace(text, r"([^\p{L} ])", "$1 ")
    capitalized = regexp_replace(initcap(spaced), r"([^\p{L} ]) ", "$1")
    return when(rlike(text, lit("[^A-Za-z ]")), capitalized).otherwise(initcap(text))


def fold_accents(text: Column | str) -> Column:
    """Lowercase `text` and replace accented Latin letters with their base letters."""
    base_letters = {}
    for letter in map(chr, range(0xE0, 0x180)):
        letter_name, _, accent = unicodedata.name(letter).partition(" WITH ")
        if accent and letter.islower():
            base_letters[letter] = letter_name[-1].lower()
    return translate(lower(text), "".join(base_letters), "".join(base_letters.values()))


def base_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def format_template(template: str, **values: Column | str) -> Column:
    """Fill the `{name}` placeholders in `template` from `values`, falling back to the column of that name.

    Returns null if any placeholder value is null.
    """
    parts = []
    for literal, placeholder, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if placeholder:
            parts.append(values.get(placeholder, placeholder))
    return concat(*parts)


def first_matching_label(
    conditions: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return the labels of all true conditions, in the order given."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )
