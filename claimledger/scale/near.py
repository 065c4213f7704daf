"""Exact similarity joins for strings that differ by one typo, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    shiftright,
    sort_array,
    split,
    substr,
    substring,
    when,
    xxhash64,
)

from claimledger.scale.keyed import skew_safe_join


def find_one_edit_pairs(typed: DataFrame, known: DataFrame) -> DataFrame:
    """Return all (`typed`, `known`) pairs that differ by one insertion, deletion or substitution.

    Each input is one column of distinct, non-empty strings. Every string is split into a prefix
    and a suffix at each position, with and without deleting the character between them. Two
    different strings are one edit apart exactly when they share such a variant. Strings with the
    same variant differ in a single character, so the alphabet size bounds the rows per join key.
    """
    typed = typed.toDF("typed")
    known = known.toDF("known")
    # Generating variants is quadratic in string length, so first drop strings whose length is not
    # within one character of any known string's.
    known_length = length("known")
    lengths = known.select(
        explode(sequence(known_length - 1, known_length + 1)).alias("size")
    ).distinct()
    candidates = skew_safe_join(
        typed.withColumn("size", length("typed")), lengths, ["size"], "left_semi"
    )
    return (
        _hash_deletion_variants(candidates, col("typed"))
        .join(_hash_deletion_variants(known, col("known")), "cut")
        .filter(levenshtein("typed", "known", 1) == 1)
        .select("typed", "known")
        .distinct()
    )


def find_one_typo_pairs(typed: DataFrame, known: DataFrame) -> DataFrame:
    """Return the pairs from `find_one_edit_pairs` plus those one adjacent transposition apart."""

    def with_anagram_key(strings: DataFrame, name: str) -> DataFrame:
        return strings.toDF(name).withColumn(
            "letters", xxhash64(sort_array(split(name, "")))
        )

    anagrams = with_anagram_key(typed, "typed").join(
        with_anagram_key(known, "known"), "letters"
    )
    transpositions = anagrams.filter(
        typo_distance(col("typed"), col("known")) == 1
    ).select("typed", "known")
    return find_one_edit_pairs(typed, known).union(transpositions)


def typo_distance(left: Column, right: Column) -> Column:
    """Return the Levenshtein distance, or 1 if the strings differ only by an adjacent transposition."""
    distance = levenshtein(left, right)

    def is_transposed_at(position: Column) -> Column:
        return (
            overlay(left, reverse(substring(left, position, 2)), position, 2) == right
        )

    is_transposition = when(
        distance == 2, exists(sequence(lit(1), length(left)), is_transposed_at)
    )
    return when(is_transposition, 1).otherwise(distance)


def _hash_deletion_variants(strings: DataFrame, text: Column) -> DataFrame:
    variants = strings.select(
        text, explode(sequence(lit(0), 2 * length(text))).alias("step")
    )
    prefix = F.left(text, shiftright("step", 1))
    suffix = substr(text, shiftright(col("step") + 1, 1) + 1)
    return variants.select(text, xxhash64(prefix, suffix).alias("cut"))
