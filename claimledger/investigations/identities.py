"""One identity per person, across the spellings, initials and word orders of claimant names.

A name's *form* is its words without case, accents or punctuation, sorted. Evidence is used from
the strongest down:

1. Names with the same form are the same person, on whatever policy.
2. A misspelt or shortened name belongs to the holder of the policy it was filed on.
3. Any other form joins a better known one that it abbreviates, or that is a single typing slip
   away in one word, provided there is no doubt which.

Names are compared word by word. A slip is a wrong, missing or extra letter or a swap of neighbours, and a
word may have one for every four of its letters: Nina is not a misspelt Mira.

Two policyholders are never merged, and every form joins at most one other, so chains of similar
names cannot pull different people together. Namesakes cannot be told apart.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    nvl2,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from claimledger.functions.text import (
    first_matching_label,
    fold_accents,
    fill_null,
    collapse_whitespace,
)
from claimledger.operators.policies import deduplicate_policies, policy_key
from claimledger.scale.components import connected_components
from claimledger.scale.keyed import get_first_per_key, skew_safe_join
from claimledger.scale.near import find_one_typo_pairs, typo_distance
from claimledger.session import materialize

LETTERS_PER_EDIT = 4
# Maximum edit distance per word when matching against the policy's own holder.
MAX_HOLDER_EDITS = 2


def resolve_identities(claims_df: DataFrame, policies_df: DataFrame) -> DataFrame:
    """Return one row per policy and raw claimant name, with its `identity_id` and `identity_name`.

    `matched_by` gives the matching rule: SAME_WORDS, HOLDER_TYPO, HOLDER_SHORTENED or SIMILAR_NAME.
    """
    holders_df = materialize(
        deduplicate_policies(policies_df)
        .select(
            "reference_no",
            "policyholder",
            _tokenize_name("policyholder").alias("holder_words"),
        )
        .withColumn("holder_form", _name_key("holder_words"))
        .filter(col("holder_form") != "")
    )
    mentions_df = materialize(
        _match_to_holders(_aggregate_mentions(claims_df), holders_df)
    )
    forms_df = materialize(_rank_name_forms(mentions_df, holders_df))

    components_df = connected_components(
        _link_name_variants(forms_df)
    ).withColumnRenamed("node", "form")
    clustered_df = forms_df.join(components_df, "form", "left")
    clustered_df = clustered_df.withColumn("component", coalesce("component", "form"))
    canonical_form = F.max(
        struct("standing", col("form").alias("identity_form"), "spelling")
    )
    canonical_df = clustered_df.groupBy("component").agg(canonical_form.alias("leader"))
    identities_df = skew_safe_join(
        clustered_df.select("form", "component"), canonical_df, ["component"], "inner"
    )

    is_canonical = col("form") == col("leader.identity_form")
    return skew_safe_join(mentions_df, identities_df, ["form"], "inner").select(
        "reference_no",
        "claimant_name",
        "claims",
        substring(sha2("leader.identity_form", 256), 1, 32).alias("identity_id"),
        col("leader.spelling").alias("identity_name"),
        col("leader.standing.is_holder").alias("is_policyholder"),
        when(is_canonical, fill_null("evidence", "SAME_WORDS"))
        .otherwise("SIMILAR_NAME")
        .alias("matched_by"),
    )


def _tokenize_name(name: Column | str) -> Column:
    return regexp_extract_all(
        replace(fold_accents(name), lit("'")), lit(r"[\p{L}\d]+"), 0
    )


def _name_key(words: Column | str) -> Column:
    return array_join(sort_array(words), " ")


def _initial(word: Column) -> Column:
    return left(word, lit(1))


def _max_edit_distance(word: Column, other_word: Column) -> Column:
    max_length = greatest(length(word), length(other_word))
    return least(floor(max_length / LETTERS_PER_EDIT), lit(MAX_HOLDER_EDITS))


def _aggregate_mentions(claims_df: DataFrame) -> DataFrame:
    claimants_df = claims_df.select(
        "submission_id", policy_key().alias("reference_no"), "claimant_name"
    )
    return (
        claimants_df.distinct()
        .groupBy("reference_no", "claimant_name")
        .agg(count("*").alias("claims"))
        .withColumn("words", explode(array(_tokenize_name("claimant_name"))))
        .filter(size("words") > 0)
        .withColumn("form", _name_key("words"))
    )


def _match_to_holders(mentions_df: DataFrame, holders_df: DataFrame) -> DataFrame:
    """Replace a mention's form with its policyholder's when it is a variant of that name."""
    words = col("words")
    holder_words = col("holder_words")
    surname_first = concat(
        F.slice(holder_words, -1, 1), F.slice(holder_words, 1, size(holder_words) - 1)
    )
    is_spacing_variant = array_join(words, "").isin(
        [array_join(order, "") for order in (holder_words, surname_first)]
    )
    initials = transform(holder_words, _initial)
    unmatched_words = array_except(words, concat(holder_words, initials))
    missing_words = array_except(holder_words, words)

    def is_misspelled(word: Column) -> Column:
        return exists(
            missing_words,
            lambda expected: typo_distance(word, expected)
            <= _max_edit_distance(word, expected),
        )

    is_typo_variant = size(unmatched_words).between(1, size(missing_words)) & forall(
        unmatched_words, is_misspelled
    )
    match_rule = first_matching_label(
        {
            "HOLDER_SHORTENED": (size(unmatched_words) == 0)
            & exists(words, lambda word: length(word) > 1),
            "HOLDER_TYPO": is_spacing_variant
            | (is_typo_variant & ((size(words) > 1) | (size(holder_words) == 1))),
        }
    )
    holder_forms_df = holders_df.selectExpr(
        "holder_form AS form", "true AS is_holder"
    ).distinct()
    joined_df = skew_safe_join(
        skew_safe_join(mentions_df, holders_df, ["reference_no"]),
        holder_forms_df,
        ["form"],
    )
    is_comparable = col("is_holder").isNull() & holder_words.isNotNull()
    return joined_df.withColumn("evidence", when(is_comparable, match_rule)).select(
        "reference_no",
        "claimant_name",
        "claims",
        "evidence",
        nvl2("evidence", "holder_form", "form").alias("form"),
    )


def _rank_name_forms(mentions_df: DataFrame, holders_df: DataFrame) -> DataFrame:
    """Return each form's preferred `spelling` and rank (`standing`): policyholders first, then by claim count."""
    claimant_names_df = mentions_df.selectExpr(
        "form", "false AS is_holder", "claims", "claimant_name AS name"
    )
    holder_names_df = holders_df.selectExpr("holder_form", "true", "0", "policyholder")
    preferred_spelling = F.max(
        struct("is_holder", "claims", collapse_whitespace("name").alias("name"))
    )
    rank_key = struct(
        F.max("is_holder").alias("is_holder"), F.sum("claims").alias("claims")
    )
    return (
        claimant_names_df.union(holder_names_df)
        .groupBy("form")
        .agg(rank_key.alias("standing"), preferred_spelling["name"].alias("spelling"))
    )


def _link_name_variants(forms_df: DataFrame) -> DataFrame:
    """Link each non-policyholder form to at most one preferred form that it is a variant of."""
    ranks_df = forms_df.select("form", struct("standing", "form").alias("rank"))
    non_holders_df = ranks_df.filter(~col("rank.standing.is_holder")).toDF(
        "typed", "own_rank"
    )
    typo_candidates_df = materialize(_find_typo_corrections(non_holders_df, forms_df))
    corrections_df = materialize(
        skew_safe_join(typo_candidates_df, ranks_df, ["form"], "inner")
        .filter(col("rank") > col("own_rank"))
        .groupBy("typed")
        .agg(
            F.max("rank")["form"].alias("known"),
            count_if("rank.standing.is_holder").alias("holders"),
        )
        .filter(col("holders") <= 1)
    )
    correctly_spelled_df = forms_df.join(
        corrections_df.select(col("typed").alias("form")), "form", "left_anti"
    )
    short_forms_df = materialize(_find_unique_short_forms(correctly_spelled_df))
    links_by_priority = [
        non_holders_df.withColumn("form", col("typed")).join(short_forms_df, "form"),
        corrections_df,
        skew_safe_join(typo_candidates_df, short_forms_df, ["form"], "inner").transform(
            _keep_unambiguous_matches, "typed"
        ),
    ]
    ranked_links = [
        df.select("typed", "known", lit(priority).alias("turn"))
        for priority, df in enumerate(links_by_priority)
    ]
    return get_first_per_key(
        reduce(DataFrame.union, ranked_links), ["typed"], ["turn"]
    ).drop("turn")


def _find_typo_corrections(non_holders_df: DataFrame, forms_df: DataFrame) -> DataFrame:
    """Generate candidate forms by replacing one word of `typed` with a word from any name, one edit away."""
    words = split("typed", " ")
    words_df = non_holders_df.select("*", posexplode(words).alias("place", "word"))
    vocabulary_df = forms_df.select(explode(split("form", " "))).distinct()
    typo_pairs_df = find_one_typo_pairs(
        words_df.select("word").distinct(), vocabulary_df
    ).toDF("word", "meant")
    word_index = col("place")
    replacement = col("meant")
    corrected_words = transform(
        words, lambda word, i: when(i == word_index, replacement).otherwise(word)
    )
    return (
        skew_safe_join(
            words_df,
            typo_pairs_df.filter(_max_edit_distance(col("word"), replacement) > 0),
            ["word"],
            "inner",
        )
        .select("typed", "own_rank", _name_key(corrected_words).alias("form"))
        .distinct()
    )


def _find_unique_short_forms(forms_df: DataFrame) -> DataFrame:
    """Find short forms (initials or omitted middle names) that map to exactly one `known` full name."""
    words = col("words")
    first = F.slice(words, 1, 1)
    middle = F.slice(words, 2, size(words) - 2)
    last = F.slice(words, -1, 1)
    short_forms = [
        _name_key(concat(first_variant, *middle_variant, last))
        for first_variant in (first, transform(first, _initial))
        for middle_variant in ([middle], [transform(middle, _initial)], [])
    ]
    candidates_df = (
        forms_df.withColumn(
            "words",
            _tokenize_name(regexp_replace("spelling", r"\A([^,]*),(.*)", "$2 $1")),
        )
        .filter(size(words) > 1)
        .select(
            col("form").alias("known"),
            "standing",
            explode(array(*short_forms)).alias("form"),
        )
        .filter(col("form") != col("known"))
    )
    # A name that itself abbreviates another is not a competing match, unless it belongs to a policyholder.
    short_forms_df = candidates_df.select(
        col("form").alias("known"), lit(True).alias("is_short")
    ).distinct()
    is_full_name = col("is_short").isNull() | col("standing.is_holder")
    return _keep_unambiguous_matches(
        candidates_df.join(short_forms_df, "known", "left").filter(is_full_name), "form"
    )


def _keep_unambiguous_matches(candidates: DataFrame, key: str) -> DataFrame:
    min_max_df = candidates.groupBy(key).agg(
        F.min("known").alias("known"), F.max("known").alias("other")
    )
    return min_max_df.filter(col("known") == col("other")).drop("other")
