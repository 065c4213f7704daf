"""Extract recurring causes of loss from claim reasons, without a predefined list of causes.

Reasons usually start with what happened ("Burst pipe soaked the cellar") and end with
circumstances and remarks ("..., photos enclosed"). A bigram therefore qualifies as a theme if it
starts many reasons and enough of its occurrences are in that leading position. Each reason is then
assigned the first theme that occurs anywhere in its text.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat_ws,
    count,
    first,
    greatest,
    length,
    lit,
    lower,
    md5,
    min_by,
    posexplode,
    size,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from claimledger.functions.text import is_blank, fill_null, collapse_whitespace
from claimledger.functions.times import utc_month
from claimledger.learning.training import tokenize_reason
from claimledger.scale.keyed import skew_safe_join
from claimledger.session import materialize

DEFAULT_THEME = "other"
# Administrative and generic loss terms. A bigram made only of these identifies no cause, however frequent.
DOMAIN_STOP_WORDS = """
    attached attachment call claim claims cost costs details discussed document documents email enclosed
    expenses form incident invoice letter loss note per phone photos please receipt refer report see
""".split()


def aggregate_themes_by_month(
    claims: DataFrame,
    min_share: float = 0.002,
    min_claims: int = 2,
    min_leading_ratio: float = 0.3,
) -> DataFrame:
    """Return the count of `claims`, monthly `share` and `total_amount` for each month and theme.

    The input must be deduplicated. A theme must start at least `min_share` of all reasons, at least
    `min_claims` reasons, and at least `min_leading_ratio` of the reasons that contain it. `lift` is the
    theme's monthly share divided by its overall share, which highlights spikes such as a storm or a
    new kind of fraud. `example` is a frequent, short reason assigned to the theme.
    """
    claims_with_reason = claims.filter(~is_blank("claim_reason"))
    monthly_reasons = materialize(
        claims_with_reason.groupBy(
            lower(collapse_whitespace("claim_reason")).alias("claim_reason"),
            utc_month("ingested_time").alias("month"),
        ).agg(
            count("*").alias("claims"),
            F.sum(fill_null("claim_amount", 0.0)).alias("amount"),
        )
    ).withColumn("reason_id", unhex(md5("claim_reason")))
    total_claims = monthly_reasons.agg(F.sum("claims")).first()[0] or 0

    bigrams = materialize(_extract_bigrams(monthly_reasons))
    leading_count = col("opens")
    themes = (
        bigrams.groupBy("theme")
        .agg(
            F.sum(when(col("place") == 0, col("claims"))).alias("opens"),
            F.sum("claims").alias("occurs"),
        )
        .filter(size(array_except(split("theme", " "), lit(DOMAIN_STOP_WORDS))) > 0)
        .filter(
            (leading_count >= max(min_claims, min_share * total_claims))
            & (leading_count >= min_leading_ratio * col("occurs"))
        )
    )
    theme_matches = skew_safe_join(
        bigrams, themes.select("theme"), ["theme"], "left_semi"
    )
    reason_themes = theme_matches.groupBy("reason_id").agg(
        min_by("theme", "place").alias("theme")
    )

    # There are at most 1/min_share themes, so the aggregated table is small.
    monthly_themes = (
        monthly_reasons.join(reason_themes, "reason_id", "left")
        .groupBy("month", fill_null("theme", DEFAULT_THEME).alias("theme"))
        .agg(
            F.sum("claims").alias("claims"),
            F.sum("amount").alias("total_amount"),
            F.max(struct("claims", -length("claim_reason"), "claim_reason")).alias(
                "example"
            ),
        )
    )
    monthly_share = col("claims") / F.sum("claims").over(Window.partitionBy("month"))
    theme_window = Window.partitionBy("theme")
    overall_share = F.sum("claims").over(theme_window) / total_claims
    example = F.max("example").over(theme_window)["claim_reason"]
    return monthly_themes.withColumns(
        {
            "example": example,
            "share": monthly_share,
            "lift": monthly_share / overall_share,
        }
    )


def _extract_bigrams(monthly_reasons: DataFrame) -> DataFrame:
    """Return each distinct reason's bigrams after stop word removal, with their first position (`place`)."""
    stop_words_remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True
    )
    words = col("words")
    num_bigrams = greatest(size("words") - 1, lit(1))
    bigrams = zip_with(
        F.slice(words, 1, num_bigrams),
        F.slice(words, 2, num_bigrams),
        lambda a, b: concat_ws(" ", a, b),
    )
    return (
        monthly_reasons.groupBy("reason_id")
        .agg(
            first("claim_reason").alias("claim_reason"), F.sum("claims").alias("claims")
        )
        .withColumn(
            "all_words", F.filter(tokenize_reason(), lambda word: length(word) > 1)
        )
        .transform(stop_words_remover.transform)
        .select("reason_id", "claims", posexplode(bigrams).alias("place", "theme"))
        .groupBy("reason_id", "claims", "theme")
        .agg(F.min("place").alias("place"))
    )
