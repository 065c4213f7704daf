"""Predict the probability that an auditor dismisses a flagged duplicate, to rank the review queue."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    log1p,
    split_part,
    struct,
    when,
    xxhash64,
)

from claimledger.functions.text import normalize_text, fill_null
from claimledger.functions.times import hours_between
from claimledger.learning.training import fit_and_save, split_by_time, get_training_rows
from claimledger.operators.overrides import decided_status, get_latest_decisions
from claimledger.profiles import APPROVED, REJECTED
from claimledger.scale.keyed import deduplicate_by_id, skew_safe_join
from claimledger.schemas import ARRIVAL_ORDER


def _feature_columns() -> dict[str, Column]:
    """Return feature expressions that compare a duplicate with its `original` and describe its amount."""
    return {
        "log_hours_later": log1p(
            hours_between("original.ingested_time", "ingested_time")
        ),
        "reason_changed": col("reason") != col("original.reason"),
        "channel_changed": col("channel") != col("original.channel"),
        "log_amount": log1p(fill_null("claim_amount", 0.0)),
        "amount_missing": fill_null("claim_amount", 0.0) == 0,
    }


def build_duplicate_features(claims: DataFrame) -> DataFrame:
    """Build the model features for each duplicate among the keyed `claims`."""
    keyed_claims = claims.filter("has_key").select(
        *ARRIVAL_ORDER,
        "surrogate_key",
        "claim_amount",
        xxhash64(normalize_text("claim_reason")).alias("reason"),
        split_part("path", lit("/"), lit(2)).alias("channel"),
    )
    originals = keyed_claims.groupBy("surrogate_key").agg(
        F.min(struct(*ARRIVAL_ORDER, "reason", "channel")).alias("original"),
        count("*").alias("rows"),
    )
    originals_with_duplicates = originals.filter(col("rows") > 1).drop("rows")
    joined = skew_safe_join(
        keyed_claims, originals_with_duplicates, ["surrogate_key"], "inner"
    )
    duplicates = joined.filter(col("submission_id") != col("original.submission_id"))
    features = [
        column.cast("double").alias(name) for name, column in _feature_columns().items()
    ]
    return deduplicate_by_id(duplicates.select(*ARRIVAL_ORDER, *features))


def score(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `p_dismissed` to the output of `build_duplicate_features`. Defaults to 0.5 if `model` is None."""
    if model is None:
        return features.withColumn("p_dismissed", lit(0.5))
    p_approved = vector_to_array(col("probability"))[0]
    return model.transform(features).select(
        *features.columns, (1 - p_approved).alias("p_dismissed")
    )


def train_dismissal_model(
    claims: DataFrame, decisions: DataFrame, model_folder: str
) -> DataFrame:
    """Fit a logistic regression on the earlier labelled duplicates, save it, and score every duplicate."""
    label = when(decided_status() == REJECTED, 1).when(decided_status() == APPROVED, 0)
    labels = get_latest_decisions(decisions).select(
        "submission_id", label.alias("label")
    )
    examples = build_duplicate_features(claims).join(labels, "submission_id", "left")
    examples = split_by_time(examples, col("label").isNotNull())
    stages = [
        VectorAssembler(inputCols=list(_feature_columns()), outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.001, maxIter=25, tol=1e-4),
    ]
    model = fit_and_save(stages, get_training_rows(examples), model_folder)
    return score(examples, model).select(
        "submission_id", "split", "label", "p_dismissed"
    )
