"""Predict a claim's amount and line of business from its free-text reason."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_union,
    col,
    exp,
    get,
    greatest,
    least,
    lit,
    ln,
    when,
)

from claimledger.functions.text import (
    normalize_text,
    format_template,
    is_blank,
    fill_null,
)
from claimledger.learning.training import (
    fit_and_save,
    tokenize_reason,
    split_by_time,
    get_training_rows,
)
from claimledger.operators.duplicates import deduplicate_claims
from claimledger.operators.policies import POLICY_TYPES
from claimledger.operators.reconcile import build_policy_lookup
from claimledger.profiles import LENIENT
from claimledger.scale.keyed import skew_safe_join
from claimledger.session import materialize

# Size of the hashed feature space. Hashing keeps every term, regardless of frequency or vocabulary size.
HASHED_FEATURES = 1 << 18
# Log predictions are clipped to this magnitude so that their exponential stays finite and positive.
_LOG_AMOUNT_BOUND = 700.0


def join_originals_to_policies(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Deduplicate the keyed claims and join them to the `LENIENT` policy lookup."""
    originals = deduplicate_claims(
        claims, "reference_no", "claim_amount", "claim_reason"
    )
    normalized = originals.withColumn("reference_no", normalize_text("reference_no"))
    lookup = build_policy_lookup(policies, LENIENT).select(
        "reference_no", "policy_type_db", "coverage_limit_db"
    )
    return skew_safe_join(normalized, lookup, ["reference_no"])


def _build_amount_features(claims: DataFrame) -> DataFrame:
    coverage_limit = col("coverage_limit_db")
    policy_terms = array(
        format_template("type={type}", type=fill_null("policy_type_db", "")),
        when(coverage_limit > 0, "limit=known").otherwise("limit=unknown"),
    )
    return claims.withColumns(
        {
            "terms": array_union(tokenize_reason(), policy_terms),
            "log_limit": fill_null(ln(coverage_limit), 0.0),
        }
    )


def predict_amounts(claims: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_amount` to the output of `join_originals_to_policies`. Defaults to 1.0 if `model` is None."""
    if model is None:
        return claims.withColumn("predicted_amount", lit(1.0))
    clipped_log_amount = greatest(
        least("prediction", lit(_LOG_AMOUNT_BOUND)), lit(-_LOG_AMOUNT_BOUND)
    )
    predictions = model.transform(_build_amount_features(claims))
    return predictions.select(
        *claims.columns, exp(clipped_log_amount).alias("predicted_amount")
    )


def train_amount_model(
    claims: DataFrame, policies: DataFrame, model_folder: str
) -> DataFrame:
    """Fit a ridge regression of the log amount on reason and policy, save it, and score all examples."""
    examples = split_by_time(
        join_originals_to_policies(claims, policies), col("claim_amount") > 0
    )
    stages = [
        HashingTF(inputCol="terms", outputCol="seen", numFeatures=HASHED_FEATURES),
        VectorAssembler(inputCols=["seen", "log_limit"], outputCol="features"),
        LinearRegression(solver="l-bfgs", regParam=0.01, tol=1e-4, aggregationDepth=3),
    ]
    training_data = _build_amount_features(get_training_rows(examples)).withColumn(
        "label", ln("claim_amount")
    )
    predictions = predict_amounts(
        examples, fit_and_save(stages, training_data, model_folder)
    )
    return predictions.select(
        "submission_id", "split", "claim_amount", "predicted_amount"
    )


def _build_type_features(claims: DataFrame) -> DataFrame:
    return claims.withColumn("terms", array_distinct(tokenize_reason()))


def predict_types(claims: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_type` based on `claim_reason` alone. Defaults to the first policy type if `model` is None."""
    if model is None:
        return claims.withColumn("predicted_type", lit(POLICY_TYPES[0]))
    predicted_type = get(lit(list(POLICY_TYPES)), col("prediction").cast("int"))
    predictions = model.transform(_build_type_features(claims))
    return predictions.select(*claims.columns, predicted_type.alias("predicted_type"))


def train_type_model(
    claims: DataFrame, policies: DataFrame, model_folder: str
) -> DataFrame:
    """Fit a naive Bayes model that predicts policy type from the reason, save it, and score all examples."""
    policy_type = col("policy_type_db")
    claims_with_reason = join_originals_to_policies(claims, policies).filter(
        ~is_blank("claim_reason")
    )
    labelled = claims_with_reason.withColumn(
        "label", when(policy_type.isin(*POLICY_TYPES), policy_type)
    )
    examples = split_by_time(labelled, col("label").isNotNull())

    type_index = array_position(lit(list(POLICY_TYPES)), col("label")) - 1
    reason_counts = (
        get_training_rows(examples)
        .groupBy("claim_reason", type_index.alias("type_index"))
        .count()
    )
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES),
        # Most hashed features are unused, and with default smoothing they would outweigh a small class's terms.
        NaiveBayes(labelCol="type_index", weightCol="count", smoothing=0.001),
    ]
    # NaiveBayes indexes only the classes seen in training, so add one row with an empty reason per type.
    placeholders = claims.sparkSession.range(
        len(POLICY_TYPES), numPartitions=1
    ).selectExpr("''", "id", "1")
    model = fit_and_save(
        stages,
        materialize(_build_type_features(reason_counts.union(placeholders))),
        model_folder,
    )
    return predict_types(examples, model).select(
        "submission_id", "split", "label", "predicted_type"
    )
