"""Cluster policies into segments with similar claim patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, ln, log1p

from claimledger.functions.text import fill_null
from claimledger.operators.policies import policy_key
from claimledger.session import materialize


def segment_policies(
    flagged_claims: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster policy references with k-means on claim count, mean amount and duplicate rate."""
    policy_stats = flagged_claims.groupBy(policy_key().alias("reference_no")).agg(
        count("*").alias("claims"),
        fill_null(avg("claim_amount"), 0.0).alias("mean_amount"),
        avg(col("is_duplicate").cast("double")).alias("duplicate_share"),
    )
    policy_stats = materialize(
        policy_stats.filter(col("reference_no") != "").sortWithinPartitions(
            "reference_no"
        )
    )
    if policy_stats.isEmpty():
        return policy_stats.withColumn("segment", lit(0))

    feature_array = array(ln("claims"), log1p("mean_amount"), "duplicate_share")
    features = policy_stats.withColumn("point", array_to_vector(feature_array))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        features
    )
    scaled_features = scaler.transform(features)
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
    ).fit(scaled_features)
    return model.transform(scaled_features).select(*policy_stats.columns, "segment")
