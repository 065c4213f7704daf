"""Switch a populated workspace to a different rule profile.

Silver and Gold are rebuilt from Bronze alongside the existing tables, using the regular streaming queries.
When the next claim arrives, the new Gold query's state already holds the new keys and none of the old ones.
"""

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimledger.functions.text import first_matching_label
from claimledger.operators.gold import read_gold
from claimledger.operators.overrides import read_current_gold
from claimledger.profiles import PROFILES
from claimledger.sources import storage
from claimledger.streaming.layers import catch_up
from claimledger.workspace import Workspace


def switch_profile(
    spark: SparkSession, workspace: Workspace, profile: str
) -> DataFrame:
    """Rebuild Silver and Gold with the named `profile` and return each submission's old and new verdict.

    Stop the workspace's streams first. Bronze and the decision ledger are not modified, so decided claims
    keep their status. The old layers stay active until the new ones are complete, and are never deleted.
    Raises ValueError if Gold contains claims with no Bronze text, e.g. from a migration or a direct load.
    """
    if profile not in PROFILES:
        raise ValueError(f"The profiles are {', '.join(PROFILES)}")
    current = workspace.set_up(spark)
    edition = f"{time.time_ns()}_{profile}"
    staging_tables = {
        "silver_table": f"{current.silver_table}_{edition}",
        "gold_table": f"{current.gold_table}_{edition}",
    }
    staging = replace(current.as_edition(edition), **staging_tables)
    try:
        storage.make_folders(spark, staging.silver, staging.gold)
        staging.create_gold_table(spark)
        catch_up(spark, staging)
        missing_df = read_gold(spark, current.gold_table).join(
            read_gold(spark, staging.gold_table), "submission_id", "left_anti"
        )
        if not missing_df.isEmpty():
            raise ValueError(
                "Gold holds claims that Bronze has no text for, and a rebuild would lose them"
            )
        changes = _compare_verdicts(
            read_current_gold(spark, current), read_current_gold(spark, staging)
        )
        staging.publish(spark)
    finally:
        for table in staging_tables.values():
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    current.set_up(spark)
    return changes


def _compare_verdicts(old_gold: DataFrame, new_gold: DataFrame) -> DataFrame:
    old_verdicts = old_gold.selectExpr(
        "submission_id",
        "surrogate_key AS old_key",
        "claim_status AS old_status",
        "is_quarantined AS waited",
    )
    was_in_review = col("waited")
    is_in_review = col("is_quarantined")
    return (
        new_gold.join(old_verdicts, "submission_id", "left")
        .fillna(False, ["waited"])
        .select(
            "submission_id",
            "old_key",
            col("surrogate_key").alias("new_key"),
            "old_status",
            col("claim_status").alias("new_status"),
            "rejection_reason",
            "is_duplicate",
            "is_override",
            first_matching_label(
                {
                    "ENTERED": is_in_review & ~was_in_review,
                    "LEFT": was_in_review & ~is_in_review,
                }
            ).alias("review_change"),
        )
    )
