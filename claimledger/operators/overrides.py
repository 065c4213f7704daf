"""Auditor decisions, stored in a separate ledger and applied to Gold at read time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from claimledger.functions.text import fill_null
from claimledger.operators.gold import read_gold
from claimledger.profiles import APPROVED, REJECTED
from claimledger.scale.keyed import get_last_per_key, deduplicate_by_id, skew_safe_join
from claimledger.schemas import INPUT_TABLES, to_ddl
from claimledger.sources.tables import read_or_empty
from claimledger.workspace import Workspace

# Override reason prefixes, and defaults for a missing comment or auditor.
OVERRIDE_PREFIX = "Auditor Override: "
DISMISSAL_PREFIX = "Auditor Confirmed Duplicate: "
DEFAULT_COMMENT = "Manual Auditor Override"
DEFAULT_AUDITOR = "Auditor-1"

DECISION_ORDER = ("audited_time", "decision_id")


def decided_status() -> Column:
    """Return the decision's `new_status`, defaulting to approved when null."""
    return fill_null("new_status", APPROVED)


def override_fields() -> dict[str, Column]:
    """Return the column expressions that a decision sets on the verdict it overrides."""
    dismissal_prefix = when(col("new_status") == REJECTED, DISMISSAL_PREFIX).otherwise(
        ""
    )
    comment = fill_null("auditor_comment", DEFAULT_COMMENT)
    return {
        "claim_status": decided_status(),
        "rejection_reason": concat(lit(OVERRIDE_PREFIX), dismissal_prefix, comment),
        "is_quarantined": lit(False),
        "is_override": lit(True),
        "audited_by": fill_null("audited_by", DEFAULT_AUDITOR),
        "audited_time": col("audited_time"),
    }


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision for each non-null `submission_id`."""
    keyed_decisions = decisions.filter(col("submission_id").isNotNull())
    return get_last_per_key(keyed_decisions, ["submission_id"], DECISION_ORDER)


def record_decisions(decisions: DataFrame, ledger_path: str) -> DataFrame:
    """Append decisions not yet stored at `ledger_path` and return the full ledger."""
    spark = decisions.sparkSession
    existing = read_or_empty(spark, ledger_path, decisions.schema)
    new_decisions = deduplicate_by_id(decisions, "decision_id").join(
        existing, "decision_id", "left_anti"
    )
    new_decisions.write.mode("append").parquet(ledger_path)
    return read_or_empty(spark, ledger_path, decisions.schema)


def with_overrides(gold: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply the latest decision to each verdict. Rules are not rerun and other copies are unaffected."""
    fields = override_fields()
    override = struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "_override"
    )
    latest_overrides = get_latest_decisions(decisions).select("submission_id", override)
    defaults = {
        "claim_status": col("claim_status"),
        "rejection_reason": col("rejection_reason"),
        "is_quarantined": col("is_duplicate"),
        "is_override": lit(False),
    }
    resolved_columns = {
        name: coalesce(col("_override")[name], defaults.get(name, lit(None)))
        for name in fields
    }
    return (
        gold.join(latest_overrides, "submission_id", "left")
        .withColumns(resolved_columns)
        .drop("_override")
    )


def read_current_gold(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Read a workspace's Gold table with auditor overrides applied."""
    schema = to_ddl(
        {**INPUT_TABLES["audit_decisions"], "submission_id": workspace.id_type}
    )
    ledger = read_or_empty(spark, workspace.decisions, schema)
    return with_overrides(read_gold(spark, workspace.gold_table), ledger)


def find_unmatched_decisions(decisions: DataFrame, gold: DataFrame) -> DataFrame:
    """Return decisions that have no effect because they match no submission in `gold`."""
    gold_ids = gold.select("submission_id").distinct()
    return skew_safe_join(decisions, gold_ids, ["submission_id"], "left_anti")
