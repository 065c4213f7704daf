"""Jobs that maintain the policy master: `reference_policies`, its changes, and the branch CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimledger.operators import branches, policies
from claimledger.operators.gold import read_gold
from claimledger.plans.inputs import (
    policy_changes,
    read_policy_master,
    scratch_workspace,
)
from claimledger.scale.keyed import deduplicate_by_id
from claimledger.schemas import POLICY_SCHEMA
from claimledger.session import scratch_folder
from claimledger.sources import policy_csv
from claimledger.sources.tables import read_repartitioned, read_table


def workspace_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that setup seeds a new workspace and leaves an existing one unchanged.

    Runs setup twice on each of two stores: 'fresh', and 'existing', which already has the master.
    One row per store and policy after setup, with the row count of the store's Gold table.
    """
    defaults = read_table(spark, data_dir, "default_policies")

    def set_up_twice(store_name: str, existing_policies: DataFrame | None) -> DataFrame:
        with scratch_workspace(spark) as workspace:
            if existing_policies is not None:
                policy_csv.export_policies(existing_policies, workspace.policies)
            workspace.set_up(spark, defaults)
            workspace.set_up(spark, defaults)
            gold_count = lit(read_gold(spark, workspace.gold_table).count()).cast(
                "bigint"
            )
            master = policy_csv.read_policies(spark, workspace.policies)
            return master.select(
                lit(store_name).alias("store"),
                *POLICY_SCHEMA,
                gold_count.alias("gold_rows"),
            )

    fresh = set_up_twice("fresh", None)
    return fresh.unionByName(
        set_up_twice("existing", read_policy_master(spark, data_dir))
    )


def policy_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each branch's policy CSV before loading.

    One row per file, with header validity, the invalid record count, and the first invalid line.
    """
    return policy_csv.validate_files(
        read_repartitioned(spark, data_dir, "policy_files")
    )


def policy_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branch policy CSVs into typed rows, accepting or rejecting each file as a whole.

    One row per record in a valid file, with its line number. Rejected files are listed in a saved report.
    """
    files = read_repartitioned(spark, data_dir, "policy_files")
    return policy_csv.load_files(
        files, f"{scratch_folder(spark, 'policy-load')}/refused"
    )


def branch_policy_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new branch policies into the master without overwriting existing ones.

    Reads `policy_files` and `branch_files`, and writes the updated master as CSV. One row per record in a
    valid file, with its `outcome`: added, already in the master, superseded by another record, or missing a key.
    """
    files = read_repartitioned(spark, data_dir, "policy_files").union(
        read_repartitioned(spark, data_dir, "branch_files")
    )
    master = read_policy_master(spark, data_dir)
    folder = scratch_folder(spark, "policy-import")
    return branches.import_branch_policies(
        files, master, f"{folder}/policies", f"{folder}/refused"
    )


def policy_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the master as the CSV consumed by the streaming job and the claims desk.

    Overwrites any previous export. One row per policy, with its CSV line.
    """
    master = read_policy_master(spark, data_dir)
    policy_csv.export_policies(
        master, f"{scratch_folder(spark, 'policy-export')}/policies"
    )
    return master.select("row_no", policy_csv.format_csv_line().alias("line"))


def policy_entry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate policy changes before they are applied to the master.

    One row per change, with an `accepted` flag and the first validation error, if any, across
    reference, holder, limit, type and status.
    """
    validated = policies.validate_changes(
        deduplicate_by_id(policy_changes(spark, data_dir), "change_seq")
    )
    return validated.select(
        "change_seq", policies.policy_key().alias("reference_no"), "accepted", "error"
    )


def policy_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch of changes into the master, keeping the latest change per policy.

    Writes the new master and, alongside it, the changes with no policy key. One row per policy in
    the new master, with its `action`: kept, replaced or inserted.
    """
    master = read_policy_master(spark, data_dir)
    changes = policy_changes(spark, data_dir)
    return policies.upsert_stored_master(
        master, changes, scratch_folder(spark, "policies")
    )


def policy_master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality issues in the master that could cause incorrect verdicts.

    One row per affected policy, with all its `problems` and the first row with the same key.
    """
    return policies.audit_master(read_policy_master(spark, data_dir))


def policy_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the policy version history (SCD Type 2) for point-in-time lookups.

    One row per policy and version, valid from the change that created it until the next that altered it.
    """
    return policies.build_version_history(
        read_policy_master(spark, data_dir), policy_changes(spark, data_dir)
    )
