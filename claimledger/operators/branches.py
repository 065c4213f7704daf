"""Merge policy files submitted by branches into the policy master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from claimledger.functions.text import first_matching_label
from claimledger.operators.policies import policy_key
from claimledger.scale.keyed import skew_safe_join
from claimledger.schemas import POLICY_SCHEMA
from claimledger.session import pin_as_table
from claimledger.sources.policy_csv import export_policies, load_files


def import_branch_policies(
    files: DataFrame, master: DataFrame, target_path: str, report_path: str
) -> DataFrame:
    """Export `master` plus the new policies in the CSV `files` to `target_path`; return each record's outcome.

    The merge is insert-only: branches cannot update existing policies. New records with the same key are
    deduplicated to the first one in the most recent file. Malformed files are reported at `report_path`.
    """
    file_times = files.select("path", "modification_time")
    loaded = skew_safe_join(load_files(files, report_path), file_times, ["path"])
    records = pin_as_table(loaded.withColumn("reference_no", policy_key()))

    priority = struct(
        "modification_time", "path", (-col("line_no")).alias("from_the_top")
    )
    master_keys = master.select(
        policy_key().alias("reference_no"), lit(True).alias("is_known")
    ).distinct()
    best_per_key = records.groupBy("reference_no").agg(F.max(priority).alias("best"))
    outcomes = {
        "no_key": col("reference_no") == "",
        "in_master": col("is_known"),
        "superseded": priority != col("best"),
    }
    joined = skew_safe_join(
        records,
        best_per_key.join(master_keys, "reference_no", "left"),
        ["reference_no"],
    )
    # Materialize before the export, which may overwrite the source files of `master`.
    results = pin_as_table(
        joined.select(
            "path",
            "line_no",
            *POLICY_SCHEMA,
            first_matching_label(outcomes, otherwise="added").alias("outcome")
        )
    )
    added = results.filter(col("outcome") == "added").select(*POLICY_SCHEMA)
    export_policies(master.unionByName(added, allowMissingColumns=True), target_path)
    return results
