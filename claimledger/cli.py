"""The command line. Each command prints the start of its result, or writes all of it to `--output`."""

import argparse
import time
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from claimledger.desk import Desk
from claimledger.operators import branches, overrides, policies, record_store, routing
from claimledger.operators.gold import append_files, read_gold
from claimledger.plans.catalog import discover_jobs
from claimledger.profiles import APPROVED, PROFILES, REJECTED, STRICT
from claimledger.reports import verdicts
from claimledger.scale.ordered import number_rows
from claimledger.schemas import BINARY_FILE_SCHEMA, INPUT_TABLES, POLICY_SCHEMA, to_ddl
from claimledger.session import build_session
from claimledger.sources.documents import read_text_folder
from claimledger.sources.policy_csv import export_policies, read_policies
from claimledger.streaming.layers import run_claims_stream
from claimledger.streaming.rebuild import switch_profile
from claimledger.workspace import Workspace

GOLD_REPORTS = {
    "summary": verdicts.status_counts,
    "audit": lambda gold: verdicts.build_audit_listing(gold).orderBy("position"),
    "rollup": verdicts.rollup,
    "trend": verdicts.daily_trend,
    "overruns": verdicts.largest_overruns,
    "sample": verdicts.stratified_sample,
    "verdicts": lambda gold: gold,
}
STORE_VIEWS = ("kpis", "report", "claims", "queue", "lineage", "quarantined", "backlog")

_POLICY_CHANGE_SCHEMA = INPUT_TABLES["policy_changes"]
_DECISION_SCHEMA = {**INPUT_TABLES["audit_decisions"], "submission_id": "string"}


def _init_workspace(spark: SparkSession, args: argparse.Namespace) -> Workspace:
    return Workspace.under(args.root, args.schema).set_up(spark)


def _create_input_df(
    spark: SparkSession, columns: dict[str, str], **values: object
) -> DataFrame:
    """What was typed on the command line, as one row with `columns`."""
    return spark.createDataFrame(
        [[values.get(name) for name in columns]], to_ddl(columns)
    )


def _create_decision_df(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    now = {"decision_id": time.time_ns(), "audited_time": datetime.now(UTC)}
    return _create_input_df(spark, _DECISION_SCHEMA, **vars(args), **now)


def _set_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create the folders, schema and Gold table, and seed the policies if there are none."""
    Workspace.under(args.root, args.schema).set_up(
        spark, read_policies(spark, args.default_policies)
    )
    return _policies(spark, args)


def _policies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the policies."""
    return (
        read_policies(spark, Workspace.under(args.root).policies)
        .orderBy("row_no")
        .select(*POLICY_SCHEMA)
    )


def _edit_policy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add a policy, or replace the one with the same reference."""
    edit = policies.validate_changes(
        _create_input_df(spark, _POLICY_CHANGE_SCHEMA, **vars(args), change_seq=0)
    )
    if error := edit.first()["error"]:
        raise SystemExit(f"The edit was refused: {error}")
    path = Workspace.under(args.root).policies
    master = number_rows(
        read_policies(spark, path).withColumnRenamed("row_no", "place"),
        ["place"],
        "row_no",
    )
    export_policies(policies.upsert(master, edit), path)
    return _policies(spark, args)


def _import_policies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the new policies in a folder of branch CSV files to the master."""
    workspace = Workspace.under(args.root)
    files = read_text_folder(spark, args.folder)
    master = read_policies(spark, workspace.policies)
    report = f"{workspace.journals}/refused-lists"
    return branches.import_branch_policies(files, master, workspace.policies, report)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Carry the verdicts of an old store, with one JSON file per record, over into the Gold table."""
    workspace = _init_workspace(spark, args)
    files = read_text_folder(spark, args.store)
    if workspace.profile is not STRICT:
        raise SystemExit(
            "Verdicts can only be carried over into a workspace of the strict profile"
        )
    moved = record_store.migrate(
        files, workspace.gold_table, f"{workspace.journals}/migration"
    )
    return verdicts.status_counts(moved)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Judge an archive of PDFs, packed as a Parquet table, straight into the Gold table."""
    workspace = _init_workspace(spark, args)
    files = spark.read.schema(to_ddl(BINARY_FILE_SCHEMA)).parquet(args.archive)
    master = read_policies(spark, workspace.policies)
    append_files(
        files, master, workspace.gold_table, args.run_no, profile=workspace.profile
    )
    return verdicts.status_counts(overrides.read_current_gold(spark, workspace))


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream the PDFs of the raw folder into the Gold table, by the workspace's profile."""
    workspace = _init_workspace(spark, args)
    queries = run_claims_stream(
        spark, workspace, args.every, args.files_per_batch, packed=args.packed
    )
    try:
        if args.every:
            while not any(query.awaitTermination(1) for query in queries):
                continue
    finally:
        for query in queries:
            query.stop()
    return verdicts.status_counts(overrides.read_current_gold(spark, workspace))


def _switch_profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild Silver and Gold from Bronze by another profile, and show each claim before and after."""
    return switch_profile(spark, _init_workspace(spark, args), args.profile)


def _files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List or count what lies in the raw, review and archive folders."""
    located = routing.locate_files(spark, _init_workspace(spark, args))
    return routing.summarize_folders(located) if args.totals else located


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Move the PDFs of flagged duplicates from the raw to the review folder."""
    return routing.quarantine(spark, _init_workspace(spark, args))


def _override(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Record an auditor's decision on one submission of the Gold table, and archive a duplicate's PDF."""
    workspace = _init_workspace(spark, args)
    decision = _create_decision_df(spark, args)
    if not overrides.find_unmatched_decisions(
        decision, read_gold(spark, workspace.gold_table)
    ).isEmpty():
        raise SystemExit("Gold has no such submission")
    overrides.record_decisions(decision, workspace.decisions)
    if (
        failed := routing.archive_reviewed_duplicates(spark, workspace)
        .filter("outcome = 'failed'")
        .first()
    ):
        raise SystemExit(
            f"The decision is recorded, but {failed.src} could not be archived: {failed.error}"
        )
    return overrides.read_current_gold(spark, workspace).join(
        decision, "submission_id", "left_semi"
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report on the Gold table, with the auditors' decisions applied."""
    return GOLD_REPORTS[args.name](
        overrides.read_current_gold(spark, _init_workspace(spark, args))
    )


def _set_up_desk(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create a desk store, or adopt an old one in place, and seed the policies if there are none."""
    Desk(spark, args.root).set_up(read_policies(spark, args.default_policies))
    return _policies(spark, args)


def _intake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take a folder of PDFs, or single ones, into a desk store, by the lenient profile."""
    is_folder = len(args.sources) == 1 and not args.sources[0].endswith(".pdf")
    return Desk(spark, args.root).take_in(
        args.sources[0] if is_folder else args.sources
    )


def _decide(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Decide on a desk store's oldest waiting duplicate with a content key, and archive its PDF."""
    archived = Desk(spark, args.root).decide(_create_decision_df(spark, args))
    if archived.isEmpty():
        raise SystemExit("No duplicate with that key is waiting")
    return archived


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show one view of a desk store."""
    return getattr(Desk(spark, args.root), args.view)()


def _trace(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the Bronze, Silver and Gold records of one claim in a desk store."""
    return Desk(spark, args.root).lineage(args.claim)


def _dossier(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch the whole records behind one verdict of a desk store, and say which are missing or corrupt."""
    return Desk(spark, args.root).dossier(args.gold_path)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made job on a folder of Parquet tables."""
    return discover_jobs()[args.job](spark, args.root)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run, root: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        sub.add_argument("root", metavar=root)
        sub.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        sub.add_argument("--rows", type=int, default=20, help="how many rows to print")
        if root == "WORKSPACE":
            sub.add_argument(
                "--schema", default="claims", help="the catalog schema of the tables"
            )
        return sub

    def add_decision(sub: argparse.ArgumentParser, target: str) -> None:
        sub.add_argument(target)
        sub.add_argument("new_status", choices=[APPROVED, REJECTED])
        sub.add_argument("--comment", dest="auditor_comment")
        sub.add_argument("--by", dest="audited_by")

    command(_set_up, "WORKSPACE").add_argument(
        "default_policies", help="a policy CSV file"
    )
    command(_policies, "WORKSPACE")
    edit = command(_edit_policy, "WORKSPACE")
    for name in ("reference_no", "policyholder", "policy_type", "policy_status"):
        edit.add_argument(name)
    edit.add_argument("coverage_limit", type=float)
    edit.add_argument("effective_date", type=date.fromisoformat, nargs="?")
    command(_import_policies, "WORKSPACE").add_argument("folder")

    command(_migrate, "WORKSPACE").add_argument("store")
    load = command(_load, "WORKSPACE")
    load.add_argument("archive")
    load.add_argument(
        "--run-no", type=int, default=1, help="the number to sign the new rows with"
    )
    watch = command(_watch, "WORKSPACE")
    watch.add_argument("--every", help="keep running at this interval, like '1 minute'")
    watch.add_argument(
        "--files-per-batch", type=int, help="take at most this many files at a time"
    )
    watch.add_argument(
        "--packed",
        action="store_true",
        help="the PDFs arrive packed into Parquet files",
    )
    command(_switch_profile, "WORKSPACE").add_argument("profile", choices=PROFILES)
    command(_files, "WORKSPACE").add_argument(
        "--totals", action="store_true", help="one row per folder"
    )
    command(_quarantine, "WORKSPACE")
    add_decision(command(_override, "WORKSPACE"), "submission_id")
    command(_report, "WORKSPACE").add_argument("name", choices=GOLD_REPORTS)

    command(_set_up_desk, "STORE").add_argument(
        "default_policies", help="a policy CSV file"
    )
    command(_intake, "STORE").add_argument("sources", nargs="+")
    add_decision(command(_decide, "STORE"), "surrogate_key")
    command(_dashboard, "STORE").add_argument("view", choices=STORE_VIEWS)
    command(_trace, "STORE").add_argument(
        "claim", help="its stamp, or a content key for all its copies"
    )
    command(_dossier, "STORE").add_argument(
        "gold_path", nargs="?", help="by default that of the latest claim"
    )

    run_job = command(_run, "DATA_DIR")
    run_job.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="one of: %(choices)s"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    args = _build_parser().parse_args(arguments)
    result = args.run(spark or build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
