"""Streaming results match the batch job regardless of micro-batch boundaries, restarts or replays."""

import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from claimledger.operators.fields import with_content_key
from claimledger.operators.gold import append_claims, read_gold
from claimledger.operators.reconcile import adjudicate_flagged_claims
from claimledger.operators.routing import quarantine
from claimledger.plans.catalog import load_sql
from claimledger.plans.inputs import read_policy_master, scratch_workspace
from claimledger.scale.keyed import deduplicate_by_id
from claimledger.schemas import INPUT_TABLES, to_ddl
from claimledger.session import overriding
from claimledger.sources.policy_csv import export_policies, make_policy_reader
from claimledger.streaming import (
    alerts,
    backfill,
    deadlines,
    layers,
    monitors,
    policy_feed,
)
from claimledger.streaming.backfill import Backfill
from claimledger.streaming.batch_table import BatchTable
from claimledger.streaming.memory import resolve_duplicate_flags, add_first_seen_markers
from claimledger.streaming.running import IMMEDIATE_TRIGGER, start_batches, start_writes
from claimledger.streaming.watching import FolderWatcher
from tests.helpers import (
    CLUSTER_LIKE_CONFIG,
    make_arrow_table,
    assert_same_rows,
    time_at,
    by,
    claim,
    make_decision,
    get_executed_plan,
    make_df,
    make_keyed_claims,
    make_policy_master,
    policy,
    collect_rows,
    run_sql,
    read_stored_rows,
)
from tests.odd_tables import write_edge_case_tables
from tests.pdfs import make_file_rows, files_in, form, write_landing_file


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with overriding(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=3)


class FileStreamSource:
    """A Parquet directory used as the streaming source for one input table."""

    def __init__(self, spark, base_dir: Path, table: str):
        self.table, self.folder = table, base_dir / table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(to_ddl(INPUT_TABLES[table])).parquet(
            str(self.folder)
        )

    def deliver(self, rows: list[dict]) -> None:
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.folder / f"{time.time_ns()}.parquet",
        )


def split_into_batches(rows: list[dict], repeated: int = 9) -> list[list[dict]]:
    """Split rows into three batches; later batches also redeliver up to `repeated` of the first rows."""
    batch_size = len(rows) // 3 + 1
    return [
        rows[start : start + batch_size] + rows[: min(start, repeated)]
        for start in range(0, len(rows), batch_size)
    ]


def read_rows_in_arrival_order(folder: str) -> list[dict]:
    return sorted(
        read_stored_rows(folder, "claim_fields"),
        key=lambda row: (row["ingested_time"], row["submission_id"]),
    )


def remove_last_commit(checkpoint_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the batch was committed."""
    commits_dir = Path(str(checkpoint_dir).removeprefix("file:"), "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("watch", "table", "statement"),
    [
        (monitors.watch_dashboard_counts, "record_files", "stream_dashboard_counts"),
        (monitors.watch_hourly_intake, "claim_texts", "stream_hourly_intake"),
        (monitors.watch_duplicate_groups, "claim_fields", "stream_duplicate_groups"),
        (monitors.watch_bursts, "claim_fields", "stream_submission_bursts"),
    ],
)
def test_monitors_match_batch_results_for_out_of_order_input(
    spark, tmp_path, odd_dir, watch, table, statement
):
    source = FileStreamSource(spark, tmp_path, table)
    # Submissions can be redelivered, but a storage listing returns each file only once.
    for rows in split_into_batches(
        read_stored_rows(odd_dir, table), repeated=0 if table == "record_files" else 9
    ):
        source.deliver(rows)
        watch(source.stream, f"{tmp_path}/job").result()
        remove_last_commit(tmp_path / "job/checkpoint")
        result = watch(source.stream, f"{tmp_path}/job").result()
    assert_same_rows(collect_rows(result), run_sql(odd_dir, load_sql(statement)))


def test_late_row_merges_two_bursts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "claim_fields")

    def ingest_and_get_bursts(*minutes: int) -> dict:
        source.deliver([claim(minute) for minute in minutes])
        return by(
            monitors.watch_bursts(source.stream, f"{tmp_path}/job").result(),
            "first_time",
            "submissions",
        )

    assert ingest_and_get_bursts(0, 10, 20, 80, 90, 100, 131) == {
        time_at(0): 3,
        time_at(80): 3,
    }
    assert ingest_and_get_bursts(50) == {time_at(0): 7}


def test_policy_upserts_handle_out_of_order_changes(spark, tmp_path, odd_dir):
    source = FileStreamSource(spark, tmp_path, "policy_changes")
    policies = read_policy_master(spark, odd_dir)
    for rows in split_into_batches(read_stored_rows(odd_dir, "policy_changes")):
        source.deliver(rows)
        policy_feed.watch_policy_changes(
            source.stream, policies, f"{tmp_path}/job"
        ).result()
        remove_last_commit(tmp_path / "job/checkpoint")
        result = policy_feed.watch_policy_changes(
            source.stream, policies, f"{tmp_path}/job"
        ).result()
    assert_same_rows(
        collect_rows(result), run_sql(odd_dir, load_sql("stream_policy_upserts"))
    )
    rejected_changes = BatchTable(
        spark, f"{tmp_path}/job/refused", ["change_seq"]
    ).read()
    validation_rows = run_sql(odd_dir, load_sql("policy_entry_validation"))
    assert by(rejected_changes, "change_seq", "error") == {
        row["change_seq"]: row["error"] for row in validation_rows if row["error"]
    }


def test_limit_alerts_are_raised_exactly_once(spark, tmp_path, data_dir):
    source = FileStreamSource(spark, tmp_path, "claim_fields")
    policies = read_policy_master(spark, data_dir)

    def run_stream():
        return alerts.watch_limits(
            with_content_key(source.stream), lambda: policies, f"{tmp_path}/job"
        ).result()

    for rows in split_into_batches(read_rows_in_arrival_order(data_dir)):
        source.deliver(rows)
        run_stream()
        remove_last_commit(tmp_path / "job/checkpoint")
        result = run_stream()
    assert_same_rows(
        collect_rows(result), run_sql(data_dir, load_sql("stream_limit_alerts"))
    )


@pytest.mark.parametrize("turns", ["cccddd", "dddccc"])
def test_deadlines_match_batch_results_regardless_of_stream_order(
    spark, tmp_path, odd_dir, turns
):
    sources = {
        "c": FileStreamSource(spark, tmp_path, "claim_fields"),
        "d": FileStreamSource(spark, tmp_path, "audit_decisions"),
    }
    pending_batches = {
        "c": split_into_batches(read_rows_in_arrival_order(odd_dir)),
        "d": split_into_batches(read_stored_rows(odd_dir, "audit_decisions")),
    }

    def run_stream():
        claims = with_content_key(sources["c"].stream)
        return deadlines.watch_deadlines(
            claims, sources["d"].stream, f"{tmp_path}/job"
        ).result()

    for source_key in turns:
        sources[source_key].deliver(pending_batches[source_key].pop(0))
        run_stream()
    remove_last_commit(tmp_path / "job/checkpoint")
    assert_same_rows(
        collect_rows(run_stream()),
        run_sql(odd_dir, load_sql("stream_review_deadlines")),
    )


def test_deadlines_do_not_rescan_finalized_days(spark, tmp_path):
    claims = FileStreamSource(spark, tmp_path, "claim_fields")
    decisions = FileStreamSource(spark, tmp_path, "audit_decisions")

    def run_stream():
        monitor = deadlines.watch_deadlines(
            with_content_key(claims.stream), decisions.stream, f"{tmp_path}/job"
        )
        return by(monitor.result(), "submission_id", "outcome")

    claims.deliver([claim(1)])
    assert run_stream() == {}
    claims.deliver([claim(2), claim(3, ingested_time=time_at(days=30))])
    assert run_stream() == {2: "OVERDUE", 3: "PENDING"}
    files = (tmp_path / "job/log").rglob("*.parquet")
    (finalized_file,) = [
        file for file in files if 2 in pq.read_table(file)["submission_id"].to_pylist()
    ]
    # Deliberately corrupt the file so that any attempt to read it fails.
    finalized_file.write_bytes(b"no longer Parquet")
    decisions.deliver(
        [make_decision(1, submission_id=3, audited_time=time_at(days=31))]
    )
    assert run_stream() == {2: "OVERDUE", 3: "IN_TIME"}


def test_gold_stream_detects_duplicates_after_external_writes_and_checkpoint_loss(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "claim_fields")
    policies = make_policy_master(spark, policy())
    with scratch_workspace(spark, id_type="bigint") as workspace:
        workspace.set_up(spark)
        append_claims(
            make_keyed_claims(spark, claim(9)), policies, workspace.gold_table, 0
        )
        batches = [
            [claim(9), claim(1), claim(2, claim_amount=1.0)],
            [claim(3, claim_amount=1.0)],
        ]
        for index, rows in enumerate(batches):
            source.deliver(rows)
            restarted_workspace = replace(
                workspace, checkpoints=f"{tmp_path}/checkpoints-{index}"
            )
            layers.start_gold(
                with_content_key(source.stream), lambda: policies, restarted_workspace
            ).awaitTermination()
        gold = read_gold(spark, workspace.gold_table)
        assert by(gold, "submission_id", "is_duplicate") == {
            9: False,
            1: True,
            2: False,
            3: True,
        }


def test_running_gold_stream_flags_duplicates_from_state_without_rereading_gold(
    spark, tmp_path, monkeypatch
):
    read_calls = []
    monkeypatch.setattr(
        layers, "read_gold", lambda *args: read_calls.append(args) or read_gold(*args)
    )
    duplicate_claims = make_df(
        spark,
        "claim_fields",
        [claim(n, ingested_time=time_at(-n)) for n in range(600)] * 2,
    )
    source = Backfill(duplicate_claims, "ingested_time", str(tmp_path), 3)
    policies = make_policy_master(spark, policy())
    with scratch_workspace(spark, id_type="bigint") as workspace:
        workspace.set_up(spark)
        claims = with_content_key(source.stream)
        source.feed(
            layers.start_gold(claims, lambda: policies, workspace, IMMEDIATE_TRIGGER)
        )
        gold = read_gold(spark, workspace.gold_table)
        assert by(gold, "submission_id", "is_duplicate") == {
            n: n != 599 for n in range(600)
        }
        assert set(by(gold, "submission_id", "run_no").values()) == {0, 1, 2}
    assert len(read_calls) == 1


@pytest.mark.parametrize(
    ("start", "is_split"), [(start_batches, True), (start_writes, False)]
)
def test_skew_join_splits_hot_policy_only_outside_stateful_query(
    spark, tmp_path, start, is_split
):
    source = FileStreamSource(spark, tmp_path, "claim_fields")
    plans = []
    input_files = []
    source.deliver(
        [
            claim(n, reference_no=f"POL-{n if n % 3 else 1}", claim_amount=n)
            for n in range(9000)
        ]
    )

    def process_batch(batch_df, batch_id):
        plans.append(
            get_executed_plan(
                adjudicate_flagged_claims(
                    resolve_duplicate_flags(batch_df),
                    make_policy_master(spark, policy()),
                )
            )
        )
        input_files.extend(
            Path(file.removeprefix("file:")) for file in batch_df.inputFiles()
        )

    with overriding(
        spark, {**CLUSTER_LIKE_CONFIG, "spark.sql.shuffle.partitions": "20"}
    ):
        start(
            add_first_seen_markers(with_content_key(source.stream)),
            process_batch,
            f"{tmp_path}/job",
            None,
        ).awaitTermination()
    assert ("skew=true" in plans[0]) == is_split == bool(input_files)
    assert not any(file.exists() for file in input_files)


def test_scheduled_runs_ingest_new_files_incrementally(spark):
    with scratch_workspace(spark) as workspace:
        raw_dir, review_dir = (
            folder.removeprefix("file:") for folder in (workspace.raw, workspace.review)
        )
        workspace.set_up(spark, make_policy_master(spark, policy()))

        def run_stream() -> dict:
            layers.run_claims_stream(spark, workspace, files_per_batch=2)
            return by(read_gold(spark, workspace.gold_table), "path", "reason_code")

        assert run_stream() == {}
        write_landing_file(raw_dir, "valid.pdf", form(), 0)
        write_landing_file(raw_dir, "unknown.pdf", form("POL-2"), 1)
        write_landing_file(raw_dir, "bad.pdf", b"made up: not a PDF", 2)
        initial_verdicts = {"valid.pdf": "OK", "unknown.pdf": "POLICY_NOT_FOUND"}
        assert run_stream() == initial_verdicts

        for layer in ("bronze", "silver", "gold"):
            remove_last_commit(f"{workspace.checkpoints}/{layer}")
        export_policies(
            make_policy_master(spark, policy(1), policy(2)), workspace.policies
        )
        assert run_stream() == initial_verdicts

        write_landing_file(raw_dir, "a year old/copy.pdf", form(), -365 * 24 * 60)
        write_landing_file(raw_dir, "rejected again.pdf", form("POL-2"), 3)
        write_landing_file(raw_dir, "now known.pdf", form("POL-2", amount="7"), 4)
        duplicates = {
            "a year old/copy.pdf": "DUPLICATE",
            "rejected again.pdf": "DUPLICATE",
        }
        assert run_stream() == {**initial_verdicts, **duplicates, "now known.pdf": "OK"}
        assert by(quarantine(spark, workspace), "src", "outcome") == dict.fromkeys(
            duplicates, "moved"
        )
        assert set(files_in(review_dir)) == {
            "DUPLICATE_copy.pdf",
            "DUPLICATE_rejected again.pdf",
        }
        assert [
            spark.read.parquet(layer).count()
            for layer in (workspace.bronze, workspace.silver)
        ] == [6, 5]


def test_special_file_names_are_ingested_exactly_once_across_restarts(spark):
    with scratch_workspace(spark) as workspace:
        workspace.set_up(spark, make_policy_master(spark, policy()))
        names = [
            "_rescans/b.pdf",
            ".old/c.pdf",
            "scan 10:30.pdf",
            "_rescans/.deep/later 11:00.pdf",
        ]
        for minute, name in enumerate(names):
            write_landing_file(
                workspace.raw.removeprefix("file:"), name, form(), minute
            )
            if minute >= 2:
                layers.run_claims_stream(spark, workspace)
                remove_last_commit(f"{workspace.checkpoints}/bronze")
        gold = read_gold(spark, workspace.gold_table)
        assert by(gold, "path", "is_duplicate") == {
            name: name != names[0] for name in names
        }
        assert spark.read.parquet(workspace.bronze).count() == len(names)


def test_folder_watcher_streams_oldest_first_without_shuffling_content(spark, tmp_path):
    for number in range(7):
        write_landing_file(tmp_path / "raw", f"{number}.pdf", b"made up", -number)
    watcher = FolderWatcher(
        spark, f"{tmp_path}/raw", f"{tmp_path}/notices", files_per_batch=3
    )
    batches = []
    watcher.look()
    query = start_writes(
        watcher.stream(),
        lambda batch_df, _: batches.append(by(batch_df, "path", "content")),
        f"{tmp_path}/job",
        None,
    )
    query.awaitTermination()
    assert batches == [
        {f"{number}.pdf": b"made up" for number in numbers}
        for numbers in ("654", "321", "0")
    ]
    plan = query._jsq.explainInternal(False).partition("== Initial Plan ==")[0]
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "content" not in pre_shuffle_plan


def test_skewed_duplicates_are_partially_deduplicated_to_limit_task_load(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "claim_fields")
    row_counts = []
    for start in range(0, 3000, 500):
        source.deliver([claim(n if n % 3 else 0) for n in range(start, start + 500)])

    def process_batch(batch_df, batch_id):
        row_counts.extend(
            by(
                batch_df.filter("submission_id = 0").groupBy("task").count(),
                "task",
                "count",
            ).values()
        )
        assert resolve_duplicate_flags(batch_df).count() == 2001

    marked_claims = add_first_seen_markers(with_content_key(source.stream)).withColumn(
        "task", spark_partition_id()
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        start_batches(
            marked_claims, process_batch, f"{tmp_path}/memory", None
        ).awaitTermination()
        query = start_writes(
            deduplicate_by_id(source.stream),
            lambda batch_df, _: row_counts.append(batch_df.count()),
            f"{tmp_path}/once",
            None,
        )
        query.awaitTermination()
    assert max(row_counts[:-1]) <= 170 and row_counts[-1] == 2001
    dropped_counts = [
        operator.customMetrics["numDroppedDuplicateRows"]
        for operator in query.lastProgress.stateOperators
    ]
    assert dropped_counts == [5, 994]


def test_backfill_caps_batch_and_file_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(backfill, "MOST_DELIVERIES", 4)
    claims = make_df(
        spark,
        "claim_fields",
        [claim(n, ingested_time=time_at(n // 30)) for n in range(400)],
    )
    source = Backfill(claims, "ingested_time", str(tmp_path), 10**6)
    while source.deliver():
        continue
    delivered = spark.read.parquet(source.inbox)
    assert len(delivered.inputFiles()) <= 4 * 3
    assert list(
        by(
            delivered.groupBy("delivery").count().orderBy("delivery"),
            "delivery",
            "count",
        ).values()
    ) == [120, 90, 90, 100]


def test_policy_reader_caches_each_version(spark, tmp_path):
    read_policies = make_policy_reader(spark, f"{tmp_path}/policies")
    for limit in (1.0, 2.0):
        export_policies(
            make_policy_master(spark, policy(coverage_limit=limit)),
            f"{tmp_path}/policies",
        )
        assert (
            read_policies() is read_policies()
            and read_policies().first().coverage_limit == limit
        )


def test_ingests_pdfs_packed_in_parquet(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "claim_files")
    source.deliver(
        make_file_rows(
            {"_any/name: goes.pdf": form(), "copy.pdf": form(), "notes.txt": b"made up"}
        )
    )
    with scratch_workspace(spark, raw=str(source.folder)) as workspace:
        workspace.set_up(spark, make_policy_master(spark, policy()))
        layers.run_claims_stream(spark, workspace, packed=True)
        verdicts = by(read_gold(spark, workspace.gold_table), "path", "reason_code")
        assert verdicts == {"_any/name: goes.pdf": "OK", "copy.pdf": "DUPLICATE"}


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_bronze_silver_and_gold_queries_run_concurrently(spark, table_format):
    with scratch_workspace(spark, table_format=table_format) as workspace:
        workspace.set_up(spark, make_policy_master(spark, policy()))
        original_conf = spark.conf.getAll
        queries = layers.run_claims_stream(spark, workspace, every="200 milliseconds")
        try:
            for minute, name in enumerate(["first.pdf", "second.pdf"]):
                write_landing_file(
                    workspace.raw.removeprefix("file:"), name, form(), minute
                )
                deadline = time.monotonic() + 120
                while read_gold(spark, workspace.gold_table).count() <= minute:
                    assert time.monotonic() < deadline and all(
                        query.isActive for query in queries
                    )
                    time.sleep(0.2)
        finally:
            for query in queries:
                query.stop()
        assert by(read_gold(spark, workspace.gold_table), "path", "is_duplicate") == {
            "first.pdf": False,
            "second.pdf": True,
        }
        assert spark.conf.getAll == original_conf


def test_keyed_table_skips_batches_superseded_by_compaction(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), ["key"], merge_every=3)
    expected = {}
    assert table.read() is None
    for batch_id in range(7):
        upserts = {batch_id: batch_id, batch_id // 2: batch_id}
        table.commit(
            spark.createDataFrame(upserts.items(), "key int, value int"), batch_id
        )
        expected |= upserts
        assert by(table.read(), "key", "value") == expected
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        f"batch_id={n}" for n in (2, 5, 6)
    }
    assert by(table.read(before=2), "key", "value") == {0: 1, 1: 1}


def test_compaction_does_not_rewrite_full_history(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), merge_every=3)
    for batch_id in range(15):
        table.commit(spark.range(1, numPartitions=1), batch_id)
    rows_written = [
        pq.read_table(f"{tmp_path}/batch_id={batch_id}").num_rows
        for batch_id in range(15)
    ]
    assert (
        rows_written == [1, 1, 3, 1, 1, 3, 1, 1, 9, 1, 1, 3, 1, 1, 3]
        and table.read().count() == 15
    )


@pytest.mark.parametrize("merge_every", [2, None])
def test_unkeyed_table_appends_each_batch_exactly_once(spark, tmp_path, merge_every):
    table = BatchTable(spark, str(tmp_path), merge_every=merge_every)
    for batch_id in (0, 1, 1, 2):
        table.commit(spark.range(batch_id + 1), batch_id)
    assert sorted(row.id for row in table.read().collect()) == [0, 0, 0, 1, 1, 2]
