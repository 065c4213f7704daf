"""Tests for policy master storage: CSV export, seeding and upsert failure recovery."""

import csv
import io
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from claimledger.operators.gold import append_claims, read_gold
from claimledger.operators.policies import upsert_stored_master
from claimledger.plans.inputs import scratch_workspace
from claimledger.schemas import POLICY_SCHEMA
from claimledger.sources import storage
from claimledger.sources.policy_csv import (
    export_policies,
    format_csv_line,
    read_policies,
    seed_policies,
)
from claimledger.workspace import Workspace
from tests.helpers import (
    by,
    make_change,
    claim,
    make_df,
    make_keyed_claims,
    make_policy_master,
    policy,
    collect_rows,
)

HEADER = ",".join(POLICY_SCHEMA) + "\n"
EDGE_CASE_POLICYHOLDERS = [
    " padded\t",
    'Voss, "Mira"',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash\\",
    '\\"',
    "Éskéñ",
    "#1",
    "null",
]


def read_policyholders(spark, path) -> list[str]:
    return [
        row.policyholder
        for row in read_policies(spark, str(path)).orderBy("row_no").collect()
    ]


def test_export_overwrites_previous_export_and_round_trips(
    spark, many_slices, tmp_path
):
    rows = [
        policy(n, policyholder=name, reference_no=name, coverage_limit=2e7)
        for n, name in enumerate(EDGE_CASE_POLICYHOLDERS)
    ]
    master_df = make_df(
        spark,
        "reference_policies",
        [{"row_no": 99, "policyholder": ""}, *reversed(rows)],
    )
    export_policies(make_policy_master(spark, policy()), f"{tmp_path}/export")
    export_policies(master_df, f"{tmp_path}/export")

    file_contents = [
        file.read_bytes().decode()
        for file in sorted(Path(tmp_path, "export").glob("*.csv"))
    ]
    assert len(file_contents) > 1 and all(
        text.startswith(HEADER) for text in file_contents
    )
    csv_body = "".join(text.removeprefix(HEADER) for text in file_contents)
    expected_lines = by(
        master_df.withColumn("line", format_csv_line()), "row_no", "line"
    )
    assert csv_body == "".join(
        expected_lines[row_no] + "\n" for row_no in sorted(expected_lines)
    )
    assert [
        (row[1], row[4]) for row in csv.reader(io.StringIO(csv_body, newline=""))
    ] == [
        *[(name, "20000000.0") for name in EDGE_CASE_POLICYHOLDERS],
        ("", ""),
    ]
    assert read_policyholders(spark, tmp_path / "export") == [
        *EDGE_CASE_POLICYHOLDERS,
        None,
    ]


@pytest.mark.parametrize(
    "text", ["a,b,c,d,e,f\nPOL-1,,,,,\n", HEADER + "POL-1,,,,lots,\n"]
)
def test_malformed_policy_csv_raises(spark, tmp_path, text):
    Path(tmp_path, "policies.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_policyholders(spark, tmp_path / "policies.csv")


def test_seeding_after_interrupted_export_preserves_existing_policies(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/policies"
    original_rename = storage.rename
    export_policies(make_policy_master(spark, policy()), path)

    def fail_before_publish(session, source, target):
        if target == path:
            raise OSError("made-up crash")
        original_rename(session, source, target)

    replacement_df = make_policy_master(spark, policy(policyholder="Ane Ulm"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(storage, "rename", fail_before_publish)
        export_policies(replacement_df, path)
    assert not seed_policies(replacement_df, path)
    assert read_policyholders(spark, path) == ["Mira Voss"]


def test_upserts_accumulate_and_failed_upsert_leaves_master_unchanged(spark, tmp_path):
    initial_df = make_policy_master(spark, policy(1), policy(5))
    folder = str(tmp_path)
    first_changes_df = make_df(
        spark,
        "policy_changes",
        [
            make_change(8, reference_no=" pol-7", policyholder=None),
            make_change(9, reference_no=" "),
        ],
    )
    upsert_stored_master(initial_df, first_changes_df, folder)
    assert [
        row.change_seq for row in spark.read.parquet(f"{folder}/refused").collect()
    ] == [9]

    second_changes_df = make_df(
        spark, "policy_changes", [make_change(10, policyholder="Ane Ulm")]
    )
    merged = by(
        upsert_stored_master(initial_df, second_changes_df, folder),
        "reference_no",
        "row_no",
        "policyholder",
    )
    assert merged == {
        "POL-1": (1, "Ane Ulm"),
        "POL-5": (5, "Mira Voss"),
        "POL-7": (6, "Unknown"),
    }

    with pytest.raises(Exception, match="made-up crash"):
        upsert_stored_master(
            initial_df,
            second_changes_df.withColumn(
                "policy_type", raise_error("made-up crash").cast("string")
            ),
            folder,
        )
    assert (
        by(
            spark.read.parquet(f"{folder}/master"),
            "reference_no",
            "row_no",
            "policyholder",
        )
        == merged
    )


def test_set_up_preserves_gold_data_after_schema_is_dropped(spark):
    policies_df = make_policy_master(spark, policy())
    with scratch_workspace(spark) as workspace:
        workspace.set_up(spark, policies_df)
        append_claims(
            make_keyed_claims(spark, claim(1)), policies_df, workspace.gold_table, 1
        )
        spark.sql(f"DROP SCHEMA {workspace.schema} CASCADE")
        workspace.set_up(spark, policies_df)
        assert len(collect_rows(read_gold(spark, workspace.gold_table))) == 1
        assert all(
            storage.exists(spark, folder)
            for folder in (workspace.raw, workspace.review, workspace.silver)
        )


def test_two_workspaces_cannot_share_a_gold_table(spark, tmp_path):
    with scratch_workspace(spark, gold=f"{tmp_path}/my gold 100%") as workspace:
        workspace.set_up(spark)
        workspace.set_up(spark)
        with pytest.raises(ValueError, match="another schema"):
            Workspace.under(f"{tmp_path}/other", workspace.schema).set_up(spark)
