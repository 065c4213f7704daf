"""Tests that switching a workspace's profile preserves claims and decisions and applies to later loads."""

import pytest

from claimledger.operators.gold import append_claims, append_files
from claimledger.operators.overrides import read_current_gold, record_decisions
from claimledger.plans.inputs import scratch_workspace
from claimledger.profiles import APPROVED, FLAGGED, LENIENT, REJECTED, STRICT
from claimledger.session import overriding
from claimledger.streaming.layers import run_claims_stream
from claimledger.streaming.rebuild import switch_profile
from tests.helpers import (
    by,
    claim,
    make_decision,
    make_df,
    make_keyed_claims,
    make_policy_master,
    policy,
)
from tests.pdfs import make_file_rows, files_in, form, write_landing_file


@pytest.fixture
def workspace(spark):
    """Yield a workspace with three forms that differ only by month; the strict profile parses only the day."""
    with overriding(spark, {"spark.sql.shuffle.partitions": "2"}), scratch_workspace(
        spark
    ) as seeded_workspace:
        seeded_workspace.set_up(spark, make_policy_master(spark, policy()))
        for month in (1, 2, 3):
            write_landing_file(
                seeded_workspace.raw.removeprefix("file:"),
                f"{month}.pdf",
                form(date=f"12/0{month}/2026"),
                month,
            )
        run_claims_stream(spark, seeded_workspace)
        yield seeded_workspace


def get_statuses_by_path(spark, workspace) -> dict:
    return by(read_current_gold(spark, workspace), "path", "claim_status")


def test_switch_profile_preserves_decisions_and_flags_duplicates_by_new_keys(
    spark, workspace
):
    third_claim_id_df = (
        read_current_gold(spark, workspace)
        .filter("path = '3.pdf'")
        .select("submission_id")
    )
    rejection_df = make_df(
        spark, "audit_decisions", [make_decision(1, new_status=REJECTED)]
    ).drop("submission_id")
    record_decisions(
        rejection_df.withColumn("submission_id", third_claim_id_df.scalar()),
        workspace.decisions,
    )
    preserved_folders = [
        folder.removeprefix("file:")
        for folder in (workspace.bronze, workspace.decisions)
    ]
    files_before = list(map(files_in, preserved_folders))

    changes_df = switch_profile(spark, workspace, "lenient")
    assert [
        row
        for _, row in sorted(
            by(changes_df, "submission_id", "new_status", "review_change").items()
        )
    ] == [(APPROVED, None), (APPROVED, "LEFT"), (REJECTED, None)]
    assert list(map(files_in, preserved_folders)) == files_before
    assert (
        by(spark.table(workspace.silver_table), "path", "claim_date")["2.pdf"]
        == "12/02/2026"
    )

    spark.sql(f"DROP SCHEMA {workspace.schema} CASCADE")
    write_landing_file(
        workspace.raw.removeprefix("file:"), "again.pdf", form(date="12/02/2026"), 4
    )
    write_landing_file(
        workspace.raw.removeprefix("file:"), "new.pdf", form(date="12/04/2026"), 5
    )
    run_claims_stream(spark, workspace)
    current_workspace = workspace.set_up(spark)
    packed_df = make_df(
        spark, "claim_files", make_file_rows({"loaded.pdf": form(date="12/01/2026")})
    )
    append_files(
        packed_df,
        make_policy_master(spark, policy()),
        current_workspace.gold_table,
        1,
        profile=current_workspace.profile,
    )
    assert current_workspace.profile is LENIENT
    assert get_statuses_by_path(spark, workspace) == {
        "1.pdf": APPROVED,
        "2.pdf": APPROVED,
        "3.pdf": REJECTED,
        "again.pdf": FLAGGED,
        "new.pdf": APPROVED,
        "loaded.pdf": FLAGGED,
    }


def test_failed_rebuild_keeps_existing_layers_active(spark, workspace):
    append_claims(
        make_keyed_claims(spark, claim(9)),
        make_policy_master(spark, policy()),
        workspace.gold_table,
        1,
    )
    statuses_before = get_statuses_by_path(spark, workspace)
    with pytest.raises(ValueError, match="would lose them"):
        switch_profile(spark, workspace, "lenient")
    assert workspace.set_up(spark).profile is STRICT
    assert (
        get_statuses_by_path(spark, workspace) == statuses_before
        and statuses_before["2.pdf"] == FLAGGED
    )
    assert spark.table(workspace.silver_table).count() == 3
