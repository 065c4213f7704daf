"""End-to-end tests for the CLI workflows described in the README."""

import json
import uuid

import pyarrow.parquet as pq
import pytest

from claimledger.cli import main
from claimledger.profiles import FLAGGED
from claimledger.schemas import CLAIM_FIELDS_SCHEMA, POLICY_SCHEMA
from tests.helpers import make_arrow_table, by, claim
from tests.pdfs import make_file_rows, files_in, form, write_landing_file


def make_policy_csv(*records: str) -> bytes:
    return "\r\n".join([",".join(POLICY_SCHEMA), *records, ""]).encode()


@pytest.fixture
def run(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "defaults.csv",
        make_policy_csv("POL-1,Mira Voss,Auto Insurance,Active,5000,"),
        0,
    )

    def run_command(*args):
        output_path = f"{tmp_path}/{uuid.uuid4().hex}"
        main([*map(str, args), "--output", output_path], spark)
        return spark.read.parquet(output_path)

    run_command("set-up", tmp_path / "root", tmp_path / "defaults.csv")
    yield run_command
    spark.sql("DROP SCHEMA claims CASCADE")


def test_streaming_workspace(run, tmp_path):
    root = tmp_path / "root"
    policies_df = run(
        "edit-policy", root, " pol-2", "Ane Ulm", "Home Insurance", "Expired", "100"
    )
    assert by(policies_df, "reference_no", "policyholder") == {
        "POL-1": "Mira Voss",
        "POL-2": "Ane Ulm",
    }
    with pytest.raises(SystemExit, match="BAD_TYPE"):
        run("edit-policy", root, "POL-3", "Ane Ulm", "Pets", "Active", "100")

    for minute, reference in enumerate(["POL-1", "POL-2", "POL-1", "POL-1"]):
        write_landing_file(root / "raw", f"{minute}.pdf", form(reference), minute)
    assert by(run("watch", root), "claim_status", "count") == {
        "APPROVED": 1,
        "REJECTED - POLICY EXPIRED": 1,
        FLAGGED: 2,
    }
    submission_ids = by(run("report", root, "verdicts"), "path", "submission_id")
    run("override", root, submission_ids["3.pdf"], "APPROVED")
    assert by(run("quarantine", root), "src", "outcome") == {"2.pdf": "moved"}

    run("override", root, submission_ids["2.pdf"], "APPROVED")
    assert files_in(root / "archive") == {
        "OVERRIDE_2.pdf": form(),
        "OVERRIDE_3.pdf": form(),
    }
    assert not files_in(root / "review")
    write_landing_file(root / "review", ".stray", b"", 0)
    assert by(run("files", root, "--totals"), "folder", "files", "unexplained") == {
        "raw": (2, 0),
        "review": (1, 1),
        "archive": (2, 0),
    }
    assert by(run("report", root, "summary"), "claim_status", "count")["APPROVED"] == 3
    with pytest.raises(SystemExit, match="no such submission"):
        run("override", root, "nothing", "APPROVED")


def test_imports_policies_migrates_legacy_store_and_loads_archive(run, tmp_path):
    root = tmp_path / "root"
    write_landing_file(
        tmp_path,
        "lists/north.csv",
        make_policy_csv("POL-2,Old Name,,Active,9000,", "POL-1,Ane Ulm,,Expired,1,"),
        0,
    )
    write_landing_file(
        tmp_path, "lists/east.csv", make_policy_csv("pol-2,Mira Voss,,Active,9000,"), 1
    )
    write_landing_file(
        tmp_path,
        "lists/bad.csv",
        make_policy_csv("POL-3,Ane Ulm,,Active,9000,", "too,short"),
        2,
    )
    outcomes_df = run("import-policies", root, tmp_path / "lists")
    assert by(outcomes_df, "policyholder", "outcome") == {
        "Old Name": "superseded",
        "Ane Ulm": "in_master",
        "Mira Voss": "added",
    }
    assert by(run("policies", root), "reference_no", "coverage_limit") == {
        "POL-1": 5000,
        "POL-2": 9000,
    }

    approved_claim = {name: claim(1)[name] for name in CLAIM_FIELDS_SCHEMA} | {
        "claim_status": "APPROVED"
    }
    write_landing_file(
        tmp_path, "old/gold/claim_report_1.json", json.dumps(approved_claim).encode(), 0
    )
    assert by(run("migrate", root, tmp_path / "old"), "claim_status", "count") == {
        "APPROVED": 1
    }

    archive_rows = make_file_rows({"again.pdf": form(), "new.pdf": form("POL-2")})
    pq.write_table(
        make_arrow_table("claim_files", archive_rows), tmp_path / "archive.parquet"
    )
    for _ in range(2):
        counts = by(
            run("load", root, tmp_path / "archive.parquet"), "claim_status", "count"
        )
        assert counts == {"APPROVED": 2, FLAGGED: 1}


def test_desk_store(run, tmp_path):
    root = tmp_path / "desk"
    run("set-up-desk", root, tmp_path / "defaults.csv")
    files = [
        write_landing_file(tmp_path / "inbox", f"{minute}.pdf", form(), minute)
        for minute in range(2)
    ]
    key = run("intake", root, *files).first().surrogate_key
    assert (
        run("dashboard", root, "backlog").first().files == 1
        and run("trace", root, key).count() == 2
    )
    assert by(run("dossier", root), "layer", "state") == {
        "bronze": "ok",
        "silver": "ok",
        "gold": "ok",
    }
    run("decide", root, key, "REJECTED", "--comment", "sent twice")
    reasons = by(run("dashboard", root, "report"), "original_filename", "audit_reason")
    assert (
        reasons["1.pdf"] == "Auditor Override: Auditor Confirmed Duplicate: sent twice"
    )
    with pytest.raises(SystemExit, match="No duplicate"):
        run("decide", root, key, "APPROVED")


def test_runs_catalog_job(run, data_dir):
    assert run("run", data_dir, "quarantine_backlog").count() == 1
