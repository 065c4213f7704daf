"""Tests for Desk ingestion, dashboards and audit decisions."""

import hashlib
import json
import re
from pathlib import Path

import pytest

from claimledger.desk import Desk
from claimledger.operators import intake, layer_index
from claimledger.operators.record_store import audit_layers, upsert_files
from claimledger.operators.repair import rebuild_records
from claimledger.profiles import FLAGGED
from claimledger.schemas import CLAIM_FIELDS_SCHEMA
from claimledger.sources.policy_csv import export_policies
from claimledger.sources.tables import read_table
from tests.helpers import (
    time_at,
    by,
    claim,
    make_decision,
    make_df,
    make_policy_master,
    policy,
    collect_rows,
)
from tests.pdfs import files_in, form, write_landing_file


@pytest.fixture
def desk(spark, tmp_path):
    export_policies(make_policy_master(spark, policy()), f"{tmp_path}/store/policies")
    return Desk(spark, f"{tmp_path}/store")


@pytest.fixture
def inbox(tmp_path):
    """Write an original, two duplicates sharing a name and mtime, a form with no amount, and an invalid PDF."""
    for path, minute in {"z/first.pdf": 1, "a/claim.pdf": 2, "b/claim.pdf": 2}.items():
        write_landing_file(tmp_path / "inbox", path, form(reason=path), minute)
    write_landing_file(
        tmp_path / "inbox", "unknown.pdf", form("POL-9", amount="to follow"), 3
    )
    write_landing_file(tmp_path / "inbox", "bad.pdf", b"made up: not a PDF", 4)
    return str(tmp_path / "inbox")


def read_layer_records(desk: Desk, layer: str) -> list[dict]:
    files = files_in(f"{desk.store}/{layer}")
    return [
        json.loads(line)
        for name in files
        if name.endswith(".json")
        for line in files[name].splitlines()
    ]


def assert_store_integrity(desk: Desk, results_df) -> None:
    assert by(results_df, "path", "success", "is_duplicate") == {
        "z/first.pdf": (True, False),
        "a/claim.pdf": (True, True),
        "b/claim.pdf": (True, True),
        "unknown.pdf": (True, False),
        "bad.pdf": (False, None),
    }
    assert [len(read_layer_records(desk, layer)) for layer in intake.LAYER_SCHEMAS] == [
        4,
        4,
        4,
    ]
    assert audit_layers(intake.read_record_files(desk.spark, desk.store)).isEmpty()
    review_files = files_in(f"{desk.store}/review")
    assert sorted(review_files.values()) == sorted(
        form(reason=f"{folder}/claim.pdf") for folder in "ab"
    )
    assert all(
        re.fullmatch(r"DUPLICATE_\d{8}_\d{6}_\d{6}_claim\.pdf", name)
        for name in review_files
    )


def test_ingestion_is_idempotent(desk, inbox):
    source_files = files_in(inbox)
    results_df = desk.take_in(inbox)
    assert_store_integrity(desk, results_df)
    assert by(results_df, "path", "error")["bad.pdf"].startswith(
        "Bronze layer extraction failed: "
    )
    (unmatched,) = [
        record
        for record in read_layer_records(desk, "gold")
        if record["path"] == "unknown.pdf"
    ]
    assert (unmatched["claim_amount"], unmatched["policyholder_db"]) == (None, None)

    snapshot = [
        files_in(f"{desk.store}/{name}") for name in (*intake.LAYER_SCHEMAS, "review")
    ]
    assert by(desk.take_in(inbox), "path") == by(results_df, "path")
    assert [
        files_in(f"{desk.store}/{name}") for name in (*intake.LAYER_SCHEMAS, "review")
    ] == snapshot
    assert files_in(inbox) == source_files


def test_index_refreshes_incrementally_and_rebuilds_when_missing(
    desk, inbox, monkeypatch
):
    desk.take_in(inbox)
    parse = layer_index.parse_records
    parsed_counts = []
    monkeypatch.setattr(
        layer_index,
        "parse_records",
        lambda *args: parsed_counts.append(args[0].count()) or parse(*args),
    )
    duplicate_path = write_landing_file(inbox, "scan 10:30.pdf", form(), 9)
    assert by(desk.take_in(inbox), "path", "is_duplicate")["scan 10:30.pdf"]
    assert parsed_counts == [len(intake.LAYER_SCHEMAS)]

    Path(desk.store, "index").rename(Path(desk.store, "set aside"))
    assert by(desk.take_in([duplicate_path]), "path", "is_duplicate") == {
        "scan 10:30.pdf": True
    }
    assert (
        parsed_counts[1:] == [5 * len(intake.LAYER_SCHEMAS)]
        and len(read_layer_records(desk, "gold")) == 5
    )


def test_file_list_ingestion_detects_duplicates_across_runs(desk, inbox):
    assert by(desk.take_in([f"{inbox}/b/claim.pdf"]), "path", "is_duplicate") == {
        "claim.pdf": False
    }
    assert by(desk.take_in([f"{inbox}/a/claim.pdf"]), "path", "is_duplicate") == {
        "claim.pdf": True
    }
    results_df = desk.take_in([f"{inbox}/z/*.pdf", f"{inbox}/b/claim.pdf"])
    assert by(results_df, "path", "is_duplicate") == {
        "z/first.pdf": True,
        "b/claim.pdf": False,
    }


@pytest.mark.parametrize("fatal_layer", ["silver", "gold"])
def test_rerun_recovers_from_crash_between_layers(
    desk, inbox, monkeypatch, fatal_layer
):
    append_json = intake.append_json

    def append_or_fail(records, folder):
        if folder.endswith(fatal_layer):
            raise OSError("made-up crash")
        append_json(records, folder)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(intake, "append_json", append_or_fail)
        desk.take_in(inbox)
    assert_store_integrity(desk, desk.take_in(inbox))


def test_approving_queued_claim_updates_kpis_and_archives_file(spark, desk, inbox):
    desk.take_in(inbox)
    assert tuple(desk.kpis().first()) == (4, 1, 1, 2, 25, True)
    assert all(
        row["has_silver"] and "Notice of loss" in row["raw_text"]
        for row in collect_rows(desk.lineage())
    )

    approval_df = make_df(
        spark,
        "audit_decisions",
        [make_decision(1, surrogate_key=desk.queue().first().surrogate_key)],
    )
    assert [row.outcome for row in desk.decide(approval_df).collect()] == ["moved"]
    assert [row.outcome for row in desk.decide(approval_df).collect()] == [
        "already_moved"
    ]

    assert tuple(desk.kpis().first()) == (4, 2, 1, 1, 50, True)
    assert [row.outcome for row in desk.report().collect()] == [
        "REJECTED",
        "DUPLICATE",
        "APPROVED",
        "APPROVED",
    ]
    ((name, content),) = files_in(f"{desk.store}/archive").items()
    assert (name[:9], content) == ("OVERRIDE_", form(reason="a/claim.pdf"))
    assert desk.quarantined().count() == 1


def test_claim_lineage_includes_full_record_from_each_layer(desk, inbox):
    key = by(desk.take_in(inbox), "path", "surrogate_key")["z/first.pdf"]
    stored_records = {
        layer: next(
            record
            for record in read_layer_records(desk, layer)
            if record["path"] == "a/claim.pdf"
        )
        for layer in intake.LAYER_SCHEMAS
    }
    (lineage,) = collect_rows(desk.lineage(stored_records["gold"]["stamp"]))
    assert {
        layer: json.loads(lineage[f"{layer}_record"]) for layer in intake.LAYER_SCHEMAS
    } == stored_records
    assert desk.lineage(key).count() == 3 and desk.lineage("POL-1").isEmpty()


def test_review_listing_includes_empty_and_hidden_files(desk):
    assert tuple(desk.backlog().first()) == (0, True, 0, None)
    contents = {"empty.pdf": b"", "_note": b"a", ".old/scan 10:30.pdf": b"bc"}
    for name, content in contents.items():
        write_landing_file(desk.store, f"review/{name}", content, 0)
    assert by(desk.quarantined(), "location", "size_bytes") == {
        name: len(c) for name, c in contents.items()
    }
    assert tuple(desk.backlog().first())[:3] == (3, False, 3)


def test_uploads_use_filename_and_timestamp_from_manifest(spark, desk, inbox):
    schema = "path string, filename string, modification_time timestamp"
    manifest_df = spark.createDataFrame(
        [("b/claim.pdf", "Hail claim.pdf", time_at(0))], schema
    )
    results_df = desk.take_in(inbox, manifest_df)
    assert set(by(results_df.filter("is_duplicate"), "path")) == {
        "z/first.pdf",
        "a/claim.pdf",
    }
    assert (
        by(desk.report(), "original_filename", "outcome")["Hail claim.pdf"]
        == "APPROVED"
    )


def test_rejects_streaming_sink_directory(desk, inbox):
    write_landing_file(desk.store, "bronze/_spark_metadata/0", b"v1", 0)
    with pytest.raises(ValueError, match="folder of its own"):
        desk.take_in(inbox)


def test_rebuilt_records_match_originals(spark, desk, inbox, tmp_path):
    desk.take_in(inbox)
    originals = by(intake.read_record_files(spark, desk.store), "path", "content")
    silver, gold = (
        sorted(path for path in originals if path.startswith(layer))
        for layer in ("silver", "gold")
    )
    missing = [silver[0], gold[0], gold[1]]
    truncated = [silver[2], gold[3]]
    damaged_store = {
        path: text[:40] if path in truncated else text
        for path, text in originals.items()
        if path not in missing
    }
    files_df = spark.createDataFrame(
        damaged_store.items(), "path string, content string"
    )

    rebuilt = by(
        rebuild_records(
            files_df, make_policy_master(spark, policy()), f"{tmp_path}/rebuilt"
        ),
        "path",
        "content",
    )
    assert sorted(rebuilt) == sorted(missing + truncated)
    for path, text in rebuilt.items():
        record = json.loads(text)
        assert record.pop("is_rebuilt") and record.pop(
            "processed_time", "none in Silver"
        )
        assert record.items() <= json.loads(originals[path]).items()


@pytest.mark.parametrize(("survivor", "status"), [("1", FLAGGED), ("3", "APPROVED")])
def test_rebuild_flags_duplicate_of_earlier_gold_only_record(
    spark, tmp_path, survivor, status
):
    fields = {name: claim(1)[name] for name in CLAIM_FIELDS_SCHEMA}
    store = {
        f"gold/claim_report_{survivor}.json": json.dumps(
            fields | {"claim_status": "APPROVED"}
        ),
        "silver/claim_clean_2.json": json.dumps(fields),
    }
    files_df = spark.createDataFrame(store.items(), "path string, content string")
    (rebuilt,) = rebuild_records(
        files_df, make_policy_master(spark, policy()), f"{tmp_path}/rebuilt"
    ).collect()
    assert (rebuilt.path, json.loads(rebuilt.content)["claim_status"]) == (
        "gold/claim_report_2.json",
        status,
    )


def test_repair_fixes_all_records_except_those_needing_source_files(
    spark, data_dir, tmp_path
):
    files_df, policies_df = (
        read_table(spark, data_dir, name)
        for name in ("record_files", "reference_policies")
    )
    before = by(audit_layers(files_df), "stamp", "rebuild_from")
    assert set(before.values()) == {"source", "bronze", "silver"}
    repaired_df = upsert_files(
        files_df, rebuild_records(files_df, policies_df, f"{tmp_path}/rebuilt")
    )
    after = by(audit_layers(repaired_df), "stamp", "rebuild_from")
    assert after == {
        stamp: layer for stamp, layer in before.items() if layer == "source"
    }


def test_legacy_store_works_without_migration(spark, desk, inbox):
    key = hashlib.sha256(b"POL-1||mira voss||2026-02-12||1200.0").hexdigest()
    stamp = "20250101_090000_000001"
    record = {
        "surrogate_key": key,
        "claim_status": FLAGGED,
        "original_pdf_source": "old.pdf",
    }
    for prefix in ("silver/claim_clean", "gold/claim_report"):
        write_landing_file(
            desk.store,
            f"{prefix}_{stamp}.json",
            json.dumps(record, indent=4).encode(),
            0,
        )
    write_landing_file(desk.store, f"review/DUPLICATE_{stamp}_old.pdf", form(), 0)

    assert (
        desk.decide(
            make_df(spark, "audit_decisions", [make_decision(1, surrogate_key=key)])
        ).count()
        == 1
    )
    assert list(files_in(f"{desk.store}/archive")) == [f"OVERRIDE_{stamp}_old.pdf"]
    assert by(desk.take_in([f"{inbox}/z/first.pdf"]), "path", "is_duplicate") == {
        "first.pdf": True
    }
    outcomes = by(desk.report(), "original_filename", "outcome")
    assert outcomes == {"old.pdf": "APPROVED", "first.pdf": "DUPLICATE"}
