"""Tests for the Gold table, decision ledger and legacy JSON record store. Corrupt files are synthetic."""

import json

from pyspark.sql.functions import col

from claimledger.operators import overrides, record_store, stored_overrides
from claimledger.operators.gold import append_claims, insert_verdicts, read_gold
from claimledger.operators.reconcile import adjudicate_claims
from claimledger.plans.inputs import scratch_workspace
from claimledger.profiles import FLAGGED
from claimledger.reports.dashboard import compute_kpis
from claimledger.schemas import CLAIM_FIELDS_SCHEMA
from claimledger.sources.documents import read_text_folder
from tests.helpers import (
    by,
    claim,
    make_decision,
    make_df,
    make_keyed_claims,
    make_policy_master,
    policy,
    collect_rows,
)
from tests.pdfs import write_landing_file


def create_record_files_df(spark, contents: dict[str, str]):
    return make_df(
        spark,
        "record_files",
        [
            {"path": f"gold/{name}.json", "content": text}
            for name, text in contents.items()
        ],
    )


def test_only_valid_json_objects_are_parsed_as_records(spark):
    corrupt_texts = [
        "",
        " ",
        "null",
        "7",
        '"x"',
        "[{}]",
        "{}{}",
        "{} x",
        "{}}",
        "{},{}",
        '{}, "more": 1',
    ]
    corrupt_texts += [
        '{"claim_amount": 1',
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": [1',
        '{"claimant_name": "Mi',
    ]
    corrupt_texts += [
        '{"claim_status":"APPROVED"}],"x":[1',
        '{}],"_records":[{},{}',
        '{},{"_seal":"0"}]}',
    ]
    valid_cases = {
        "{}": (None, None, None),
        ' \n{"claim_amount": 1e3, "is_override": false, "claimant_name": " \\u00e9\\n"}\n': (
            1000.0,
            False,
            " é\n",
        ),
        '{"claim_amount": "12", "is_override": "true", "other": {"a": [1]}}': (
            None,
            None,
            None,
        ),
        '{"claim_amount": true, "is_override": 1, "claimant_name": "Mira"}': (
            None,
            None,
            "Mira",
        ),
        '{"claim_amount": 1, "claim_amount": 2}': (2.0, None, None),
    }
    texts = [*valid_cases, *corrupt_texts]
    files_df = create_record_files_df(spark, dict(enumerate(texts)))
    actual = by(
        record_store.records(files_df, "gold"),
        "path",
        "claim_amount",
        "is_override",
        "claimant_name",
    )
    assert actual == {
        f"gold/{i}.json": values for i, values in enumerate(valid_cases.values())
    }
    assert record_store.find_unreadable_files(files_df, "gold").count() == len(
        corrupt_texts
    )


def test_computes_kpis_from_json_files_on_disk(spark, tmp_path):
    for i in range(100):
        record = {"claim_status": "APPROVED" if i < 29 else "REJECTED - POLICY EXPIRED"}
        write_landing_file(
            tmp_path, f"gold/{i}.json", json.dumps(record, indent=4).encode(), 0
        )
    gold_df = record_store.records(read_text_folder(spark, str(tmp_path)), "gold")
    assert tuple(compute_kpis(gold_df).first()) == (100, 29, 71, 0, 28, False)


def test_lineage_resolves_source_file_regardless_of_extension(spark):
    contents = {
        "gold/1.json": '{"silver_source_file": "claim_clean_1.bak"}',
        "bronze/claim_raw_1.bak": "{}",
    }
    files_df = spark.createDataFrame(contents.items(), "path string, content string")
    lineage = by(
        record_store.trace_lineage(files_df), "gold_path", "has_silver", "has_bronze"
    )
    assert lineage == {"gold/1.json": (False, True)}


def test_override_preserves_other_fields_and_is_idempotent(spark, tmp_path):
    duplicate_record = {
        "surrogate_key": "k",
        "claim_status": FLAGGED,
        "claim_amount": "",
        "claim_date": None,
    }
    duplicate_record |= {
        "amount_difference": -0.30000000000000004,
        "desk_note": {"é": ['"', 1.5]},
    }
    files_df = create_record_files_df(
        spark,
        {
            "original": json.dumps({**duplicate_record, "claim_status": "APPROVED"}),
            "undated": json.dumps(duplicate_record),
            "waiting": json.dumps(
                {**duplicate_record, "processed_time": "2026-01-01T00:00:00"}, indent=4
            ),
        },
    )
    decisions = [
        make_decision(
            1, surrogate_key="k", new_status="REJECTED", auditor_comment=" seen "
        )
    ] * 2
    decisions = make_df(
        spark,
        "audit_decisions",
        [*decisions, make_decision(2, surrogate_key="unknown"), make_decision(3)],
    )
    for _ in range(2):
        stored_overrides.apply_decisions(files_df, decisions, str(tmp_path))
        (revision,) = collect_rows(
            stored_overrides.read_revisions(spark, str(tmp_path))
        )
        assert [
            row.decision_id
            for row in spark.read.parquet(f"{tmp_path}/unmatched").collect()
        ] == [2]
    assert revision["path"] == "gold/waiting.json"
    assert json.loads(revision["content"]) == {
        **duplicate_record,
        "processed_time": "2026-01-01T00:00:00",
        "claim_status": "REJECTED",
        "rejection_reason": "Auditor Override: Auditor Confirmed Duplicate:  seen ",
        "is_quarantined": False,
        "is_override": True,
        "audited_by": "Auditor-1",
        "audited_time": "2026-03-02T09:01:00.000000",
    }


def test_ledger_deduplicates_decisions_and_latest_takes_precedence(spark, tmp_path):
    gold_df = adjudicate_claims(
        make_keyed_claims(spark, claim(1), claim(2), claim(3)),
        make_policy_master(spark, policy()),
    )
    initial_decisions = [
        make_decision(1, submission_id=2, new_status="REJECTED"),
        make_decision(2, submission_id=77),
        make_decision(3),
    ]
    overrides.record_decisions(
        make_df(spark, "audit_decisions", initial_decisions), str(tmp_path)
    )
    ledger_df = overrides.record_decisions(
        make_df(
            spark,
            "audit_decisions",
            [*initial_decisions, make_decision(4, submission_id=2)],
        ),
        str(tmp_path),
    )
    assert set(by(ledger_df, "decision_id")) == {1, 2, 3, 4}
    assert set(
        by(overrides.find_unmatched_decisions(ledger_df, gold_df), "decision_id")
    ) == {2, 3}
    assert by(
        overrides.with_overrides(gold_df, ledger_df),
        "submission_id",
        "claim_status",
        "is_override",
    ) == {
        1: ("APPROVED", False),
        2: ("APPROVED", True),
        3: (FLAGGED, False),
    }


def test_rerun_completes_partial_commit_without_flagging_original_claim(spark):
    claims_df = make_keyed_claims(spark, claim(1), claim(2), claim(3))
    policies_df = make_policy_master(spark, policy())
    with scratch_workspace(spark, id_type="bigint") as workspace:
        workspace.set_up(spark)
        insert_verdicts(
            adjudicate_claims(claims_df, policies_df).filter(col("submission_id") == 2),
            workspace.gold_table,
            "batch",
            1,
        )
        append_claims(claims_df, policies_df, workspace.gold_table, run_no=2)
        assert by(
            read_gold(spark, workspace.gold_table),
            "submission_id",
            "run_no",
            "is_duplicate",
        ) == {
            1: (2, False),
            2: (1, True),
            3: (2, True),
        }


def test_migration_is_idempotent_and_migrated_keys_flag_later_duplicates(
    spark, tmp_path
):
    record = {name: claim(1)[name] for name in CLAIM_FIELDS_SCHEMA} | {
        "is_quarantined": True
    }
    files_df = create_record_files_df(spark, {"kept": json.dumps(record), "cut": "{"})
    with scratch_workspace(spark) as workspace:
        workspace.set_up(spark)
        for _ in range(2):
            assert (
                record_store.migrate(
                    files_df, workspace.gold_table, str(tmp_path)
                ).count()
                == 1
            )
        assert collect_rows(spark.read.parquet(f"{tmp_path}/unreadable")) == [
            {"path": "gold/cut.json"}
        ]

        append_claims(
            make_keyed_claims(spark, claim(5)),
            make_policy_master(spark, policy()),
            workspace.gold_table,
            1,
        )
        assert (
            by(read_gold(spark, workspace.gold_table), "submission_id", "claim_status")[
                "5"
            ]
            == FLAGGED
        )
