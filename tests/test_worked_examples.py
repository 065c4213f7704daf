"""Boundary tests for the report and investigation jobs, with hand-computed expected results.

Unless a test overrides it, POL-1 is an active auto policy held by Mira Voss with a limit of 5,000, and claim n
is her claim for 1,200, ingested n minutes after 09:00 UTC on 2 March 2026. All people and records are synthetic.
"""

import hashlib
import json
import math
from datetime import date

import pytest

from claimledger.plans.catalog import discover_jobs
from claimledger.profiles import FLAGGED
from tests.helpers import (
    time_at,
    by,
    make_change,
    claim,
    make_decision,
    policy,
    collect_rows,
    write_tables,
)
from tests.pdfs import make_file_rows

JOBS = discover_jobs()
EXCEEDED = "REJECTED - COVERAGE EXCEEDED"
EXPIRED = "REJECTED - POLICY EXPIRED"
NOT_FOUND = "REJECTED - POLICY NOT FOUND"
FORM = "Reference No: POL-1\nClaimant Name: Mira Voss\nClaim Date: 2026-02-12\nClaim Amount: $80.00\nReason: Hail"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, **tables: list[dict]):
        return JOBS[name](
            spark,
            write_tables(tmp_path, **{"reference_policies": [policy()], **tables}),
        )

    return run_job


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    rows = [tuple(row[name] for name in columns or row) for row in collect_rows(df)]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def texts(*raw_texts: str | None) -> list[dict]:
    return [
        claim(submission_id, raw_text=text, length=1)
        for submission_id, text in enumerate(raw_texts, 1)
    ]


def build_gold_files(**records: dict | str) -> list[dict]:
    contents = {
        name: record if isinstance(record, str) else json.dumps(record)
        for name, record in records.items()
    }
    return [
        {"path": f"gold/claim_report_{name}.json", "content": text}
        for name, text in contents.items()
    ]


def test_scan_documents(run):
    contents = {
        "z.pdf": b"x",
        "_in/b.pdf": b"x",
        "a.pdf": b"x",
        "._c.pdf": b"",
        "d.PDF": b"x",
        "e.pdf": b"",
    }
    files = make_file_rows(contents)
    files[0]["modification_time"] = time_at(1)
    assert by(
        run("scan_documents", claim_files=files), "path", "skip_reason", "same_bytes_as"
    ) == {
        "_in/b.pdf": (None, None),
        "z.pdf": (None, "_in/b.pdf"),
        "a.pdf": (None, "_in/b.pdf"),
        "._c.pdf": ("HIDDEN", None),
        "d.PDF": ("OTHER_ENDING", None),
        "e.pdf": ("EMPTY", None),
    }


def test_field_completeness(run):
    rows = texts(
        FORM,
        "Name: Bo\nClaim Amount: 12.5\nClaim Date: 12/05/2026",
        "Claim Amount: 0",
        None,
    )
    result = run(
        "field_completeness",
        claim_texts=[*rows, rows[0], claim(9, raw_text="Parsing Error: x")],
    )
    assert by(
        result, "field", "documents", "strict_found", "lenient_found", "conflicts"
    ) == {
        "reference_no": (4, 1, 1, 0),
        "claimant_name": (4, 1, 2, 0),
        "claim_date": (4, 2, 2, 1),
        "claim_amount": (4, 3, 3, 1),
        "claim_reason": (4, 1, 1, 0),
    }


def test_form_label_census(run):
    extra_lines = (
        f"\n Our \t NOTE : a: b\nour note:\n{'x' * 40}:\n{'y' * 41}:\nNo 5: z\n : z"
    )
    result = by(
        run(
            "form_label_census",
            claim_texts=texts(FORM + extra_lines, "Our Note: c", None),
        ),
        "label",
    )
    assert set(result) == {
        "reference no",
        "claimant name",
        "claim date",
        "claim amount",
        "reason",
    } | {"our note", "x" * 40}
    assert list(result["our note"].values()) == ["our note", 3, 2, 1, time_at(1)]


def test_profile_comparison(run):
    short_label_form = FORM.replace("Claimant Name", "Name")
    one_decimal_form = FORM.replace("$80.00", "5000.5")
    assert collect_sorted_tuples(
        run(
            "profile_comparison",
            claim_texts=texts(FORM, short_label_form, one_decimal_form, FORM, FORM),
        )
    ) == [
        ("DUPLICATE", "DUPLICATE", 2, 4),
        ("NAME_MISMATCH", "DUPLICATE", 1, 2),
        ("OK", "OK", 1, 1),
        ("OVER_LIMIT", "OK", 1, 3),
    ]


def test_readjudicate_after_policy_changes(run):
    result = run(
        "readjudicate_after_policy_changes",
        claim_fields=[
            claim(1),
            claim(2),
            claim(3, claim_amount=1000.0),
            claim(4, reference_no="POL-2"),
        ],
        reference_policies=[policy(), policy(2, reference_no="pol-2 ")],
        policy_changes=[
            make_change(7),
            make_change(8, coverage_limit=1000.0),
            make_change(9, reference_no="POL-2"),
        ],
    )
    assert by(result, "submission_id", "old_status", "new_status", "change_seq") == {
        1: ("APPROVED", EXCEEDED, 8),
        4: (NOT_FOUND, "APPROVED", 9),
    }


def test_verdicts_as_of_arrival(run):
    times = [time_at(10, microseconds=-1), time_at(10), time_at(20)]
    result = run(
        "verdicts_as_of_arrival",
        claim_fields=[
            claim(n, ingested_time=time, claim_amount=200.0 + n)
            for n, time in enumerate(times)
        ],
        policy_changes=[
            make_change(5, changed_time=time_at(10), coverage_limit=1.0),
            make_change(6, changed_time=time_at(10), policy_status="Expired"),
            make_change(1, changed_time=time_at(15), coverage_limit=100.0),
        ],
    )
    assert by(result, "submission_id", "change_seq", "claim_status") == {
        0: (None, "APPROVED"),
        1: (6, EXPIRED),
        2: (1, EXCEEDED),
    }


def test_policy_master_audit(run):
    rows = [
        policy(1),
        policy(2, reference_no=" pol-1"),
        policy(3, reference_no="POL-1", effective_date=None),
        policy(
            4,
            reference_no="\t",
            policyholder=" ",
            policy_status="active",
            coverage_limit=0.0,
        ),
    ]
    assert by(
        run("policy_master_audit", reference_policies=rows),
        "row_no",
        "first_row_no",
        "problems",
    ) == {
        2: (1, ["UNCLEAN_KEY", "REPEATED_KEY"]),
        3: (1, ["REPEATED_KEY", "CONFLICT"]),
        4: (None, ["BLANK_KEY", "NO_HOLDER", "ODD_STATUS", "NO_LIMIT"]),
    }


def test_policy_version_history(run):
    changes = [
        make_change(1),
        make_change(2, coverage_limit=1.0),
        make_change(3, changed_time=time_at(2), coverage_limit=2.0),
        make_change(4, reference_no="pol-1"),
        make_change(5, reference_no="POL-2"),
    ]
    columns = (
        "reference_no",
        "version",
        "coverage_limit",
        "valid_from",
        "valid_to",
        "is_current",
    )
    assert collect_sorted_tuples(
        run("policy_version_history", policy_changes=changes), *columns
    ) == [
        ("POL-1", 1, 5000.0, None, time_at(2), False),
        ("POL-1", 2, 2.0, time_at(2), time_at(4), False),
        ("POL-1", 3, 5000.0, time_at(4), None, True),
        ("POL-2", 1, 5000.0, time_at(5), None, True),
    ]


def test_review_folder_reconciliation(run):
    pending = {"claim_status": FLAGGED, "original_pdf_source": "x.pdf"}
    approved = pending | {"claim_status": "APPROVED"}
    result = run(
        "review_folder_reconciliation",
        record_files=build_gold_files(
            a=pending, b=pending, c=approved, d=approved, e=json.dumps(pending)[:-1]
        ),
        review_files=make_file_rows(
            {f"review/DUPLICATE_{stamp}_x.pdf": b"" for stamp in "ace"}
        ),
    )
    findings = {
        "a": "OK",
        "b": "FILE_MISSING",
        "c": "FILE_LEFT_BEHIND",
        "e": "NO_RECORD",
    }
    assert by(result, "review_path", "finding") == {
        f"review/DUPLICATE_{s}_x.pdf": f for s, f in findings.items()
    }


def test_decision_audit(run):
    duplicate_form = FORM.replace("$80.00", "1200")
    overrides_by_id = {
        1: {"submission_id": 2},
        2: {"submission_id": 11},
        3: {"surrogate_key": "known"},
        4: {"surrogate_key": "unknown"},
        5: {"submission_id": 99},
        6: {"audited_by": " "},
        7: {"submission_id": 1, "audited_time": time_at(1)},
        8: {"submission_id": 12, "audited_time": time_at(12, microseconds=-1)},
        9: {"submission_id": 2, "audited_time": time_at(3), "new_status": "LATER"},
    }
    defaults = {"audited_time": time_at(60), "audited_by": "Ane"}
    result = run(
        "decision_audit",
        claim_fields=[claim(1), claim(2)],
        claim_texts=[
            claim(11, raw_text=duplicate_form),
            claim(12, raw_text="Parsing Error: made up"),
        ],
        record_files=build_gold_files(a={"surrogate_key": "known"}),
        audit_decisions=[
            make_decision(decision_id, **defaults | overrides)
            for decision_id, overrides in overrides_by_id.items()
        ],
    )
    assert by(result, "decision_id", "findings") == {
        4: ["UNKNOWN_KEY"],
        5: ["UNKNOWN_SUBMISSION"],
        6: ["NO_TARGET", "UNSIGNED"],
        7: ["NOT_A_DUPLICATE"],
        8: ["NOT_A_DUPLICATE", "BEFORE_ARRIVAL"],
        9: ["ODD_STATUS", "OVERTURNED"],
    }


def test_auditor_turnaround(run):
    decisions = [
        make_decision(1, submission_id=0, audited_time=time_at(hours=-5)),
        make_decision(
            2,
            submission_id=0,
            audited_time=time_at(hours=2),
            new_status="REJECTED",
            audited_by="Auditor-1",
        ),
        make_decision(
            3, submission_id=0, audited_time=time_at(hours=4), new_status="approved"
        ),
        make_decision(4, submission_id=0, audited_time=time_at(hours=14)),
        make_decision(
            5, submission_id=0, audited_time=time_at(hours=14), audited_by="Ane"
        ),
        make_decision(6, submission_id=99, audited_by="Bo"),
    ]
    assert collect_sorted_tuples(
        run(
            "auditor_turnaround",
            claim_fields=[claim(0)] * 2,
            audit_decisions=decisions * 2,
        )
    ) == [
        ("Ane", 1, 1, 0, 0, 14.0, 14.0),
        ("Auditor-1", 4, 2, 1, 4, 3.0, pytest.approx(11.0)),
    ]


def test_review_backlog_daily(run):
    result = run(
        "review_backlog_daily",
        claim_fields=[
            claim(0),
            claim(1),
            claim(2),
            claim(3, ingested_time=time_at(hours=15)),
        ],
        audit_decisions=[
            make_decision(1, submission_id=1, audited_time=time_at(days=-3)),
            make_decision(2, submission_id=2, audited_time=time_at(days=3)),
            make_decision(3, submission_id=2, audited_time=time_at(days=9)),
        ],
    )
    assert collect_sorted_tuples(result) == [
        (date(2026, 3, 2), 2, 1, 1, time_at(2)),
        (date(2026, 3, 3), 1, 0, 2, time_at(2)),
        (date(2026, 3, 4), 0, 0, 2, time_at(2)),
        (date(2026, 3, 5), 0, 1, 1, time_at(hours=15)),
    ]


def test_stored_verdict_drift(run):
    base_record = {
        "reference_no": "pol-1",
        "claimant_name": "Mira Voss",
        "claim_status": "APPROVED",
    }
    base_record |= {
        "policyholder_db": "Mira Voss",
        "policy_status_db": "Active",
        "coverage_limit_db": 9000,
    }
    records = build_gold_files(
        at_limit=base_record | {"claim_amount": 5000},
        over=base_record | {"claim_amount": 5000.01},
        overridden=base_record | {"claim_amount": 6000, "is_override": True},
        renewed=base_record
        | {"claim_status": "REJECTED", "policy_status_db": "Expired"},
    )
    assert by(
        run("stored_verdict_drift", record_files=records),
        "path",
        "reason_code",
        "policy_differences",
    ) == {
        "gold/claim_report_over.json": ("OVER_LIMIT", ["LIMIT"]),
        "gold/claim_report_renewed.json": ("OK", ["STATUS", "LIMIT"]),
    }


def test_audit_report(run):
    tied_claims = [
        claim(n, ingested_time=time_at(5), path=path, claim_amount=float(n))
        for n, path in enumerate("baa", 1)
    ]
    result = run(
        "audit_report", claim_fields=[*tied_claims, claim(4), claim(9), claim(9)]
    )
    assert collect_sorted_tuples(
        result, "position", "claim_amount", "is_duplicate"
    ) == [
        (1, 1200.0, True),
        (2, 1.0, False),
        (3, 3.0, False),
        (4, 2.0, False),
        (5, 1200.0, False),
    ]


def test_verdict_rollup(run):
    april_start = time_at(days=29, hours=15)
    rows = [
        claim(1),
        claim(2, claim_amount=None),
        claim(3, reference_no="", ingested_time=april_start, claim_amount=6.0),
    ]
    metrics_by_group = {
        row[:4]: row[4:]
        for row in collect_sorted_tuples(run("verdict_rollup", claim_fields=rows))
    }
    assert len(metrics_by_group) == 15
    assert metrics_by_group[7, "ALL", "ALL", "ALL"] == (3, 1, 1206.0, 603.0)
    assert metrics_by_group[0, "Auto Insurance", "2026-03", "APPROVED"] == (
        2,
        1,
        1200.0,
        1200.0,
    )
    assert (
        metrics_by_group[1, "Unknown", "2026-04", "ALL"]
        == metrics_by_group[6, "ALL", "ALL", NOT_FOUND]
        == (1, 0, 6.0, 6.0)
    )


def test_daily_verdict_trend(run):
    rows = [
        claim(1),
        claim(2),
        claim(3, ingested_time=time_at(days=8), claim_amount=5000.01),
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(run("daily_verdict_trend", claim_fields=rows))
    ] == [
        (2, 1, 0, 1, 0.5, 2),
        *[(0, 0, 0, 0, 0.5, 2)] * 6,
        (0, 0, 0, 0, None, 2),
        (1, 0, 1, 0, 0.0, 3),
    ]


def test_policy_exposure(run):
    result = run(
        "policy_exposure",
        claim_fields=[
            claim(1),
            claim(2),
            claim(3),
            claim(4, claim_amount=None),
            claim(5, reference_no="POL-9"),
        ],
        reference_policies=[policy(), policy(2, coverage_limit=0.0, policyholder="")],
        audit_decisions=[make_decision(1, submission_id=2)],
    )
    assert collect_sorted_tuples(result) == [
        ("POL-1", "Mira Voss", 5000.0, 4, 3, 2400.0, 1200.0, 0.48, time_at(4)),
        ("POL-2", None, 0.0, 0, 0, 0.0, 0.0, None, None),
    ]


def test_top_overruns(run):
    tied_claims = [
        claim(n, claim_amount=6000.0, claim_date=f"day {n}") for n in range(1, 12)
    ]
    rows = [
        *tied_claims,
        claim(20, claim_amount=7000.0),
        claim(21, claim_amount=7000.0),
        claim(0, claim_amount=5000.0),
    ]
    assert by(
        run("top_overruns", claim_fields=rows),
        "place",
        "submission_id",
        "amount_difference",
    ) == {1: (20, 2000.0), **{n + 1: (n, 1000.0) for n in range(1, 10)}}


def test_questionable_approvals(run):
    dates = [
        "2026-03-02",
        "03/03/2026",
        "2025-01-01",
        " 2024-12-31",
        "2026-02-30",
        "2026-2-3",
    ]
    rows = [
        claim(submission_id, claim_date=text)
        for submission_id, text in enumerate(dates)
    ]
    result = run(
        "questionable_approvals",
        claim_fields=[*rows, claim(9, reference_no="POL-2", claim_amount=0.0)],
        reference_policies=[
            policy(),
            policy(2, coverage_limit=None, policy_status=None),
        ],
    )
    assert by(result, "submission_id", "warnings") == {
        1: ["FUTURE_DATE"],
        3: ["BEFORE_COVER"],
        4: ["NO_DATE"],
        5: ["NO_DATE"],
        9: ["NO_AMOUNT", "NO_LIMIT", "NO_STATUS"],
    }


def test_audit_sample(run):
    def sample_by_hash(submission_ids: range, sample_size: int) -> list[int]:
        return sorted(
            submission_ids,
            key=lambda submission_id: hashlib.sha256(
                b"audit:%d" % submission_id
            ).digest(),
        )[:sample_size]

    rows = [claim(n, claim_amount=float(n)) for n in range(50)] + [
        claim(n, claim_amount=1.0) for n in range(50, 101)
    ]
    assert by(
        run("audit_sample", claim_fields=rows),
        "submission_id",
        "claim_status",
        "weight",
    ) == {
        **dict.fromkeys(sample_by_hash(range(50), 1), ("APPROVED", 50.0)),
        **dict.fromkeys(sample_by_hash(range(50, 101), 2), (FLAGGED, 25.5)),
    }


AMENDED_CLAIMS = [
    claim(1),
    claim(2, claimant_name="mira voss\t"),
    claim(3, claim_amount=1500.0),
    claim(4, claim_amount=1500.0, claim_date="2026-02-13"),
    claim(5, claim_date="2026-02-13"),
    claim(6, claim_amount=None),
    claim(7, reference_no="POL-2"),
    claim(8, claim_amount=1.0, claimant_name="Bo"),
]


def test_amended_resubmissions(run):
    assert collect_sorted_tuples(
        run("amended_resubmissions", claim_fields=AMENDED_CLAIMS)
    ) == [
        (3, 1, 1, "claim_amount", 300.0),
        (4, 3, 1, "claim_date", 0.0),
        (5, 1, 2, "claim_date", 0.0),
    ]


def test_resubmission_families(run):
    assert collect_sorted_tuples(
        run("resubmission_families", claim_fields=AMENDED_CLAIMS * 2)
    ) == [*[(n, 1, 5, 5) for n in range(1, 6)], *[(n, n, n, 1) for n in (6, 7, 8)]]


def test_split_claims(run):
    def make_claim_pair(
        policy_no: int, second_amount: float, **time_offset: float
    ) -> list[dict]:
        shared_fields = {"reference_no": f"POL-{policy_no}"}
        return [
            claim(
                10 * policy_no,
                ingested_time=time_at(),
                claim_amount=3000.0,
                **shared_fields,
            ),
            claim(
                10 * policy_no + 1,
                ingested_time=time_at(**time_offset),
                claim_amount=second_amount,
                **shared_fields,
            ),
        ]

    rows = make_claim_pair(1, 2000.01, hours=168) + make_claim_pair(
        2, 2000.01, hours=168, microseconds=1
    )
    rows += (
        make_claim_pair(3, 2000.004, hours=1)
        + make_claim_pair(4, 2500.0)
        + make_claim_pair(5, 2500.0)
    )
    policies = [*map(policy, range(1, 5)), policy(5, coverage_limit=1e40)]
    result = run("split_claims", claim_fields=rows, reference_policies=policies)
    assert by(result, "submission_id", "window_claims", "window_amount") == {
        11: (2, 5000.01),
        40: (2, 5500.0),
        41: (2, 5500.0),
    }


def test_amount_outliers(run):
    # The log amounts have a median of 5.5 and a median absolute deviation (MAD) of 1.5.
    log_amounts = [-3, 4, 5, 5, 6, 7, 13, 14]
    rows = [
        claim(submission_id, claim_amount=math.exp(x), claim_date=f"{submission_id}")
        for submission_id, x in enumerate(log_amounts)
    ]
    result = run(
        "amount_outliers",
        claim_fields=[
            *rows,
            rows[-1] | {"submission_id": 9},
            claim(10, claim_amount=0.0),
        ],
    )
    assert by(result, "submission_id", "score") == pytest.approx(
        {0: -0.6745 * 8.5 / 1.5, 7: 0.6745 * 8.5 / 1.5}
    )
    assert result.first().typical_amount == pytest.approx(math.exp(5.5))


def test_name_mismatch_triage(run):
    names = [
        None,
        "Mira  Voss",
        "Voss Mira",
        "Mría Voss",
        "Henrik Voss",
        "Mira Vossabc",
    ]
    rows = [
        claim(submission_id, claimant_name=name)
        for submission_id, name in enumerate(names)
    ]
    assert collect_sorted_tuples(
        run("name_mismatch_triage", claim_fields=rows),
        "submission_id",
        "kind",
        "distance",
    ) == [
        (0, "MISSING", 9),
        (1, "SPACING", 0),
        (2, "REORDERED", 8),
        (3, "TYPO", 2),
        (4, "SAME_SURNAME", 5),
        (5, "OTHER", 3),
    ]


def test_unknown_reference_suggestions(run):
    references = ["pol-12 ", "POL-1", "POL-21", "POL-122", ""]
    rows = [
        claim(submission_id, reference_no=reference)
        for submission_id, reference in enumerate(references)
    ]
    result = run(
        "unknown_reference_suggestions",
        claim_fields=[*rows, claim(9, reference_no="POL-14", claimant_name=None)],
        reference_policies=[policy(12, policyholder="Bo"), policy(13)],
    )
    assert by(
        result, "submission_id", "candidates", "suggestion", "holder_matches"
    ) == {
        1: (2, "POL-13", True),
        2: (0, None, False),
        3: (1, "POL-12", False),
        9: (2, "POL-12", False),
    }


def build_claims(*policy_claimant_pairs: tuple[int, str]) -> list[dict]:
    return [
        claim(n, reference_no=f"POL-{policy_no}", claimant_name=name)
        for n, (policy_no, name) in enumerate(policy_claimant_pairs)
    ]


def test_claim_rings(run):
    rows = build_claims(
        (1, "Ane"),
        (2, " ANE"),
        (2, "Bo"),
        (3, "Bo"),
        (3, "Bo"),
        (4, "Cy"),
        (9, "Cy"),
        (4, ""),
        (1, ""),
    )
    result = run(
        "claim_rings",
        claim_fields=rows * 2,
        reference_policies=[*map(policy, range(1, 5))],
    )
    assert collect_sorted_tuples(result) == [
        (f"POL-{policy_no}", "POL-1", 3, 2, 5) for policy_no in (1, 2, 3)
    ]


def test_duplicate_risk_spread(run):
    result = run(
        "duplicate_risk_spread",
        claim_fields=build_claims((1, "Ane"), (2, "Ane"), (3, "Bo")),
        reference_policies=[*map(policy, range(1, 4))],
        audit_decisions=[
            make_decision(1, submission_id=0, new_status="REJECTED"),
            make_decision(2, submission_id=2),
        ],
    )
    # Every two iterations, Ane's score v becomes 0.15 + 0.85 * 0.85 * v; her two policies split the remainder.
    fixed_point = 0.15 / (1 - 0.85**2)
    ane_score = fixed_point + (1 - fixed_point) * 0.85**10
    expected = {
        "ANE": ane_score,
        "POL-1": (1 - ane_score) / 2,
        "POL-2": (1 - ane_score) / 2,
        "BO": 0,
        "POL-3": 0,
    }
    assert by(result, "node", "score") == pytest.approx(expected)
