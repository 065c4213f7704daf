"""Generate a small edge-case dataset from low-cardinality values, so ties and key collisions are common.

All data is synthetic, including the deliberately corrupt files.
"""

import json
import random
from datetime import date

from claimledger.profiles import FLAGGED
from claimledger.schemas import POLICY_SCHEMA
from tests.helpers import time_at, write_tables
from tests.pdfs import form, pdf

REFERENCES = [
    *["POL-1"] * 6,
    "POL-2",
    "POL-3",
    "POL-12",
    " pol-2 ",
    "POL-3\t",
    "POL-9",
    "PO-1",
    "POL-",
    "",
    None,
]
NAMES = [
    *["Mira Voss"] * 6,
    " MIRA VOSS ",
    "Mira  Voss",
    "Voss Mira",
    "Mïra Voss",
    "d'or-vey",
    "Mira Voss\t",
    "",
    None,
]
DATES = [
    "2026-02-12",
    "2026-02-13",
    "12/02/2026",
    " 2026-02-12",
    "2026-02-30",
    "2031-01-01",
    "",
    None,
]
AMOUNTS = [0.0, 12.5, 1200.0, 2499.995, 2500.0, 5000.0, 5000.01, 1.25e7, None]
REASONS = ["Hail dented the bonnet", "Burst pipe, see photos ", "\t", "", None]
TYPES = [
    "Auto Insurance",
    "Auto Insurance",
    "Home Insurance",
    " Home Insurance",
    "",
    None,
]
STATUSES = [*["Active"] * 5, "active", "Active ", "Expired", "", None]
LIMITS = [*[5000.0] * 4, 0.0, -1.0, 2e7, None]
MINUTES = [
    0,
    0,
    30,
    60,
    90.5,
    72 * 60,
    72 * 60 + 30,
    168 * 60,
    168 * 60 + 30,
    60 * 24 * 40,
    60 * 24 * 320,
]
CSV_LINES = [
    'POL-7,"Voss, ""Mira""",Auto Insurance,Active,5000,2025-01-01',
    '"POL-8", Ane Ulm ,,"",-0.5,""',
    'POL-9,Ane "Jo" Ulm,Home Insurance,Active,,2024-02-29',
    ",,,,,",
    "",
]
BAD_CSV_LINES = [
    'POL-7,"open,a,b,1,',
    "a,b,c,d,1e3,",
    "a,b,c,d,1,2025-02-30",
    "a,b,c,d,1",
    "a,b,c,d,1,,",
    " ",
]


def write_edge_case_tables(folder, seed: int) -> str:
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp():
        return time_at(pick(MINUTES), microseconds=pick([0, 0, 0, 1]))

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_claim_fields() -> dict:
        values = [
            pick(choices) for choices in (REFERENCES, NAMES, DATES, AMOUNTS, REASONS)
        ]
        names = (
            "reference_no",
            "claimant_name",
            "claim_date",
            "claim_amount",
            "claim_reason",
        )
        return dict.fromkeys(names) if rng.random() < 0.05 else dict(zip(names, values))

    def make_submission(submission_id: int) -> dict:
        path = pick(
            [f"raw/portal/{submission_id}.pdf", "raw/mail/same name.pdf", "loose.pdf"]
        )
        return {
            "submission_id": submission_id,
            "path": path,
            "ingested_time": random_timestamp(),
        }

    def make_policy() -> dict:
        values = [
            pick(choices) for choices in (REFERENCES, NAMES, TYPES, STATUSES, LIMITS)
        ]
        return dict(
            zip(
                POLICY_SCHEMA,
                [*values, pick([date(2025, 1, 1), date(2026, 2, 13), None])],
            )
        )

    def make_raw_text() -> str | None:
        labels = pick(
            [
                (
                    "Reference Number",
                    "Claimant Name",
                    "Claim Date",
                    "Claim Amount",
                    "Reason for Claim",
                ),
                ("REFERENCE  NO ", "Claimant", "ClaimDate", "Claim\tAmount", "Reason"),
                ("Reference", "Name", "Date", "Amount", "Cause"),
            ]
        )
        pairs = [
            f"{label}:{pick(' \n')}{value}"
            for label, value in zip(labels, make_claim_fields().values())
            if value is not None
        ]
        return pick(
            [
                *[pick(["\n", "\r\n"]).join(pairs)] * 12,
                "Parsing Error: made up",
                " \n",
                "",
                None,
            ]
        )

    def make_record_files(index: int) -> dict[str, str]:
        stamp = f"20260302_0900{index:02}_000000"
        timestamp = random_timestamp().replace(tzinfo=None).isoformat()
        silver = {
            "surrogate_key": pick(["a" * 64, "b" * 64, None]),
            **make_claim_fields(),
            "ingested_time": timestamp,
        }
        gold = {
            **silver,
            "claim_amount": pick([1234.5, 7, "", None]),
            "policyholder_db": pick(NAMES),
            "policy_type_db": pick(TYPES),
            "policy_status_db": pick(STATUSES),
            "coverage_limit_db": pick([5000.0, 0.0, None]),
            **{
                f"is_{name}": pick([True, False, None])
                for name in ("policy_found", "policy_active")
            },
            **{
                f"is_{name}": pick([True, False, None])
                for name in ("name_matched", "limit_exceeded")
            },
            **{
                f"is_{name}": pick([True, False, None])
                for name in ("quarantined", "override")
            },
            "claim_status": pick(
                [FLAGGED, FLAGGED, "APPROVED", "REJECTED", "duplicate", None]
            ),
            "processed_time": pick([timestamp, timestamp, "yesterday", None]),
            "silver_source_file": pick([f"claim_clean_{stamp}.json"] * 5 + [None]),
            "original_pdf_source": pick(["DUPLICATE_my claim.pdf"] * 5 + [None]),
        }
        layers = {
            "bronze/claim_raw": {"raw_text": make_raw_text()},
            "silver/claim_clean": silver,
            "gold/claim_report": gold,
        }
        files = {}
        for prefix, record in layers.items():
            valid_json = json.dumps(record, indent=4)
            suffix = pick([".json"] * 12 + [".json.bak"])
            files[f"{prefix}_{stamp}{suffix}"] = pick(
                [valid_json] * 25
                + [valid_json[:-1], valid_json + "}", f"[{valid_json}]", "", "null"]
            )
        return files

    def make_policy_csv() -> str:
        header = pick(
            [",".join(POLICY_SCHEMA)] * 6
            + [",".join(f'"{name}"' for name in POLICY_SCHEMA), "reference_no"]
        )
        records = rng.choices(CSV_LINES * 8 + BAD_CSV_LINES, k=pick([0, 3, 5]))
        return pick(["\n", "\r\n"]).join([*[""] * pick([0, 0, 2]), header, *records])

    def make_claim_file() -> bytes:
        valid_pdf = form(
            pick(["POL-1", "pol-1", "POL-2"]),
            amount=pick(["$1,200.00", "9000", "12.5"]),
        )
        return pick([valid_pdf] * 8 + [valid_pdf[:200], b"not a PDF", b"", pdf(b"")])

    def to_file_rows(files: dict) -> list[dict]:
        return [
            {
                "path": path,
                "modification_time": random_timestamp(),
                "length": len(content),
                "content": content,
            }
            for path, content in files.items()
        ]

    def make_decision(decision_id: int) -> dict:
        return {
            "decision_id": decision_id,
            "submission_id": pick([rng.randrange(-20, 90)] * 4 + [None]),
            "surrogate_key": pick([None] * 12 + ["a" * 64, "c" * 64]),
            "new_status": pick(["APPROVED", "REJECTED", "REJECTED", "rejected", None]),
            "auditor_comment": pick(["Phoned the holder", "  ", None]),
            "audited_by": pick(["auditor-2", "auditor-2", "Auditor-1", "", None]),
            "audited_time": random_timestamp(),
        }

    group_policy = {
        **make_policy(),
        "row_no": 0,
        "reference_no": "POL-1",
        "policyholder": "Mira Voss",
    }
    group_policy.update(
        policy_status="Active", policy_type="Auto Insurance", coverage_limit=5000.0
    )
    file_names = [
        "claim.pdf",
        "my claim (1).pdf",
        "fôrm 100%.pdf",
        "claim.PDF",
        "_claim.pdf",
        "claim.pdf.tmp",
    ]
    return write_tables(
        folder,
        claim_fields=shuffle_with_duplicates(
            [{**make_submission(n), **make_claim_fields()} for n in range(-10, 400)]
        ),
        claim_texts=shuffle_with_duplicates(
            [
                {**make_submission(n), "length": n, "raw_text": make_raw_text()}
                for n in range(1000, 1150)
            ]
        ),
        reference_policies=[group_policy]
        + [{"row_no": 3 * n, **make_policy()} for n in range(1, 30)],
        default_policies=[group_policy],
        policy_changes=shuffle_with_duplicates(
            [
                {"change_seq": n, "changed_time": random_timestamp(), **make_policy()}
                for n in range(60)
            ]
        ),
        audit_decisions=shuffle_with_duplicates([make_decision(n) for n in range(150)]),
        policy_files=to_file_rows(
            {
                "empty.csv": "",
                **{f"branch_{n}.csv": make_policy_csv() for n in range(40)},
            }
        ),
        record_files=to_file_rows(
            {
                path: text
                for n in range(60)
                for path, text in make_record_files(n).items()
            }
        ),
        review_files=to_file_rows(
            {
                f"review/DUPLICATE_20260302_0900{n:02}_000000_DUPLICATE_my claim.pdf": make_claim_file()
                for n in range(15, 70)
            }
        ),
        claim_files=to_file_rows(
            {
                f"raw/{n}/{pick(file_names + file_names[:3] * 2)}": make_claim_file()
                for n in range(50)
            }
        ),
        branch_files=to_file_rows(
            {f"branches/list_{n}.csv": make_policy_csv() for n in range(20)}
        ),
    )
