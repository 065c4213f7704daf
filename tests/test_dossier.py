"""Tests for fetching a claim's full record from each layer. The corrupt files are synthetic."""

import json

from claimledger.operators.record_store import dossier
from tests.helpers import by, make_df


def gold(stamp: int, **overrides) -> str:
    record = {
        "surrogate_key": "k",
        "silver_source_file": f"claim_clean_{stamp}.json",
        "original_pdf_source": "a.pdf",
    }
    return json.dumps(
        record | {"processed_time": f"2026-01-0{stamp}T09:00:00"} | overrides, indent=2
    )


def test_reports_each_layer_as_ok_corrupt_or_missing(spark):
    contents = {
        "gold/claim_report_1.json": gold(1, silver_source_file=None),
        "gold/claim_report_2.json": gold(2),
        "silver/claim_clean_2.json": "",
        "bronze/claim_raw_2.json": '{"raw_text": "cut o',
        "gold/claim_report_3.json": gold(3),
        "silver/claim_clean_3.json.bak": '{"surrogate_key": "k"}',
        "bronze/claim_raw_3.json": ' {"unknown": [1, 2]}\n',
        "gold/claim_report_4.json": gold(4)[:-1],
    }
    files_df = make_df(
        spark,
        "record_files",
        [{"path": path, "content": text} for path, text in contents.items()],
    )

    assert by(dossier(files_df), "layer", "state", "record", "source_path") == {
        "bronze": ("ok", contents["bronze/claim_raw_3.json"], "raw/a.pdf"),
        "silver": ("missing", None, "raw/a.pdf"),
        "gold": ("ok", gold(3), "raw/a.pdf"),
    }
    assert by(
        dossier(files_df, "gold/claim_report_2.json"), "layer", "state", "record"
    ) == {
        "bronze": ("corrupt", None),
        "silver": ("corrupt", None),
        "gold": ("ok", gold(2)),
    }
    assert by(dossier(files_df, "gold/claim_report_1.json"), "layer", "state", "path")[
        "bronze"
    ] == ("missing", None)
    assert dossier(files_df, "gold/claim_report_4.json").isEmpty()
