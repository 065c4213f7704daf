"""Tests that file transfers are idempotent and never lose or overwrite a file."""

import os

import pytest
from pyspark import TaskContext

from claimledger.operators.routing import transfer_files
from claimledger.sources import files, listing
from claimledger.sources.documents import read_folder, read_text_folder, unpack_files
from tests.helpers import by, make_df
from tests.pdfs import make_file_rows, files_in, write_landing_file


@pytest.fixture
def transfer(spark, tmp_path):
    def run_transfer(path_pairs, **options):
        manifest_df = spark.createDataFrame(
            [(*pair, n) for n, pair in enumerate(path_pairs)],
            "src string, dst string, n int",
        )
        folders = [str(tmp_path / name) for name in ("raw", "review", "journal")]
        return by(
            transfer_files(manifest_df, *folders, order=["n"], **options),
            "src",
            "outcome",
        )

    return run_transfer


def test_transfer_reports_each_outcome_and_is_idempotent(tmp_path, transfer):
    for path in (
        "z/a b.pdf",
        "y/a b.pdf",
        "blocked.pdf",
        "bystander.pdf",
        "../secret.pdf",
    ):
        write_landing_file(tmp_path / "raw", path, path.encode(), 0)
    write_landing_file(tmp_path / "review", "foreign.pdf", b"someone else's", 0)
    path_pairs = [
        ("z/a b.pdf", "a b.pdf"),
        ("z/a b.pdf", "a b.pdf"),
        ("y/a b.pdf", "a b.pdf"),
        ("blocked.pdf", "foreign.pdf"),
        ("gone.pdf", "gone.pdf"),
        ("../secret.pdf", "secret.pdf"),
    ]
    expected_failures = {
        "y/a b.pdf": "name_taken",
        "blocked.pdf": "name_taken",
        "gone.pdf": "missing",
        "../secret.pdf": "failed",
    }

    assert transfer(path_pairs) == {"z/a b.pdf": "moved", **expected_failures}
    assert transfer(path_pairs[::-1]) == {
        "z/a b.pdf": "already_moved",
        **expected_failures,
    }
    assert files_in(tmp_path / "review") == {
        "a b.pdf": b"z/a b.pdf",
        "foreign.pdf": b"someone else's",
    }
    assert set(files_in(tmp_path / "raw")) == {
        "y/a b.pdf",
        "blocked.pdf",
        "bystander.pdf",
    }
    assert (tmp_path / "secret.pdf").exists()


def test_move_completed_before_task_failure_is_recorded(tmp_path, transfer):
    write_landing_file(
        tmp_path / "review", "done.pdf", b"moved just before the crash", 0
    )
    assert transfer([("claim.pdf", "done.pdf")]) == {"claim.pdf": "moved"}


def test_worker_crash_during_transfer_loses_no_files(tmp_path, transfer, monkeypatch):
    original_move = files.move
    crash_marker = tmp_path / "deaths"

    def move_then_crash(*args):
        outcome = original_move(*args)
        if TaskContext.get().attemptNumber() == 0:
            crash_marker.touch()
            os._exit(1)
        return outcome

    contents = {f"{i}.pdf": b"claim %d" % i for i in range(30)}
    for name, content in contents.items():
        write_landing_file(tmp_path / "raw", name, content, 0)
    monkeypatch.setattr(files, "move", move_then_crash)
    assert transfer([(name, name) for name in contents]) == dict.fromkeys(
        contents, "moved"
    )
    assert crash_marker.exists() and files_in(tmp_path / "review") == contents


def test_copy_keeps_source_and_is_idempotent(tmp_path, transfer):
    write_landing_file(tmp_path / "raw", "claim.pdf", b"bytes", 0)
    assert transfer([("claim.pdf", "copy.pdf.gz")], keep_source=True) == {
        "claim.pdf": "copied"
    }
    assert transfer([("claim.pdf", "copy.pdf.gz")], keep_source=True) == {
        "claim.pdf": "already_copied"
    }
    assert files_in(tmp_path / "raw") == {"claim.pdf": b"bytes"}
    assert files_in(tmp_path / "review") == {"copy.pdf.gz": b"bytes"}


def test_packed_table_round_trips_through_folder(spark, tmp_path):
    contents = {"a/b=1/c d.pdf": b"\x00\xff", "é [1] 50%.json": "é".encode()}
    packed_df = make_df(spark, "claim_files", make_file_rows(contents))
    folder = str(tmp_path / "my files")
    unpack_files(packed_df, folder)
    assert by(read_folder(spark, folder), "path") == by(packed_df, "path")
    assert by(read_text_folder(spark, folder), "path", "content") == dict(
        zip(contents, ["\x00�", "é"])
    )


def test_lists_large_directory_tree_in_multiple_passes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "ENTRIES_PER_TASK", 4)
    sizes = {f"_{n % 3}/.{n % 5}/a:{n % 2}/{n}": n for n in range(60)}
    for path, size in sizes.items():
        write_landing_file(tmp_path, path, b"x" * size, 0)
    write_landing_file(tmp_path, os.fsdecode("é".encode("latin-1")), b"x", 0)
    assert by(listing.list_folder(spark, str(tmp_path)), "path", "length") == sizes | {
        "�": 1
    }
    with pytest.raises(FileNotFoundError):
        listing.list_folder(spark, f"{tmp_path}/mistyped")
