"""Check that each job with a reference SQL query returns the same rows as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimledger.plans.catalog import discover_jobs, has_sql, load_sql
from claimledger.session import overriding
from tests.helpers import (
    NO_COALESCE_CONFIG,
    assert_same_rows,
    collect_rows,
    run_sql,
    write_tables,
)
from tests.odd_tables import write_edge_case_tables

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "sample": data_dir,
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Yield a future per selected (job, dataset) pair. These small jobs mostly wait, so run them concurrently."""

    def run_job(name: str, tables: str) -> list[dict]:
        session = spark.newSession()
        with overriding(session, NO_COALESCE_CONFIG if tables == "awkward" else {}):
            return collect_rows(JOBS[name](session, folders[tables]))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = dict.fromkeys((case["name"], case["tables"]) for case in selected_params)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(runs, name, tables):
    return runs[name, tables].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(rows, folders, name, tables):
    expected = run_sql(folders[tables], load_sql(name))
    assert expected or tables == "empty"
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_job_without_sql_returns_rows_unless_input_is_empty(rows, name, tables):
    assert bool(rows) == (tables != "empty")


@pytest.mark.parametrize("name", ["stream_gold_reconcile"])
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_gold_stream_matches_sql_ignoring_processed_time(rows, folders, name, tables):
    gold_rows = [dict(row) for row in rows]
    assert all(row.pop("processed_time") for row in gold_rows)
    assert_same_rows(
        gold_rows, run_sql(folders[tables], load_sql("gold_without_clock"))
    )
