"""Helpers for building small test inputs and comparing results. All people and policies are fictional."""

import math
from datetime import UTC, date, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from claimledger.operators.fields import with_content_key
from claimledger.schemas import INPUT_TABLES

START_TIME = datetime(2026, 3, 2, 9, tzinfo=UTC)

# Disable broadcast joins and lower the AQE thresholds so that small inputs are planned like large ones.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "60",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
# Disable partition coalescing so that groups span multiple partitions even with small inputs.
NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def time_at(minutes: float = 0, **kwargs: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes, **kwargs)


def claim(submission_id: int, **changes) -> dict:
    """Build a claim that is approved under `policy()` and arrives `submission_id` minutes after `START_TIME`."""
    return {
        "submission_id": submission_id,
        "path": f"raw/portal/claim_{submission_id}.pdf",
        "ingested_time": time_at(submission_id),
        "reference_no": "POL-1",
        "claimant_name": "Mira Voss",
        "claim_date": "2026-02-12",
        "claim_amount": 1200.0,
        "claim_reason": "Hail dented the bonnet",
        **changes,
    }


def policy(row_no: int = 1, **changes) -> dict:
    return {
        "row_no": row_no,
        "reference_no": f"POL-{row_no}",
        "policyholder": "Mira Voss",
        "policy_type": "Auto Insurance",
        "policy_status": "Active",
        "coverage_limit": 5000.0,
        "effective_date": date(2025, 1, 1),
        **changes,
    }


def make_change(change_seq: int, **changes) -> dict:
    return {
        **policy(),
        "change_seq": change_seq,
        "changed_time": time_at(change_seq),
        **changes,
    }


def make_decision(decision_id: int, **changes) -> dict:
    return {"decision_id": decision_id, "audited_time": time_at(decision_id), **changes}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in INPUT_TABLES[table_name].items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(spark, table_name: str, rows: list[dict]):
    """Build a DataFrame from `rows` with the schema of input table `table_name`. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_keyed_claims(spark, *claims: dict):
    """Build a DataFrame of `claims` with content keys from the strict profile."""
    return with_content_key(make_df(spark, "claim_fields", list(claims)))


def make_policy_master(spark, *policies: dict):
    return make_df(spark, "reference_policies", list(policies))


def write_tables(folder, **tables: list[dict]) -> str:
    """Write every input table to `folder` as Parquet. Tables that are not provided are written empty."""
    for table_name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def by(df, key: str, *columns: str) -> dict:
    """Collect `df` into a dict mapping its unique `key` to one column's value, a tuple of several, or the row."""
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows), f"{key} is not unique"
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {
        row[key]: tuple(row[column] for column in columns) if columns else row
        for row in rows
    }


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(statement)).to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, with identical column order and a floating-point tolerance."""

    def sort_key(row: dict) -> str:
        exact_values = [
            v.timestamp() if isinstance(v, datetime) else v
            for v in row.values()
            if type(v) is not float
        ]
        return repr((exact_values, [v for v in row.values() if type(v) is float]))

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right and type(left) is type(right)

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
