"""Shuffle and storage volume tests for the verdict jobs. All claims and keys are synthetic."""

import gzip
import json

import pytest
from pyspark.sql.functions import col, expr

from claimledger.operators.duplicates import flag_duplicates, flag_known
from claimledger.operators.fields import with_content_key
from claimledger.operators.gold import append_claims, read_gold
from claimledger.operators.reconcile import adjudicate_claims
from claimledger.plans.inputs import scratch_workspace
from claimledger.plans.verdicts import jobs
from claimledger.profiles import LENIENT, STRICT
from claimledger.schemas import GOLD_RECORD_SCHEMA
from claimledger.session import overriding, pin_as_table
from claimledger.sources import json_records, storage
from tests.helpers import (
    CLUSTER_LIKE_CONFIG,
    by,
    claim,
    make_df,
    make_keyed_claims,
    make_policy_master,
    policy,
    write_tables,
)

NUM_CLAIMS = 10_000


def build_distinct_claims(start: int = 0) -> list[dict]:
    return [claim(n, claim_amount=float(n)) for n in range(start, start + NUM_CLAIMS)]


def measure_shuffle_bytes(spark, action, conf=CLUSTER_LIKE_CONFIG) -> int:
    """Return the shuffle bytes written by running `action` with the Spark settings in `conf`."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    with overriding(spark, {**conf, "spark.sql.shuffle.partitions": "2"}):
        action()
    return get_total_shuffle_bytes() - bytes_before


def test_lenient_gold_records_are_complete_and_compressed(spark, tmp_path, monkeypatch):
    input_dir = write_tables(
        tmp_path, claim_fields=build_distinct_claims(), reference_policies=[policy()]
    )
    monkeypatch.setattr(
        jobs, "scratch_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    assert jobs.gold_reconcile_lenient(spark, input_dir).count() == NUM_CLAIMS

    compressed_parts = [
        file.read_bytes()
        for file in (tmp_path / "gold").glob(json_records.PART_FILE_GLOB)
    ]
    assert sum(map(len, compressed_parts)) < 150 * NUM_CLAIMS
    records = [
        json.loads(line)
        for part in compressed_parts
        for line in gzip.decompress(part).splitlines()
    ]
    assert sorted(record["submission_id"] for record in records) == list(
        range(NUM_CLAIMS)
    )
    assert all(record.keys() >= GOLD_RECORD_SCHEMA.keys() for record in records)


def test_compressed_files_respect_record_limit_and_are_read_with_uncompressed_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_records, "RECORDS_PER_COMPRESSED_FILE", 4)
    json_records.append_json(
        spark.range(10, numPartitions=1), str(tmp_path), compressed=True
    )
    json_records.append_json(spark.range(10, 12), str(tmp_path))
    assert len(list(tmp_path.glob("part-*.gz"))) == 3
    assert set(
        by(json_records.read_json(spark, str(tmp_path), {"id": "bigint"}), "id")
    ) == set(range(12))


def test_selecting_surrogate_key_adds_negligible_shuffle(spark):
    verdicts = adjudicate_claims(
        pin_as_table(make_keyed_claims(spark, *build_distinct_claims())),
        make_policy_master(spark, policy()),
    )
    bytes_with_key, bytes_without_key = (
        measure_shuffle_bytes(spark, df.toArrow)
        for df in (verdicts, verdicts.drop("surrogate_key"))
    )
    assert bytes_without_key > 0
    assert bytes_with_key - bytes_without_key < 8 * NUM_CLAIMS


@pytest.mark.parametrize("profile", [STRICT, LENIENT])
def test_adjudication_preserves_input_surrogate_key(spark, profile):
    amounts = [1.0, 2.0, -0.0, 1.25e7, float("nan"), None]
    claim_fields = make_df(
        spark,
        "claim_fields",
        [claim(n, claim_amount=amount) for n, amount in enumerate(amounts)],
    )
    key_expr = expr(
        "CASE submission_id WHEN 0 THEN 'Old key' WHEN 1 THEN NULL ELSE surrogate_key END"
    )
    claims = with_content_key(claim_fields, profile).withColumn(
        "surrogate_key", key_expr
    )
    verdicts = adjudicate_claims(claims, make_policy_master(spark, policy()), profile)
    assert by(verdicts, "submission_id", "surrogate_key") == by(
        claims, "submission_id", "surrogate_key"
    )


def test_gold_loads_stay_within_shuffle_and_storage_limits(spark):
    first_batch, second_batch = (
        pin_as_table(make_keyed_claims(spark, *build_distinct_claims(start)))
        for start in (0, NUM_CLAIMS)
    )
    policies = make_policy_master(spark, policy())
    with scratch_workspace(spark, id_type="bigint") as workspace:
        table = workspace.set_up(spark).gold_table
        append_claims(first_batch, policies, table, 1)
        new_load_bytes = measure_shuffle_bytes(
            spark, lambda: append_claims(second_batch, policies, table, 2)
        )
        replay_bytes = measure_shuffle_bytes(
            spark, lambda: append_claims(second_batch, policies, table, 3)
        )
        run_by_submission = by(read_gold(spark, table), "submission_id", "run_no")
        assert run_by_submission == {
            n: n // NUM_CLAIMS + 1 for n in range(2 * NUM_CLAIMS)
        }
        assert replay_bytes < 30 * NUM_CLAIMS
        assert new_load_bytes < 300 * NUM_CLAIMS
        assert storage.get_content_summary(spark, workspace.gold).bytes < 60 * len(
            run_by_submission
        )


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_new_overlapping_and_repeated_loads_add_each_submission_once(spark, id_type):
    distinct_claim = claim(7, claim_amount=7.0)
    loads = [
        [claim(5)],
        [claim(1), claim(1)],
        [claim(5), claim(5), distinct_claim, distinct_claim],
        [claim(1), distinct_claim],
        [],
    ]
    with scratch_workspace(spark, id_type=id_type) as workspace:
        table = workspace.set_up(spark).gold_table
        for run_no, claims in enumerate(loads, start=1):
            append_claims(
                make_keyed_claims(spark, *claims),
                make_policy_master(spark, policy()),
                table,
                run_no,
            )
        gold = read_gold(spark, table).withColumn(
            "id", col("submission_id").cast("int")
        )
        assert by(gold, "id", "run_no", "is_duplicate") == {
            5: (1, False),
            1: (2, True),
            7: (3, False),
        }


def test_history_is_not_shuffled_for_a_small_load(spark):
    history, claims = (
        pin_as_table(make_keyed_claims(spark, *rows))
        for rows in (build_distinct_claims(), [claim(-1)])
    )
    flagged = flag_duplicates(claims, history)
    assert (
        measure_shuffle_bytes(
            spark, flagged.toArrow, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
        )
        < NUM_CLAIMS
    )
    assert by(flagged, "submission_id", "is_duplicate") == {-1: True}


def test_history_lookup_requires_exact_key_match(spark):
    claims = make_keyed_claims(
        spark, *[claim(n, claim_amount=float(n)) for n in range(4)]
    )
    key_expr = "CASE submission_id WHEN 0 THEN surrogate_key WHEN 1 THEN upper(surrogate_key) WHEN 2 THEN 'k' END"
    history = claims.selectExpr(f"{key_expr} AS surrogate_key")
    expected = {n: n == 0 for n in range(4)}
    assert by(flag_known(claims, history), "submission_id", "seen_before") == expected
    assert (
        by(flag_duplicates(claims, history), "submission_id", "is_duplicate")
        == expected
    )
