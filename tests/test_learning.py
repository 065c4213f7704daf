"""Tests for the ML models. Predictions are evaluated on held-out data."""

import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from claimledger.learning import dismissals, reasons, themes
from claimledger.plans.catalog import discover_jobs, load_sql
from tests.helpers import (
    time_at,
    by,
    claim,
    make_decision,
    make_df,
    make_keyed_claims,
    make_policy_master,
    policy,
    collect_rows,
    run_sql,
)

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def run_and_check_scoring_job(spark, job_name: str, folder: str, predicate: str):
    """Return a job's rows in ingestion order, after checking the scored IDs and the chronological 80/20 split."""
    base_sql = load_sql("judged_claims")
    query = f"SELECT submission_id FROM ({base_sql}) WHERE {predicate} ORDER BY ingested_time, 1"
    expected_ids = [row["submission_id"] for row in run_sql(folder, query)]
    result = (
        JOBS[job_name](spark, folder).toArrow().to_pandas().set_index("submission_id")
    )
    assert sorted(result.index) == sorted(expected_ids)
    result = result.loc[expected_ids]
    splits = list(result.split[result.split != "open"])
    assert splits == ["train"] * (len(splits) - len(splits) // 5) + ["test"] * (
        len(splits) // 5
    )
    return result


def test_dismissal_model_meets_auc_threshold(spark, large_dir):
    result = run_and_check_scoring_job(
        spark, "override_outcome_model", large_dir, "is_duplicate"
    )
    assert (
        result.p_dismissed.between(0, 1).all()
        and (result.label.isna() == (result.split == "open")).all()
    )
    test = result[result.split == "test"]
    dismissed_scores, approved_scores = (
        test.p_dismissed[test.label == label].to_numpy() for label in (1, 0)
    )
    assert np.greater.outer(dismissed_scores, approved_scores).mean() >= 0.75


def test_amount_model_beats_geometric_mean_baseline(spark, large_dir):
    result = run_and_check_scoring_job(
        spark, "claim_amount_model", large_dir, "NOT is_duplicate"
    )
    assert np.isfinite(np.log(result.predicted_amount)).all()
    train, test = (result[result.split == name] for name in ("train", "test"))
    log_preds = (np.log(test.predicted_amount), np.log(train.claim_amount).mean())
    rmse, baseline_rmse = (
        np.sqrt(np.mean((np.log(test.claim_amount) - pred) ** 2)) for pred in log_preds
    )
    assert rmse <= 0.75 * baseline_rmse


def test_policy_type_model_meets_accuracy_threshold(spark, large_dir):
    result = run_and_check_scoring_job(
        spark,
        "policy_type_from_reason",
        large_dir,
        r"NOT is_duplicate AND regexp_matches(claim_reason, '\S')",
    )
    test = result[result.split == "test"]
    assert (
        result.predicted_type.notna().all()
        and (test.predicted_type == test.label).mean() >= 0.8
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    result = JOBS["policy_segments"](spark, folder).toArrow().to_pandas()
    features = np.column_stack(
        [np.log(result.claims), np.log1p(result.mean_amount), result.duplicate_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        distances[range(len(features)), result.segment].sum()
        <= 0.5 * (features**2).sum()
    )


def test_dismissal_model_ignores_held_out_labels_and_scores_same_after_reload(
    spark, tmp_path
):
    rows = [
        claim(n, claim_reason=["Hail", "Fire", None][n % 3], claim_amount=None)
        for n in range(21)
    ]
    claims_df = make_keyed_claims(spark, *rows)
    predictions = []
    for held_out_status in ("APPROVED", "REJECTED"):
        statuses = {
            n: held_out_status if n > 16 else "APPROVED" if n % 3 else "REJECTED"
            for n in range(1, 21)
        }
        decisions = [
            make_decision(n, submission_id=n, new_status=status)
            for n, status in statuses.items()
        ]
        scored_df = dismissals.train_dismissal_model(
            claims_df, make_df(spark, "audit_decisions", decisions), f"{tmp_path}/model"
        )
        predictions.append(by(scored_df, "submission_id", "p_dismissed"))
    rescored_df = dismissals.score(
        dismissals.build_duplicate_features(claims_df),
        PipelineModel.load(f"{tmp_path}/model"),
    )
    assert (
        predictions[0]
        == pytest.approx(predictions[1])
        == by(rescored_df, "submission_id", "p_dismissed")
    )
    assert predictions[0][18] > 0.5 > predictions[0][19]


def test_saved_reason_models_score_new_claims(spark, tmp_path):
    templates = [("POL-1", "Sprained wrist", 100.0), ("POL-2", "Burst pipe", 10_000.0)]
    rows = [
        claim(n, reference_no=reference, claim_reason=reason, claim_amount=amount + n)
        for n, (reference, reason, amount) in enumerate(templates * 10)
    ]
    policy_rows = [
        policy(1, policy_type="Health Insurance"),
        policy(2, policy_type="Home Insurance"),
    ]
    claims_df = make_keyed_claims(spark, *rows)
    policies_df = make_policy_master(spark, *policy_rows)
    reasons.train_type_model(claims_df, policies_df, f"{tmp_path}/types")
    reasons.train_amount_model(claims_df, policies_df, f"{tmp_path}/amounts")

    unseen_rows = [
        claim(1, claim_reason="a SPRAINED ankle"),
        claim(2, claim_reason="pipe!", reference_no="POL-2"),
    ]
    unseen_df = reasons.join_originals_to_policies(
        make_keyed_claims(spark, *unseen_rows), policies_df
    )
    types_df = reasons.predict_types(unseen_df, PipelineModel.load(f"{tmp_path}/types"))
    assert by(types_df, "submission_id", "predicted_type") == {
        1: "Health Insurance",
        2: "Home Insurance",
    }
    amounts_df = reasons.predict_amounts(
        unseen_df, PipelineModel.load(f"{tmp_path}/amounts")
    )
    amounts = by(amounts_df, "submission_id", "predicted_amount")
    assert amounts[1] < 1000 < amounts[2]


def test_amount_model_learns_rare_token_in_large_vocabulary(spark, tmp_path):
    filler_words = ["".join(letters) for letters in product("abcdefghijklmn", repeat=3)]
    rng = random.Random(4)
    rows = [claim(n, claim_reason="meteorite", claim_amount=1e6 + n) for n in range(3)]
    rows += [
        claim(
            n,
            claim_reason=" ".join(rng.sample(filler_words, 20)),
            claim_amount=100 + n / 100,
        )
        for n in range(3, 2000)
    ]
    rows.append(claim(2000, claim_reason="Meteorite", claim_amount=None))
    amounts_df = reasons.train_amount_model(
        make_keyed_claims(spark, *rows),
        make_policy_master(spark, policy()),
        f"{tmp_path}/amounts",
    )
    amounts = by(amounts_df, "submission_id", "predicted_amount")
    assert amounts[2000] > 100_000 and amounts[1999] < 200


def test_themes_match_ground_truth_causes(spark):
    rng = random.Random(1)
    theme_by_cause = {
        "Burst pipe": "burst pipe",
        "HAIL dented": "hail dented",
        "Theft of tools": "theft tools",
    }
    rows, expected = [], Counter()
    for submission_id in range(600):
        month = submission_id % 2
        cause = rng.choices(list(theme_by_cause), [1, 1 + 5 * month, 1])[0]
        prefix = "Photos enclosed: " if submission_id % 50 == 0 else ""
        location = rng.choice(["shed", "cellar"])
        suffix = rng.choice(["", ", photos enclosed"])
        reason = f"{prefix}{cause} in the {location}{suffix}"
        rows.append(
            claim(
                submission_id,
                claim_reason=reason,
                ingested_time=time_at(days=31 * month),
            )
        )
        expected[f"2026-0{3 + month}", theme_by_cause[cause]] += 1
    rows += [
        claim(900 + n, claim_reason=reason)
        for n, reason in enumerate(["Meteor strike", "?!", "the", " ", None])
    ]
    rows += [claim(950 + n, claim_reason="n/a") for n in range(5)]
    vague_reasons = [
        "See attached",
        "As discussed by phone",
        "Costs after an incident",
    ] * 4
    rows += [
        claim(970 + n, claim_reason=reason) for n, reason in enumerate(vague_reasons)
    ]
    expected["2026-03", "other"] = 3 + 5 + 12

    result = {
        (row["month"], row["theme"]): row
        for row in collect_rows(
            themes.aggregate_themes_by_month(make_df(spark, "claim_fields", rows))
        )
    }
    assert {key: row["claims"] for key, row in result.items()} == expected
    assert result["2026-03", "theft tools"]["example"].startswith(
        "theft of tools in the"
    )
    assert sum(row["share"] for row in result.values()) == pytest.approx(2)
    assert (
        result["2026-04", "hail dented"]["lift"]
        > 1
        > result["2026-03", "hail dented"]["lift"]
    )
