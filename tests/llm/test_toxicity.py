"""Tests for toxicity classification, using synthetic words as insults."""

import random

import pytest
from pyspark.sql.functions import lit

from claimledger.llm.frames import sample_texts
from claimledger.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from claimledger.session import pin_as_table
from tests.helpers import by, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_doc,
    documents,
    collect_and_check_passthrough,
    generate_text,
    count_by_columns,
    with_clashing_columns,
)


def make_text(doc_id: int) -> str:
    rng = random.Random(doc_id)
    insults = [
        rng.choice(["grunz", "Blörk"]) + rng.choice(["", "er", "ing!"])
        for _ in range(3)
    ]
    return " ".join([generate_text(doc_id, 60), *(insults if doc_id % 5 == 0 else [])])


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(spark, [make_doc(n, make_text(n)) for n in range(1500)])
    return train_toxicity_model(
        corpus_df.filter("doc_id % 15 = 0"), corpus_df, prior=0.2, max_unlabelled=1000
    )


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    unseen_df = documents(spark, [make_doc(n, make_text(n)) for n in range(2000, 2500)])
    scores = by(score_toxicity(unseen_df, model), "doc_id", "score")
    assert all(
        score > 0.8 if n % 5 == 0 else score < 0.2 for n, score in scores.items()
    )
    assert set(by(drop_toxic(unseen_df, model), "doc_id")) == {
        n for n in scores if n % 5
    }


def test_detects_insults_with_unseen_suffixes_and_at_end_of_long_text(spark, model):
    rows = [
        make_doc(1, "GRUNZUS blörkissimo"),
        make_doc(2, generate_text(2, 5000) + " grunz blörk" * 30),
        make_doc(3, generate_text(2, 5000)),
    ]
    assert by(score_toxicity(documents(spark, rows), model), "doc_id", "predicted") == {
        1: 1,
        2: 1,
        3: 0,
    }


def test_sample_is_capped_per_label_and_deduplicated(spark):
    rows = [
        make_doc(
            n,
            generate_text(n, 5) if n % 3 else "copy",
            lang="many" if n > 20 else "few",
        )
        for n in range(3000)
    ]
    examples_df = documents(spark, rows).withColumnRenamed("lang", "label")
    sample, coalesced_sample = (
        collect_rows(sample_texts(df, 50, pin_as_table))
        for df in (examples_df, examples_df.coalesce(1))
    )
    assert count_by_columns(sample, "label") == {("many",): 50, ("few",): 15}
    assert count_by_columns(sample, "label", "text") == count_by_columns(
        coalesced_sample, "label", "text"
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_handles_edge_case_rows(spark, model, rows):
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "score", lit("old")
    )
    assert all(
        0 <= row["score"] < 0.5
        for row in collect_and_check_passthrough(score_toxicity(docs_df, model), rows)
    )
    assert all(
        row["score"] == "old"
        for row in collect_and_check_passthrough(drop_toxic(docs_df, model), rows)
    )
    for positives_df in (docs_df, docs_df.limit(0)):
        scores_df = score_toxicity(
            docs_df, train_toxicity_model(positives_df, docs_df, prior=0.25)
        )
        assert [row["score"] for row in collect_rows(scores_df)] == pytest.approx(
            [0.25] * len(rows)
        )
