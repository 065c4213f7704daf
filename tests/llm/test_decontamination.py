import math
import random

import pytest

from claimledger.llm.decontamination import decontaminate, find_contamination
from tests.helpers import by, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_doc,
    documents,
    collect_and_check_passthrough,
    with_clashing_columns,
)


def benchmark(spark, *items: tuple):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_overlap(
    text: str, items: list[tuple], window: int, coverage: float
) -> tuple:
    words = text.split()
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = item.split()
        width = min(window, math.ceil(coverage * len(item)))
        ngrams = [
            item[start : start + width]
            for start in range(len(item) - width + 1)
            if item
        ]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                item_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(item_ids)


@pytest.mark.parametrize(
    ("window", "coverage", "automaton_bytes"),
    [(6, 1, 10**6), (7, 0.75, 200), (1, 1, 10**6)],
)
def test_matches_brute_force_overlap(spark, window, coverage, automaton_bytes):
    rng = random.Random(window)
    items = [
        (n, " ".join(rng.choices("abc", k=rng.choice([0, 3, 4, 5, 9, 25]))))
        for n in range(30)
    ]
    rows = [
        make_doc(n, " ".join(rng.choices("aabbccd", k=rng.randint(0, 40))))
        for n in range(400)
    ]
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, *items),
        window,
        coverage,
        automaton_bytes,
    )
    assert by(result_df, "doc_id", "n_words", "n_hit", "item_ids") == {
        row["doc_id"]: brute_force_overlap(row["text"], items, window, coverage)
        for row in rows
    }


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    rows = [
        make_doc(
            1,
            "Déjà vu 😀: WHAT is,\nthe größte river? Not what is. But what is the größte, then, of all these",
        ),
        make_doc(2, "Is the größte river"),
        make_doc(3, "is the GRÖßTE river"),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, (1, "What is the größte river"))
    assert by(decontaminate(docs_df, benchmark_df, window=3), "doc_id", "text") == {
        1: "Déjà vu 😀: ? Not what is. But , then, of all these",
        3: "is the GRÖßTE river",
    }
    assert set(
        by(decontaminate(docs_df, benchmark_df, max_share=0, window=3), "doc_id")
    ) == {3}


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_handles_edge_case_rows(spark, rows):
    docs_df = with_clashing_columns(documents(spark, rows))
    suffix = " ".join(EDGE_CASE_DOCS[5]["text"].split()[-12:])
    benchmark_df = benchmark(
        spark,
        (10, suffix),
        (10, suffix),
        (9, suffix),
        (None, "ONE"),
        (2, None),
        (3, "?!"),
    )
    result = collect_and_check_passthrough(
        find_contamination(docs_df, benchmark_df), rows
    )
    hits = {
        row["doc_id"]: (row["n_hit"], row["item_ids"]) for row in result if row["n_hit"]
    }
    assert hits == ({4: (1, []), 6: (12, ["10", "9"])} if rows else {})
    collect_and_check_passthrough(decontaminate(docs_df, benchmark(spark)), rows)
    assert len(collect_rows(decontaminate(docs_df, benchmark_df))) == max(
        len(rows) - 1, 0
    )
