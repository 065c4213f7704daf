import random

import pytest
from pyspark.sql.functions import col, lit

from claimledger.llm.line_dedup import remove_duplicate_units
from tests.helpers import by
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_doc,
    documents,
    collect_and_check_passthrough,
    generate_text,
    with_clashing_columns,
)


def test_matches_sequential_line_deduplication(spark):
    rng = random.Random(1)
    common_lines = [generate_text(n, n % 5) for n in range(40)]
    texts = [
        "".join(
            rng.choice([str.upper, str])(
                rng.choice([*common_lines, generate_text(n, 6)])
            )
            + "x\n"
            for _ in range(n % 7)
        )
        for n in range(600)
    ]
    seen, expected = set(), {}
    for doc_id, text in reversed(list(enumerate(texts))):
        expected[doc_id] = ""
        for line in text.splitlines(keepends=True):
            expected[doc_id] += "" if line.lower() in seen else line
            seen.add(line.lower())
    docs_df = documents(
        spark, [make_doc(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    result = by(
        remove_duplicate_units(docs_df, {"line": 1}, rank=-col("doc_id")),
        "doc_id",
        "text",
        "removed",
    )
    assert {doc_id: text for doc_id, (text, _) in result.items()} == expected
    for doc_id, (text, removed_spans) in result.items():
        removed_positions = {
            position
            for span in removed_spans
            for position in range(span["start"], span["end"])
        }
        assert text == "".join(
            char
            for position, char in enumerate(texts[doc_id])
            if position not in removed_positions
        )


def test_removes_duplicate_passage_within_line_and_keeps_incidental_repeats(spark):
    passage = f"Yes. {generate_text(1, 30)}. It is. {generate_text(2, 25)}! "
    rows = [
        make_doc(1, f"{passage}Thank you.\nAll rights are reserved"),
        make_doc(2, f"Ünrelated 😀 start. {passage}Own end. Thank you.\n"),
        make_doc(3, "Yes. It is. Mine.\nＡＬＬ  rights are\treserved \r\nNew"),
    ]
    assert by(
        remove_duplicate_units(documents(spark, rows)), "doc_id", "text", "removed"
    ) == {
        1: (rows[0]["text"], []),
        2: (
            "Ünrelated 😀 start. Own end. Thank you.\n",
            [{"start": 19, "end": 19 + len(passage)}],
        ),
        3: ("Yes. It is. Mine.\nNew", [{"start": 18, "end": 45}]),
    }


def test_removes_duplicate_passage_of_short_lines(spark):
    passage = "".join(f"{generate_text(n, 3)}\n" for n in range(20))
    texts = [passage, f"Own start\n{passage}Own end", passage, "La la.\n" * 30]
    result_df = remove_duplicate_units(
        documents(spark, [make_doc(doc_id, text) for doc_id, text in enumerate(texts)])
    )
    assert by(result_df, "doc_id", "text") == {
        0: passage,
        1: "Own start\nOwn end",
        2: "",
        3: "La la.\n",
    }


def test_counts_words_in_duplicate_run_once(spark):
    seven_words = "A b. C.\nD. E f.\nG\n"
    eight_words = "H i. J.\nK. L m.\nN o\n"
    rows = [
        make_doc(1, seven_words + eight_words),
        make_doc(2, f"First\n{seven_words}Second\n{eight_words}Third"),
    ]
    result = by(remove_duplicate_units(documents(spark, rows)), "doc_id", "text")
    assert result == {
        1: seven_words + eight_words,
        2: f"First\n{seven_words}Second\nThird",
    }


def test_empties_exact_duplicate_regardless_of_length(spark):
    rows = [
        make_doc(1, "\nHome\nAbout us"),
        make_doc(2, "\nHome\nAbout us"),
        make_doc(3, "Home\nMine\nAbout us"),
    ]
    result = by(remove_duplicate_units(documents(spark, rows)), "doc_id", "text")
    assert result == {1: rows[0]["text"], 2: "", 3: rows[2]["text"]}


def test_deduplicates_whole_paragraphs(spark):
    rows = [make_doc(1, "a b\nc\n\nd"), make_doc(2, "a b\ne\n \nA\nb c\n\na b e")]
    result_df = remove_duplicate_units(documents(spark, rows), {"paragraph": 1})
    assert by(result_df, "doc_id", "text") == {1: "a b\nc\n\nd", 2: "a b\ne\n \n"}


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_handles_edge_case_rows(spark, rows):
    docs_df = with_clashing_columns(documents(spark, rows)).withColumns(
        {"spans": lit(1), "removed": lit(1)}
    )
    collect_and_check_passthrough(
        remove_duplicate_units(docs_df),
        [row | {"text": ""} if row["doc_id"] == 8 else row for row in rows],
    )
