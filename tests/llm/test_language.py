"""Tests for language identification, using synthetic languages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimledger.llm import language
from claimledger.llm.language import identify_language, train_language_models
from claimledger.llm.suffix_automaton import SuffixAutomaton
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

SYLLABLES = {
    "north": "ka lo mi ne su ra",
    "south": "ak ol im en us ar",
    "east": "жа ко ми ну",
    "rare": "zy qu",
}
BYTE_STRINGS = st.text("abc", max_size=20).map(str.encode)


@settings(deadline=None)
@given(st.lists(BYTE_STRINGS, max_size=4), st.text("abcd", max_size=30).map(str.encode))
def test_suffix_automaton_finds_longest_match_at_each_position(sequences, text):
    assert [length for _, length in SuffixAutomaton.of(sequences).matches(text)] == [
        max(
            n
            for n in range(end + 1)
            if n == 0 or any(text[end - n : end] in sequence for sequence in sequences)
        )
        for end in range(1, len(text) + 1)
    ]


@settings(deadline=None)
@given(st.lists(BYTE_STRINGS, max_size=4), st.text("abcd", max_size=60).map(str.encode))
def test_phrase_count_matches_greedy_parse(excerpts, text):
    phrase_count = start = 0
    while start < len(text):
        match_ends = [
            end
            for end in range(start + 1, len(text) + 1)
            if any(text[start:end] in excerpt for excerpt in excerpts)
        ]
        phrase_count, start = phrase_count + 1, max(match_ends, default=start + 1)
    lanes, _ = language._pack_lanes([text])
    assert (
        language.count_phrases(lanes, language._build_phrase_table(excerpts)).sum()
        == phrase_count
    )


def test_identifies_unseen_texts_with_imbalanced_training_data(spark):
    training_rows = [
        make_doc(n, generate_text(n, 50, syllables), lang=lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(1 if lang == "rare" else 100)
    ]
    models = train_language_models(
        documents(spark, training_rows), texts_per_language=30, model_bytes=5000
    )
    unseen = [
        (generate_text(900 + n, 12, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(50)
    ]
    unseen.append(
        (
            generate_text(1, 3000, SYLLABLES["north"])
            + generate_text(1, 5000, SYLLABLES["south"]),
            "south",
        )
    )
    docs_df = documents(
        spark, [make_doc(n, text, lang=lang) for n, (text, lang) in enumerate(unseen)]
    )
    predictions = collect_rows(identify_language(docs_df, models))
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1
        for row in predictions
    )


def test_breaks_ties_alphabetically(spark):
    docs_df = documents(
        spark,
        [
            make_doc(1, "same", lang="b"),
            make_doc(2, "same", lang="a"),
            make_doc(3, "12 €…", lang="c"),
        ],
    )
    predictions_df = identify_language(docs_df, train_language_models(docs_df))
    assert by(predictions_df, "doc_id", "lang_pred", "score") == {
        1: ("a", 0.5),
        2: ("a", 0.5),
        3: ("und", 0.0),
    }
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_models(docs_df, max_languages=2)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_handles_edge_case_rows(spark, rows):
    docs_df = with_clashing_columns(documents(spark, rows))
    for row in collect_and_check_passthrough(
        identify_language(docs_df, train_language_models(docs_df)), rows
    ):
        assert (row["lang_pred"], row["score"]) == (
            ("xx", 1) if (row["text"] or "").strip() else ("und", 0)
        )
    assert set(
        count_by_columns(
            collect_rows(identify_language(docs_df, {})), "lang_pred", "score"
        )
    ) <= {("und", 0)}
