import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from claimledger.llm.token_counts import (
    PieceCounter,
    Vocabulary,
    count_tokens,
    read_vocabulary,
)
from tests.helpers import by
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_doc,
    documents,
    collect_and_check_passthrough,
    with_clashing_columns,
)

VOCABULARY = [
    "[UNK]",
    "a",
    "abcdx",
    "##b",
    "##c",
    "##cdy",
    "##dz",
    ",",
    "one",
    "ka",
    "##ka",
    "##lo",
    "漢",
    "##字",
]
VOCABULARY_STRATEGY = st.frozensets(st.text("abc", min_size=1, max_size=5), max_size=12)


def make_word_piece_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    pieces = [
        "[UNK]",
        *vocabulary.starting - {"[UNK]"},
        *(f"##{piece}" for piece in vocabulary.continuing),
    ]
    token_ids = {
        piece: token_id for token_id, piece in enumerate(dict.fromkeys(pieces))
    }
    tokenizer = Tokenizer(
        models.WordPiece(token_ids, unk_token="[UNK]", max_input_chars_per_word=10**9)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


@settings(max_examples=500, deadline=None)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.sets(st.sampled_from("abc")),
    st.text("abc", min_size=1, max_size=12),
)
def test_piece_count_matches_greedy_longest_prefix_search(
    starting, continuing, letters, word
):
    vocabulary, remaining, piece_count = (
        Vocabulary(starting | letters, continuing | letters),
        word,
        0,
    )
    while matches := [
        piece for piece in vocabulary[piece_count > 0] if remaining.startswith(piece)
    ]:
        remaining, piece_count = (
            remaining.removeprefix(max(matches, key=len)),
            piece_count + 1,
        )
    assert PieceCounter.of(vocabulary).pieces(word) == (0 if remaining else piece_count)


def test_handles_punctuation_case_and_very_long_words(spark):
    docs_df = documents(
        spark, [make_doc(1, "ABCDZ, abcd…　a"), make_doc(2, "a" + "b" * 1_000_000)]
    )
    counts_df = count_tokens(docs_df, Vocabulary.of_word_pieces(VOCABULARY), lower=True)
    assert by(counts_df, "doc_id", "n_words", "n_tokens", "n_unknown") == {
        1: (5, 8, 2),
        2: (1, 1_000_001, 0),
    }


def test_reads_and_validates_vocabulary_files(tmp_path):
    vocabulary = Vocabulary.of_word_pieces(VOCABULARY)
    (tmp_path / "vocab.txt").write_text("\n".join(VOCABULARY), encoding="utf-8")
    make_word_piece_tokenizer(vocabulary).save(f"{tmp_path}/tokenizer.json")
    assert (
        read_vocabulary(f"{tmp_path}/vocab.txt")
        == read_vocabulary(f"{tmp_path}/tokenizer.json")
        == vocabulary
    )
    Tokenizer(models.BPE()).save(f"{tmp_path}/unmarked.json")
    with pytest.raises(ValueError, match="does not mark"):
        read_vocabulary(f"{tmp_path}/unmarked.json")


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_handles_edge_case_rows(spark, rows):
    vocabulary = Vocabulary.of_word_pieces(VOCABULARY)
    docs_df = with_clashing_columns(documents(spark, rows))
    for row in collect_and_check_passthrough(count_tokens(docs_df, vocabulary), rows):
        tokens = make_word_piece_tokenizer(vocabulary).encode(row["text"] or "").tokens
        assert (row["n_tokens"], row["n_unknown"]) == (
            len(tokens),
            tokens.count("[UNK]"),
        )
