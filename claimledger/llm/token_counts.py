"""Greedy WordPiece token counts in linear time (Song et al., "Fast WordPiece Tokenization", 2021).

WordPiece tokenises each word by repeatedly taking the longest matching piece. The naive approach of trying
successively shorter prefixes is quadratic. This module scans each word once using a vocabulary trie. On a
mismatch, a failure link points to the node for the unmatched suffix, and a precomputed count gives the number
of pieces completed along the way. The pieces themselves are never constructed.
"""

import json
from collections import deque
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from claimledger.llm.frames import (
    make_sliced_udf,
    text_column,
    use_small_batches,
    with_struct_fields,
)
from claimledger.llm.words import (
    WHITESPACE,
    make_translation_table,
    split_words,
    sum_by_run,
)

# The SentencePiece prefix for word-initial pieces and the WordPiece prefix for continuation pieces.
WORD_START = "▁"
CONTINUATION = "##"

# Matches a run with no whitespace or Unicode/ASCII punctuation, or a single punctuation character.
_WORD_PATTERN = regex.compile(r"[^\s\p{P}!-/:-@\[-`{-~]+|\S")
_WHITESPACE_TRANSLATION = make_translation_table(WHITESPACE, lower=False)
_START, _INSIDE, _DEAD = 0, 1, -1


class Vocabulary(NamedTuple):
    """Word-initial and continuation pieces, with their marker prefixes stripped."""

    starting: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def of_word_pieces(
        cls, pieces: Iterable[str], prefix: str = CONTINUATION
    ) -> "Vocabulary":
        pieces = frozenset(pieces)
        continuations = {
            piece for piece in pieces if piece.startswith(prefix) and piece != prefix
        }
        return cls(
            pieces - continuations,
            frozenset(piece.removeprefix(prefix) for piece in continuations),
        )


def read_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece `.model`, a WordPiece `tokenizer.json`, or a text file with one piece per line.

    SentencePiece can start a word with any known character, so single characters are also word-initial pieces.
    """
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        pieces = model.id_to_piece(regular_ids)
        continuing = frozenset(
            piece for piece in pieces if not piece.startswith(WORD_START)
        )
        starting = frozenset(
            piece[1:] for piece in pieces if piece.startswith(WORD_START)
        )
        return Vocabulary(
            starting | {piece for piece in continuing if len(piece) == 1}, continuing
        )
    content = Path(path).read_text(encoding="utf-8")
    if not path.endswith(".json"):
        return Vocabulary.of_word_pieces(content.split("\n"))
    model = json.loads(content)["model"]
    if not model.get("continuing_subword_prefix"):
        raise ValueError(f"{path} does not mark the pieces that continue a word")
    return Vocabulary.of_word_pieces(model["vocab"], model["continuing_subword_prefix"])


class PieceCounter(NamedTuple):
    """A vocabulary trie with separate roots for word-initial and continuation pieces.

    When a node has no transition for the next character, `pops[node]` pieces are counted as complete and
    matching resumes from `failures[node]`.
    """

    moves: list[dict[str, int]]
    failures: list[int]
    pops: list[int]

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "PieceCounter":
        transitions: list[dict[str, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_START, vocabulary.starting),
            (_INSIDE, vocabulary.continuing),
        ):
            for piece in sorted(pieces):
                node = root
                for character in piece:
                    node = transitions[node].setdefault(character, len(transitions))
                    if node == len(transitions):
                        transitions.append({})
                terminal_nodes.add(node)

        failures = [_DEAD] * len(transitions)
        pops = [0] * len(transitions)
        queue = deque([_START, _INSIDE])
        while queue:
            parent = queue.popleft()
            for character, node in transitions[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failures[node], pops[node] = _INSIDE, 1
                    continue
                fallback = failures[parent]
                num_pops = pops[parent]
                while fallback != _DEAD and character not in transitions[fallback]:
                    fallback, num_pops = failures[fallback], num_pops + pops[fallback]
                if fallback != _DEAD:
                    failures[node], pops[node] = (
                        transitions[fallback][character],
                        num_pops,
                    )
        return cls(transitions, failures, pops)

    def pieces(self, word: str) -> int:
        """Return the number of pieces in `word`, or 0 if greedy matching cannot tokenise it."""
        transitions, failures, pops = self
        node, num_pieces = _START, 0
        for character in word:
            while character not in transitions[node]:
                node, num_pieces = failures[node], num_pieces + pops[node]
                if node == _DEAD:
                    return 0
            node = transitions[node][character]
        while node > _INSIDE:
            node, num_pieces = failures[node], num_pieces + pops[node]
        return num_pieces if node == _INSIDE else 0


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, lower: bool = False
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` for each full text, lowercasing it first if `lower` is set.

    Text is split on whitespace, and each punctuation character is a separate word. A word that cannot be
    tokenised counts as one unknown token, regardless of length. All three counts are 0 for null or empty text.
    """
    use_small_batches(docs.sparkSession)
    broadcast_trie = docs.sparkSession.sparkContext.broadcast(
        tuple(PieceCounter.of(vocabulary))
    )

    def compute_counts(texts: pa.Array) -> list[np.ndarray]:
        count_pieces = PieceCounter(*broadcast_trie.value).pieces
        chunks = split_words(texts, _WHITESPACE_TRANSLATION)
        distinct_chunks = chunks.distinct.to_numpy(zero_copy_only=False)
        words, bounds = [], [0]
        for chunk in map(str.lower, distinct_chunks) if lower else distinct_chunks:
            words += [chunk] if chunk.isalnum() else _WORD_PATTERN.findall(chunk)
            bounds.append(len(words))
        piece_counts, bounds = np.fromiter(
            map(count_pieces, words), np.int64
        ), np.array(bounds)
        counts_per_word = (
            np.ones_like(piece_counts),
            np.maximum(piece_counts, 1),
            piece_counts == 0,
        )
        return [
            sum_by_run(sum_by_run(counts, bounds)[chunks.codes], chunks.bounds)
            for counts in counts_per_word
        ]

    return with_struct_fields(
        docs,
        make_sliced_udf(compute_counts, "n_words long, n_tokens long, n_unknown long")(
            text_column()
        ),
    )
