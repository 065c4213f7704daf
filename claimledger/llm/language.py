"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text. The closer
the language, the fewer phrases are needed. The phrase count times the bits needed to encode one phrase of
that reference text estimates the cross entropy, and the language with the lowest estimate is predicted.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from claimledger.llm.frames import (
    make_sliced_udf,
    sample_texts,
    text_column,
    use_small_batches,
    with_struct_fields,
)
from claimledger.llm.suffix_automaton import SuffixAutomaton
from claimledger.llm.words import (
    SPACE,
    lengths_to_bounds,
    translate_texts,
    make_translation_table,
    sum_by_run,
)
from claimledger.session import working_tables

UNDETERMINED = "und"
# Texts are split into lanes of this many bytes so parsing can be vectorized. Each lane starts a new phrase.
LANE_BYTES = 256
# Bits per phrase in addition to its offset in the reference text: its length, or an unseen literal byte.
PHRASE_BITS = 8

_LETTER_TRANSLATION = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)
# Pads the last lane of a text. This byte never occurs in normalized text.
_PADDING = 0


class PhraseTable(NamedTuple):
    """Dense transition table of a suffix automaton, where a symbol that ends one phrase also starts the next.

    `moves[state + columns[byte]]` is the next state times two, plus one if a new phrase has started.
    """

    columns: np.ndarray
    moves: np.ndarray
    bits_per_phrase: float


def train_language_models(
    examples: DataFrame,
    texts_per_language: int = 400,
    model_bytes: int = 48_000,
    max_languages: int = 256,
) -> dict[str, PhraseTable]:
    """Train a model for each `lang` in `examples` from a reference text of at most `model_bytes`.

    The reference text consists of equal excerpts from up to `texts_per_language` distinct texts, sampled by
    hash. Each automaton is built in one task and needs about 250 times `model_bytes` of memory for an
    alphabetic script. Rows with a null `lang` or no letters are ignored. Raises `ValueError` if there are
    more than `max_languages` languages.
    """
    labeled = examples.select(col("lang").cast("string").alias("label"), "text").dropna(
        subset="label"
    )
    if labeled.select("label").distinct().count() > max_languages:
        raise ValueError(f"The examples have more than {max_languages} languages")

    def train_model(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("draw")["text"].combine_chunks()
        columns, transitions, bits = _build_phrase_table(
            _extract_excerpts(texts, model_bytes)
        )
        table = {
            "columns": [columns.tobytes()],
            "moves": [transitions.tobytes()],
            "bits": [bits],
        }
        return pa.table({"lang": sample["label"][:1]} | table)

    with working_tables(examples.sparkSession) as pin:
        models = (
            sample_texts(labeled.filter(_has_letter()), texts_per_language, pin)
            .withColumn("text", text_column())
            .groupBy("label")
            .applyInArrow(
                train_model, "lang string, columns binary, moves binary, bits double"
            )
        )
        return {
            lang: PhraseTable(
                np.frombuffer(columns, np.uint8),
                np.frombuffer(transitions, np.int32),
                bits,
            )
            for lang, columns, transitions, bits in models.collect()
        }


def identify_language(docs: DataFrame, models: dict[str, PhraseTable]) -> DataFrame:
    """Add `lang_pred`, the language that encodes the whole text in the fewest bits, and its `score`.

    The score, from 0 to 1, is a softmax over languages: each extra phrase's worth of bits divides the odds
    by e. Ties go to the first language in code point order. Text that is null or has no letters gets `und`
    with score 0, as does all text if `models` is empty.
    """
    languages = sorted(models)
    if not languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        [tuple(models[lang]) for lang in languages]
    )
    bits_per_phrase = np.array([[models[lang].bits_per_phrase] for lang in languages])

    def predict(texts: pa.Array, has_letter: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lanes, bounds = _pack_lanes(_normalize_texts(texts))
        counts = [
            sum_by_run(count_phrases(lanes, PhraseTable(*table)), bounds)
            for table in broadcast_models.value
        ]
        bits = bits_per_phrase * counts
        odds = np.exp((bits.min(axis=0) - bits) / bits_per_phrase.max())
        is_identifiable = has_letter.to_numpy(zero_copy_only=False)
        predictions = np.array(languages, object)[bits.argmin(axis=0)]
        return np.where(
            is_identifiable, predictions, UNDETERMINED
        ), is_identifiable / odds.sum(axis=0)

    use_small_batches(docs.sparkSession)
    predict_udf = make_sliced_udf(predict, "lang_pred string, score double")
    return with_struct_fields(docs, predict_udf(text_column(), _has_letter()))


def count_phrases(lanes: np.ndarray, table: PhraseTable) -> np.ndarray:
    """Count the phrases in the longest-match parse of each column of `lanes`."""
    states, counts = np.zeros((2, lanes.shape[1]), np.int32)
    for symbols in lanes:
        states = table.moves.take(states + table.columns.take(symbols))
        counts += states & 1
        states >>= 1
    return counts


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and collapse every run of non-letter ASCII characters into one space."""
    data, bounds = translate_texts(pc.utf8_lower(texts), _LETTER_TRANSLATION)
    keep_mask = data != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return [
        data[start:end][keep_mask[start:end]].tobytes()
        for start, end in pairwise(bounds)
    ]


def _pack_lanes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a matrix with one column per lane, and the bounds of each text's lanes."""
    counts = [math.ceil(len(text) / LANE_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * LANE_BYTES, bytes([_PADDING]))
        for text, count in zip(texts, counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(
        -1, LANE_BYTES
    ).T.copy(), lengths_to_bounds(np.array(counts))


def _extract_excerpts(texts: pa.Array, model_bytes: int) -> list[bytes]:
    """Extract the middle of each text to avoid headers and footers. Unused budget goes to longer texts."""
    excerpts = []
    for index, text in enumerate(sorted(_normalize_texts(texts), key=len)):
        length = min(len(text), model_bytes // (len(texts) - index))
        start = (len(text) - length) // 2
        excerpts.append(text[start : start + length])
        model_bytes -= length
    return excerpts


def _build_phrase_table(excerpts: list[bytes]) -> PhraseTable:
    automaton = SuffixAutomaton.of(excerpts)
    # Column 0 is reserved for bytes that do not occur in the reference text.
    alphabet = [_PADDING, *automaton.moves[0]]
    columns = np.zeros(256, np.uint8)
    columns[alphabet] = np.arange(1, len(alphabet) + 1)
    width = len(alphabet) + 1

    match_transitions = np.zeros((len(automaton.moves), width), np.int32)
    for state, transitions in enumerate(automaton.moves):
        for byte, target in transitions.items():
            match_transitions[state, columns[byte]] = target * width * 2
    restart_transitions = match_transitions[0] + 1
    transitions = np.where(
        match_transitions > 0, match_transitions, restart_transitions
    )
    transitions[0] = restart_transitions
    transitions[:, columns[_PADDING]] = 0
    return PhraseTable(
        columns,
        transitions.ravel(),
        math.log2(1 + sum(map(len, excerpts))) + PHRASE_BITS,
    )
