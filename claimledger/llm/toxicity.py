"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Moderators confirm toxic texts, but the rest are never verified as non-toxic, so the classifier is trained on
positive and unlabelled examples. The negative-class risk is estimated by treating unlabelled text as negative
and subtracting the loss of its toxic fraction, given by the class prior. The estimate is kept non-negative.

Features are words and word prefixes, which capture inflected forms. Spark counts all features in the training
sample, NumPy fits a linear model on those overrepresented in toxic texts, and executors apply the model.
Feature selection is repeated on the texts the model does not yet flag, so that toxic terms in rare languages
are not masked by those in common ones.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log, when

from claimledger.llm.frames import (
    make_sliced_udf,
    sample_texts,
    unique_column_name,
    text_column,
    use_small_batches,
    with_struct_fields,
)
from claimledger.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    make_translation_table,
    bounds_to_run_ids,
    run_bounds,
    iter_slices,
    split_words,
)
from claimledger.session import working_tables

STEM_LENGTHS = (4, 5, 6, 7)
# Minimum likelihood-ratio statistic for a feature overrepresented in toxic texts: chi-squared at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83
# Density is occurrences per this many words, or per text if shorter. The feature value is its square root.
PASSAGE_WORDS = 200
# During feature selection, cap each text's contribution at this many occurrences per passage.
MAX_DENSITY = 4
SEARCH_ROUNDS = 3

TRAINING_STEPS = 300
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-5

_WORD_TRANSLATION = make_translation_table(ASCII_NON_ALPHANUMERIC)


class ToxicityModel(NamedTuple):
    """A linear model. Each feature is a word, or a word prefix followed by `*`."""

    features: list[str]
    weights: np.ndarray
    bias: float


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


def train_toxicity_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_positives: int = 4_000,
    max_unlabelled: int = 16_000,
    max_features: int = 4_000,
) -> ToxicityModel:
    """Train on the `text` of confirmed toxic `positives` and of `unlabelled` rows with toxic fraction `prior`.

    The model is fitted on at most `max_positives` and `max_unlabelled` full texts, sampled by hash, and has
    at most `max_features` weights. Null and duplicate texts are dropped. If either input has no examples,
    the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1 or max_features > 2**15:
        raise ValueError(
            "The prior is a share between 0 and 1, and there are at most 32,768 features"
        )
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    use_small_batches(positives.sparkSession)
    examples = (
        positives.select(lit(True).alias("label"), "text")
        .union(unlabelled.select(lit(False), "text"))
        .filter(col("text").isNotNull())
    )
    with working_tables(positives.sparkSession) as materialize:
        sample = sample_texts(
            examples,
            when(col("label"), max_positives).otherwise(max_unlabelled),
            materialize,
        )
        model = ToxicityModel([], np.zeros(0), _log_odds(prior))
        for round_index in range(SEARCH_ROUNDS):
            unflagged = (
                materialize(drop_toxic(sample, model)) if round_index else sample
            )
            feature_budget = (max_features - len(model.features)) // (
                SEARCH_ROUNDS - round_index
            )
            features = list(
                dict.fromkeys(
                    model.features + _select_features(unflagged, feature_budget)
                )
            )
            if features == model.features:
                break
            model = _fit_model(sample, features, prior)
        return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    Scoring uses only `text`, without truncation. Null or empty text scores like any text with no known features.
    """
    return _with_score(docs, "score", model).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        _with_score(docs, score_col, model)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _with_score(docs: DataFrame, score_col: str, model: ToxicityModel) -> DataFrame:
    def compute_scores(texts: pa.Array) -> tuple[np.ndarray]:
        return (
            _sigmoid(
                _build_feature_matrix(texts, model.features).times(model.weights)
                + model.bias
            ),
        )

    use_small_batches(docs.sparkSession)
    return docs.withColumn(
        score_col,
        make_sliced_udf(compute_scores, "score double")(text_column())["score"],
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def _iter_feature_names(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (distinct word indices, feature names) for whole words, then for each prefix length."""
    lowercased = pc.utf8_lower(words.distinct).cast(pa.string())
    lengths = pc.utf8_length(lowercased).to_numpy()
    yield np.arange(len(lowercased)), lowercased
    for length in STEM_LENGTHS:
        word_ids = np.flatnonzero(lengths >= length)
        stems = pc.utf8_slice_codeunits(lowercased.take(word_ids), 0, length)
        yield word_ids, pc.binary_join_element_wise(stems, "*", "")


def _compute_densities(
    words: TokenizedTexts, word_ids: np.ndarray, feature_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of text indices, feature IDs and densities.

    `feature_ids` gives the feature for each distinct word in `word_ids`, or -1 if it has none.
    """
    word_to_feature = np.full(len(words.distinct), -1, np.int32)
    word_to_feature[word_ids] = feature_ids
    token_features = word_to_feature[words.codes]
    positions = np.flatnonzero(token_features >= 0)
    text_ids = bounds_to_run_ids(np.searchsorted(positions, words.bounds))
    pairs = np.sort(text_ids << 32 | token_features[positions])
    runs = run_bounds(pairs)
    rows, columns = np.divmod(pairs[runs[:-1]], 2**32)
    return (
        rows,
        columns,
        np.diff(runs) / np.maximum(np.diff(words.bounds) / PASSAGE_WORDS, 1)[rows],
    )


def _build_feature_matrix(texts: pa.Array, features: list[str]) -> _SparseMatrix:
    words = split_words(texts, _WORD_TRANSLATION)
    vocabulary = pa.array(features, pa.string())
    parts = [
        _compute_densities(
            words, word_ids, pc.index_in(names, vocabulary).fill_null(-1).to_numpy()
        )
        for word_ids, names in _iter_feature_names(words)
    ]
    rows, columns, densities = map(np.concatenate, zip(*parts))
    return _SparseMatrix(len(texts), rows, columns, np.sqrt(densities))


def _feature_vector(features: list[str]) -> Column:
    def compute_vectors(texts: pa.Array) -> list[list[np.ndarray]]:
        matrix = _build_feature_matrix(texts, features)
        order = np.argsort(matrix.rows, kind="stable")
        row_splits = np.searchsorted(matrix.rows[order], np.arange(1, len(texts)))
        arrays = (matrix.columns.astype(np.int16), matrix.values.astype(np.float32))
        return [np.split(array[order], row_splits) for array in arrays]

    return make_sliced_udf(
        compute_vectors, "columns array<short>, values array<float>"
    )(text_column())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-slice sums of each feature's density, density in toxic texts, and squared density.

    Densities are quantised to integer thousandths so that the model does not depend on summation order.
    """
    for batch in batches:
        labels = batch["label"].to_numpy(zero_copy_only=False)
        for row_slice in iter_slices(batch["text"]):
            words = split_words(batch["text"][row_slice], _WORD_TRANSLATION)
            for word_ids, names in _iter_feature_names(words):
                encoded = names.dictionary_encode()
                text_ids, feature_ids, densities = _compute_densities(
                    words, word_ids, encoded.indices.to_numpy()
                )
                scaled = np.ceil(1000 * np.minimum(densities, MAX_DENSITY))
                terms = {
                    "seen": scaled,
                    "toxic": scaled * labels[row_slice][text_ids],
                    "squares": scaled**2,
                }
                sums = {
                    name: np.bincount(feature_ids, term).astype(np.int64)
                    for name, term in terms.items()
                }
                yield pa.record_batch({"feature": encoded.dictionary} | sums)


def _select_features(sample: DataFrame, max_features: int) -> list[str]:
    """Return the features most significantly overrepresented in toxic texts relative to unlabelled ones."""
    (toxic_rate,) = sample.agg(avg(col("label").cast("int"))).first()
    if toxic_rate in (None, 0, 1):
        return []
    feature_stats = (
        sample.select("label", text_column().alias("text"))
        .mapInArrow(
            _count_features, "feature string, seen long, toxic long, squares long"
        )
        .groupBy("feature")
        .agg(*[F.sum(name).alias(name) for name in ("seen", "toxic", "squares")])
    )
    total, toxic = col("seen"), col("toxic")

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / total / expected_rate)
        ).otherwise(0.0)

    # Occurrences within a text are not independent, so divide the statistic by the typical per-text density.
    statistic = (
        g_test_term(toxic, toxic_rate) + g_test_term(total - toxic, 1 - toxic_rate)
    ) / (col("squares") / total)
    significant = feature_stats.filter(
        (toxic > total * toxic_rate) & (statistic >= SIGNIFICANCE_THRESHOLD)
    )
    return [
        row.feature
        for row in significant.orderBy(statistic.desc(), "feature")
        .limit(max_features)
        .collect()
    ]


def _fit_model(sample: DataFrame, features: list[str], prior: float) -> ToxicityModel:
    table = with_struct_fields(sample, _feature_vector(features)).drop("text").toArrow()
    table = table.sort_by([("label", "ascending"), ("draw", "ascending")])
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    arrays = (
        columns.value_parent_indices(),
        columns.flatten().cast(pa.int64()),
        values.flatten(),
    )
    matrix = _SparseMatrix(len(table), *(array.to_numpy() for array in arrays))
    return ToxicityModel(
        features, *_fit_weights(matrix, len(features), table["label"].to_numpy(), prior)
    )


def _fit_weights(
    matrix: _SparseMatrix, width: int, is_toxic: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk using Adam with standard betas and linear learning rate decay.

    The sigmoid loss is bounded, so a small error in the prior has only a small effect on the scores.
    """
    pos_weights = is_toxic * prior / is_toxic.sum()
    unlabelled_weights = ~is_toxic / (~is_toxic).sum()
    neg_weights = unlabelled_weights - pos_weights
    parameters = np.append(np.zeros(width), _log_odds(prior))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, TRAINING_STEPS + 1):
        scores = _sigmoid(matrix.times(parameters[:-1]) + parameters[-1])
        # True risk is non-negative. An estimate below zero indicates overfitting, so reverse its gradient.
        neg_class_risk = neg_weights @ scores
        logit_grads = (
            scores
            * (1 - scores)
            * (neg_weights - pos_weights if neg_class_risk >= 0 else -neg_weights)
        )
        weight_grads = np.bincount(
            matrix.columns, matrix.values * logit_grads[matrix.rows], width
        )
        gradient = np.append(
            weight_grads + WEIGHT_DECAY * parameters[:-1], logit_grads.sum()
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        parameters -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * update
    return parameters[:-1], float(parameters[-1])
