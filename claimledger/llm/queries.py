"""Queries that run each operator with its production settings on a directory of Parquet tables.

documents   doc_id, text, lang, source, n_chars
labels      doc_id, toxic (0 or 1); covers a subset of the documents
benchmark   item_id, text
embeddings  vec_id, embedding
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    avg,
    bool_or,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from claimledger.llm.decontamination import find_contamination
from claimledger.llm.embedding_dedup import group_by_cosine_similarity
from claimledger.llm.jaccard import group_by_jaccard_similarity
from claimledger.llm.language import identify_language, train_language_models
from claimledger.llm.line_dedup import remove_duplicate_units
from claimledger.llm.mixing import plan_mix, word_count
from claimledger.llm.sharding import assign_shards, stored_bytes
from claimledger.llm.token_counts import count_tokens, read_vocabulary
from claimledger.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from claimledger.scale.keyed import skew_safe_join
from claimledger.scale.ordered import number_rows
from claimledger.session import working_tables

NUM_SHARDS = 16
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources, ordered by name with nulls last."""
    numbered = number_rows(sources, [asc_nulls_last("source")], "weight")
    return numbered.withColumn("weight", (col("weight") - 1) % 3 + 1)


def train_toxicity_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model using documents labelled toxic as positives. Other labels only affect the class prior.

    A document is toxic if any of its labels is. Labels with a null `doc_id` or `toxic` are ignored.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        bool_or(col("toxic") == 1).alias("toxic")
    )
    (prior,) = doc_labels.agg(avg(col("toxic").cast("int"))).first()
    with working_tables(docs.sparkSession) as materialize:
        toxic_ids = materialize(doc_labels.filter("toxic").select("doc_id"))
        toxic_docs = skew_safe_join(
            docs.select("doc_id", "text"), toxic_ids, ["doc_id"], "left_semi"
        )
        return train_toxicity_model(materialize(toxic_docs), docs, prior or 0.0)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of roughly equal byte size."""
    return assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        stored_bytes().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, using at most three copies of it."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    mix_plan = plan_mix(sizes, cycling_weights, col("size"))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and group, at Jaccard similarity >= 0.9 on three-word shingles."""
    return group_by_jaccard_similarity(
        read_table(spark, data_dir, "documents"),
        width=3,
        threshold=0.9,
        count_links=True,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = train_toxicity_from_labels(
        docs.filter(~held_out), read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one quarter of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_language(docs, train_language_models(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items, using a sliding window of ten words."""
    items = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_table(spark, data_dir, "documents"), items, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count WordPiece tokens per document. The default vocabulary is read from `TOKENIZER_DIR`."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), read_vocabulary(path)
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and group, at cosine similarity >= 0.9."""
    return group_by_cosine_similarity(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that appear in an earlier document, and report the removed spans."""
    deduplicated = remove_duplicate_units(read_table(spark, data_dir, "documents"))
    removed_chars = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id", "text", "removed", removed_chars.alias("n_removed_chars")
    )
