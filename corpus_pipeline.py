"""From a raw corpus to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's output and the directory containing the `labels` and `benchmark`
tables. All stages except the last preserve the input schema, including any extra columns.

Documents with null, empty or zero-word text pass the three filters and are dropped during mixing, since they
contribute no words. Text is never truncated. Duplicate rows are removed in the second stage. Rows with a null
`doc_id` are never treated as duplicates, and a null source is treated as a distinct source. Empty tables
produce an empty result. The toxicity filter is a no-op when there are no confirmed toxic documents, and
decontamination is a no-op when there are no benchmark items.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from claimledger.llm.decontamination import decontaminate
from claimledger.llm.jaccard import drop_near_duplicates
from claimledger.llm.mixing import mix_sources
from claimledger.llm.queries import (
    NUM_SHARDS,
    cycling_weights,
    read_table,
    train_toxicity_from_labels,
)
from claimledger.llm.sharding import assign_shards, write_shards
from claimledger.llm.toxicity import drop_toxic
from claimledger.session import build_session, pin_as_table, working_tables


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model from the confirmed toxic documents and drop the documents it flags."""
    return drop_toxic(
        docs, train_toxicity_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by `doc_id` and keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that overlaps a benchmark item, since the surrounding text may leak the answer."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), max_share=0)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Drop zero-word documents."""
    return mix_sources(docs, cycling_weights)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the `shard` and `slot` columns. Each copy of a document is assigned its own slot."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with working_tables(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return pin_as_table(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.tables), arguments.output)
