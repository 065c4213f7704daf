"""Shared helpers for supervised models: time-based splits, tokenization, and fitting and saving pipelines."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, lower, regexp_extract_all, unix_micros

from claimledger.functions.text import first_matching_label, fill_null
from claimledger.scale.ordered import number_rows
from claimledger.session import materialize
from claimledger.sources import storage


def tokenize_reason() -> Column:
    """Split `claim_reason` into lowercase words."""
    return regexp_extract_all(lower(fill_null("claim_reason", "")), lit(r"\p{L}+"), 0)


def split_by_time(
    examples: DataFrame, is_labelled: Column, test_divisor: int = 5
) -> DataFrame:
    """Add a `split` column that assigns the latest 1/`test_divisor` of the labelled rows to 'test'.

    Other labelled rows are 'train' and unlabelled rows are 'open'. Holding out the latest rows
    measures how a model performs on claims that arrive after training.
    """
    examples = materialize(examples)
    ingested_micros = unix_micros("ingested_time")
    submission_id = col("submission_id")
    labelled_rows = examples.filter(is_labelled).select(
        ingested_micros.alias("time"), submission_id
    )
    ranked = number_rows(labelled_rows, [desc("time"), submission_id.desc()], "age")
    is_recent = lit(False)
    if cutoff := ranked.filter(
        col("age") == labelled_rows.count() // test_divisor
    ).first():
        is_recent = (ingested_micros > cutoff.time) | (
            (ingested_micros == cutoff.time) & (submission_id >= cutoff.submission_id)
        )
    split_conditions = {"test": is_labelled & is_recent, "train": is_labelled}
    return examples.withColumn(
        "split", first_matching_label(split_conditions, otherwise="open")
    )


def fit_and_save(
    stages: list, training_data: DataFrame, folder: str
) -> PipelineModel | None:
    """Fit a pipeline and save it for `PipelineModel.load`. Return None if `training_data` is empty."""
    if training_data.isEmpty():
        return None
    model = Pipeline(stages=stages).fit(training_data)
    storage.replace(training_data.sparkSession, folder, model.save)
    return model


def get_training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(col("split") == "train")
