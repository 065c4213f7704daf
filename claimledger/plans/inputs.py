"""Input readers and setup helpers shared across jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimledger.operators.fields import with_content_key
from claimledger.operators.reconcile import (
    adjudicate_claims,
    adjudicate_original_claims,
)
from claimledger.profiles import STRICT, Profile
from claimledger.session import scratch_folder
from claimledger.sources.documents import unpack_files
from claimledger.sources.tables import read_repartitioned, read_table
from claimledger.workspace import Workspace


def claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "claim_files")


def claim_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "claim_texts")


def claim_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "claim_fields")


def record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "record_files")


def read_policy_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reference_policies")


def policy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policy_changes")


def audit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_decisions")


def read_keyed_claims(
    spark: SparkSession, data_dir: str, profile: Profile = STRICT
) -> DataFrame:
    return with_content_key(claim_fields(spark, data_dir), profile)


def compute_strict_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjudicate_claims(
        read_keyed_claims(spark, data_dir), read_policy_master(spark, data_dir)
    )


def compute_original_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjudicate_original_claims(
        read_keyed_claims(spark, data_dir), read_policy_master(spark, data_dir)
    )


@contextmanager
def scratch_workspace(spark: SparkSession, **settings: str) -> Iterator[Workspace]:
    """Yield a temporary workspace and drop its schema on exit. The tables' data files remain readable."""
    schema = f"claims_{uuid.uuid4().hex}"
    try:
        yield Workspace.under(scratch_folder(spark, "workspace"), schema, **settings)
    finally:
        spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")


def land_claim_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Unpack `claim_files` into `folder` and return a file manifest with exact timestamps."""
    unpack_files(claim_files(spark, data_dir), folder)
    return read_table(spark, data_dir, "claim_files").drop("content")
