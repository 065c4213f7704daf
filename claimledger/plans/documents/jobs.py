"""Jobs that process the landing folder, `claim_files`."""

from pyspark.sql import DataFrame, SparkSession

from claimledger.operators import extraction, intake, layout
from claimledger.plans.inputs import claim_files, land_claim_files, read_policy_master
from claimledger.session import scratch_folder
from claimledger.sources.tables import read_table


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inventory of the landing folder before ingestion.

    One row per file. `skip_reason` explains why a hidden, empty or non-PDF file will be skipped,
    and `same_bytes_as` identifies an earlier file with identical content.
    """
    return extraction.build_file_inventory(read_table(spark, data_dir, "claim_files"))


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the data extracted from each PDF without writing output or adjudicating claims.

    One row per readable file, with its page count, its text and the five raw field values.
    """
    return extraction.with_parsed_fields(
        extraction.extract_text(claim_files(spark, data_dir))
    )


def extraction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PDFs that failed extraction and must be resubmitted, with the reason.

    One row per file that is not a PDF, is truncated, encrypted or corrupt, or is a scan with no text layer.
    """
    return extraction.get_extraction_failures(
        extraction.extract_text(claim_files(spark, data_dir))
    )


def extract_text_any_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each PDF's text in reading order, regardless of drawing order.

    One row per file. Kerned letters are merged into words, values are placed next to their labels, and
    columns are read sequentially. Use this for forms whose fields are garbled by plain extraction.
    """
    return layout.extract_text_in_reading_order(claim_files(spark, data_dir))


def batch_claims_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch claim ingestion on the landing folder with the lenient profile.

    Writes a Bronze, Silver and Gold JSON record for every readable PDF and copies duplicates to
    the review folder. One row per file, with its verdict and record names, or the failure reason.
    """
    store = scratch_folder(spark, "intake")
    policies = read_policy_master(spark, data_dir)
    manifest = land_claim_files(spark, data_dir, f"{store}/raw")
    return intake.process_claims(spark, f"{store}/raw", policies, store, manifest)
