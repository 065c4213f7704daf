"""Claim store operations: ingest files, query dashboard views and review duplicates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimledger.operators import intake, record_store, routing, stored_overrides
from claimledger.reports import dashboard
from claimledger.sources import storage
from claimledger.sources.listing import list_folder
from claimledger.sources.policy_csv import read_policies, seed_policies


@dataclass(frozen=True)
class Desk:
    """A folder of medallion layers, policies and review files, processed with the lenient profile."""

    spark: SparkSession
    store: str

    def set_up(self, default_policies_df: DataFrame) -> None:
        """Create the folders and policy CSV if they are missing, leaving existing ones unchanged."""
        storage.make_folders(
            self.spark,
            *[f"{self.store}/{name}" for name in (*intake.LAYER_SCHEMAS, "review")],
        )
        seed_policies(default_policies_df, self._policies)

    def take_in(
        self, source: str | Sequence[str], manifest_df: DataFrame | None = None
    ) -> DataFrame:
        """Ingest a folder or list of PDFs and return a receipt for each file.

        The optional `manifest_df` maps each `path` to its original `filename` and `modification_time`.
        """
        policies_df = read_policies(self.spark, self._policies)
        return intake.process_claims(
            self.spark, source, policies_df, self.store, manifest_df
        )

    def decide(self, decisions_df: DataFrame) -> DataFrame:
        """Apply decisions by content key, archive the PDFs and return each file's archive outcome."""
        files_df = intake.read_record_files(self.spark, self.store)
        stored_overrides.apply_decisions(files_df, decisions_df, self._overrides)
        revisions_df = stored_overrides.read_revisions(self.spark, self._overrides)
        decided_df = revisions_df.join(decisions_df, "decision_id", "left_semi")
        review_path = record_store.review_path(record_store.extract_gold_stamp()).alias(
            "review_path"
        )
        sources_df = record_store.records(decided_df, "gold", "original_pdf_source")
        return routing.archive(sources_df.select(review_path), self.store)

    def claims(self) -> DataFrame:
        """Return all verdicts in their current state, newest first."""
        return dashboard.rank_by_recency(self._gold()).orderBy("position")

    def kpis(self) -> DataFrame:
        """Return a single row with the totals and approval percentage."""
        return dashboard.compute_kpis(self._gold())

    def report(self) -> DataFrame:
        """Return `claims` formatted as string columns for display."""
        return dashboard.format_report(self.claims())

    def queue(self) -> DataFrame:
        """Return the duplicates pending review."""
        return dashboard.get_pending_duplicates(self._gold())

    def lineage(self, claim_key: str | None = None) -> DataFrame:
        """Return the lineage of every verdict, or the full records for `claim_key` (a stamp or content key)."""
        if claim_key is None:
            return record_store.trace_lineage(self._files())
        return record_store.trace_claim(self._files(), claim_key)

    def dossier(self, gold_path: str | None = None) -> DataFrame:
        """Return a claim's Bronze, Silver and Gold records (default: latest), flagging missing or corrupt ones."""
        return record_store.dossier(self._files(), gold_path)

    def quarantined(self) -> DataFrame:
        """List all files in the review folder, including empty and hidden ones."""
        return dashboard.list_review_files(self._review_files())

    def backlog(self) -> DataFrame:
        """Summarize the count, size and age of the files in the review folder in a single row."""
        return dashboard.summarize_review_backlog(self._review_files())

    def _review_files(self) -> DataFrame:
        storage.make_folders(self.spark, f"{self.store}/review")
        return list_folder(self.spark, f"{self.store}/review")

    @property
    def _policies(self) -> str:
        return f"{self.store}/policies"

    @property
    def _overrides(self) -> str:
        return f"{self.store}/overrides"

    def _files(self) -> DataFrame:
        return stored_overrides.apply_revisions(
            intake.read_record_files(self.spark, self.store), self._overrides
        )

    def _gold(self) -> DataFrame:
        return record_store.records(self._files(), "gold")
