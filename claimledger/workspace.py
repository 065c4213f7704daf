"""Folder and table layout for a single deployment."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from claimledger.profiles import PROFILES, STRICT, Profile
from claimledger.schemas import GOLD_TABLE_SCHEMA, to_ddl
from claimledger.sources import storage
from claimledger.sources.policy_csv import seed_policies

_FOLDERS = (
    "raw",
    "review",
    "archive",
    "bronze",
    "silver",
    "gold",
    "policies",
    "decisions",
    "journals",
    "checkpoints",
    "editions",
)


@dataclass(frozen=True)
class Workspace:
    """Folder paths and table names. `Workspace.under` builds the default layout under one root.

    Each profile change creates a new version (edition) of Silver and Gold. The table names stay the same
    and point to the most recently published edition.
    """

    raw: str
    review: str
    archive: str
    bronze: str
    silver: str
    gold: str
    policies: str
    decisions: str
    journals: str
    checkpoints: str
    editions: str
    schema: str
    schema_location: str
    bronze_table: str
    silver_table: str
    gold_table: str
    # File-based submissions are identified by timestamp and path; other sources may supply numeric IDs.
    id_type: str = "string"
    table_format: str = "parquet"
    profile: Profile = STRICT
    edition: str | None = None

    @classmethod
    def under(cls, root: str, schema: str = "claims", **overrides: str) -> "Workspace":
        """Build the default layout under `root`, replacing individual fields with `overrides`."""
        defaults = cls(
            **{name: f"{root}/{name}" for name in _FOLDERS},
            schema=schema,
            schema_location=f"{root}/schema",
            bronze_table=f"{schema}.bronze",
            silver_table=f"{schema}.silver",
            gold_table=f"{schema}.gold",
        )
        return replace(defaults, **overrides)

    def as_edition(self, edition: str) -> "Workspace":
        """Return a copy that uses the Silver path, Gold path and profile of an edition named `<time>_<profile>`."""
        folder = f"{self.editions}/{edition}"
        profile = PROFILES[edition.partition("_")[2]]
        return replace(
            self,
            silver=f"{folder}/silver",
            gold=f"{folder}/gold",
            profile=profile,
            edition=edition,
        )

    def checkpoint_of(self, layer: str) -> str:
        """Return the checkpoint location of this edition's `silver` or `gold` query."""
        return (
            f"{self.checkpoints}/{layer}_{self.edition}"
            if self.edition
            else f"{self.checkpoints}/{layer}"
        )

    def publish(self, spark: SparkSession) -> None:
        """Atomically mark this edition as current for subsequent `set_up` calls."""
        storage.make_folders(spark, f"{self._published}/{self.edition}")

    def set_up(
        self, spark: SparkSession, default_policies: DataFrame | None = None
    ) -> "Workspace":
        """Create the folders, schema, empty Gold table and policy CSV if they do not exist.

        This is idempotent and leaves existing data intact, so it is safe to call at the start of every job.
        Returns the workspace for the current edition.
        """
        published_editions = storage.list_children(spark, self._published)
        current = (
            self.as_edition(published_editions[-1]) if published_editions else self
        )
        storage.make_folders(
            spark, self.raw, self.review, self.bronze, current.silver, current.gold
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {{location}}",
            location=storage.qualify_path(spark, self.schema_location),
        )
        current.create_gold_table(spark)
        self._point(spark, self.gold_table, self.gold, current.gold)
        if published_editions and spark.catalog.tableExists(self.silver_table):
            self._point(spark, self.silver_table, self.silver, current.silver)
        if default_policies is not None:
            seed_policies(default_policies, self.policies)
        return current

    def create_gold_table(self, spark: SparkSession) -> None:
        columns_ddl = to_ddl({**GOLD_TABLE_SCHEMA, "submission_id": self.id_type})
        # Content keys make up half of Gold's size, and the default Parquet codec does not compress them.
        format_clause = (
            "parquet OPTIONS (compression 'zstd')"
            if self.table_format == "parquet"
            else self.table_format
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.gold_table} ({columns_ddl}) USING {format_clause} LOCATION {{folder}}",
            folder=storage.qualify_path(spark, self.gold),
        )

    @property
    def _published(self) -> str:
        return f"{self.editions}/published"

    def _point(
        self, spark: SparkSession, table: str, base_path: str, target_path: str
    ) -> None:
        """Set the location of `table` to `target_path`. Raise if another workspace in this schema owns it."""
        details = {
            row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
        }
        current_path, base_path, target_path, editions_path = (
            storage.qualify_path(spark, path)
            for path in (details["Location"], base_path, target_path, self.editions)
        )
        if current_path != base_path and not current_path.startswith(
            f"{editions_path}/"
        ):
            raise ValueError(
                f"{table} already lies at {details['Location']}; use another schema"
            )
        if current_path != target_path:
            spark.sql(
                f"ALTER TABLE {table} SET LOCATION {{folder}}", folder=target_path
            )
