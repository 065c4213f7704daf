"""Alert once when a policy's annual total of approved claims exceeds its coverage limit."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when, year

from claimledger.functions.money import MONEY_TYPE, round_to_cents
from claimledger.functions.times import to_utc_date
from claimledger.investigations.leads import get_payable_claims
from claimledger.operators.reconcile import adjudicate_flagged_claims
from claimledger.scale.keyed import skew_safe_join
from claimledger.scale.ordered import with_window_measures, running_sum
from claimledger.schemas import ARRIVAL_ORDER
from claimledger.session import materialize
from claimledger.streaming.batch_table import BatchTable, LiveTable
from claimledger.streaming.memory import resolve_duplicate_flags, add_first_seen_markers
from claimledger.streaming.running import start_batches

_ACCOUNT_KEYS = ["reference_no", "year"]


def watch_limits(
    claims: DataFrame,
    get_current_policies: Callable[[], DataFrame],
    folder: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Append an alert as soon as a claim takes a policy's annual total over its coverage limit.

    `claims` is a stream of keyed claims in arrival order. Each policy's annual balance is persisted
    across batches, with a flag indicating whether it has already triggered an alert.
    """
    balances_table = BatchTable(
        claims.sparkSession, f"{folder}/balances", _ACCOUNT_KEYS
    )
    alerts_table = BatchTable(claims.sparkSession, f"{folder}/table", merge_every=None)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        verdicts_df = adjudicate_flagged_claims(
            resolve_duplicate_flags(batch_df).filter(~col("is_duplicate")),
            get_current_policies(),
        )
        entry_cols = {
            "year": year(to_utc_date("ingested_time")),
            "claims": lit(1).cast("bigint"),
        }
        entries_df = get_payable_claims(verdicts_df).withColumns(entry_cols)
        if (
            balances_df := balances_table.read(
                batch_id, keys_of=batch_df.withColumns(entry_cols)
            )
        ) is not None:
            entries_df = _prepend_opening_balances(entries_df, balances_df)
        ledger_df = with_window_measures(
            entries_df,
            _ACCOUNT_KEYS,
            ARRIVAL_ORDER,
            claims_so_far=running_sum("claims"),
            amount_so_far=running_sum("amount"),
        )
        closing_df = materialize(_compute_closing_balances(ledger_df))
        alerts_table.commit(
            closing_df.filter("alerted").select(*_ACCOUNT_KEYS, "alert.*"), batch_id
        )
        balances_table.commit(closing_df.drop("alert"), batch_id)

    claim_cols = (
        "reference_no",
        "claimant_name",
        "claim_amount",
        "surrogate_key",
        "has_key",
    )
    marked_df = add_first_seen_markers(claims.select(*ARRIVAL_ORDER, *claim_cols)).drop(
        "surrogate_key"
    )
    return LiveTable(
        start_batches(
            marked_df, process_batch, f"{folder}/checkpoint", trigger_interval
        ),
        alerts_table,
    )


def _prepend_opening_balances(
    entries_df: DataFrame, balances_df: DataFrame
) -> DataFrame:
    """Prepend each account's opening balance to its entries, excluding accounts that have already alerted."""
    unalerted_df = skew_safe_join(
        entries_df,
        balances_df.filter("alerted").select(*_ACCOUNT_KEYS),
        _ACCOUNT_KEYS,
        "left_anti",
    )
    opening_df = balances_df.filter(~col("alerted")).drop("alerted")
    return unalerted_df.unionByName(opening_df, allowMissingColumns=True)


def _compute_closing_balances(ledger_df: DataFrame) -> DataFrame:
    exceeds_limit = col("amount_so_far") > round_to_cents("coverage_limit")
    alert = struct(
        "submission_id",
        "ingested_time",
        "claims_so_far",
        col("amount_so_far").cast("double").alias("amount_so_far"),
        "coverage_limit",
    )
    closing_df = ledger_df.groupBy(*_ACCOUNT_KEYS).agg(
        F.sum("claims").alias("claims"),
        F.sum("amount").cast(MONEY_TYPE).alias("amount"),
        min_by(alert, when(exceeds_limit, struct(*ARRIVAL_ORDER))).alias("alert"),
    )
    return closing_df.withColumn("alerted", col("alert").isNotNull())
