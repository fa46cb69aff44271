"""Ledger repairs: deduplicate trades and correct unscaled market caps."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.functions.times import SECOND, micros_to_interval, micros_between
from tradetape.functions.trades import POSITION_KEY, TRADE_SORT_KEY
from tradetape.operators.ordered import LAST, MAX, OrderedGroups, before, so_far
from tradetape.operators.skew import broadcast_if_small, lookup_join
from tradetape.sources.ledger import (
    STORED_LEDGER_SCHEMA,
    Ledger,
    compute_day_stats,
    spread_over_files,
)
from tradetape.sources.versioned import partition_of
from tradetape.workspace import materialize, row_count

DUPLICATE_TRADE_KEY = [*POSITION_KEY, "action", "amount_sol"]


def find_duplicate_trades(ledger_df: DataFrame, within_seconds: int = 10) -> DataFrame:
    """Return trades within ``within_seconds`` of a prior match, each linked to its chain's first trade."""
    event_time = F.col("timestamp")
    is_duplicate = event_time <= F.col("previous_at") + micros_to_interval(
        within_seconds * SECOND
    )
    original = F.when(is_duplicate, None).otherwise(F.struct("id", "timestamp"))
    return (
        OrderedGroups.of(
            ledger_df.select(*DUPLICATE_TRADE_KEY, *TRADE_SORT_KEY),
            DUPLICATE_TRADE_KEY,
            TRADE_SORT_KEY,
        )
        .scan(previous_at=before(MAX, event_time))
        .scan(original=so_far(LAST, original))
        .rows.filter(is_duplicate)
        .select(
            "id",
            F.col("original.id").alias("original_id"),
            *DUPLICATE_TRADE_KEY,
            micros_between(F.col("original.timestamp"), event_time).alias(
                "delay_micros"
            ),
        )
    )


def copy_without_duplicates(ledger_df: DataFrame, output_path: str) -> DataFrame:
    """Write a deduplicated ledger and return the duplicates from :func:`find_duplicate_trades`."""
    duplicates_df = materialize(find_duplicate_trades(ledger_df))
    Ledger.from_rows(
        ledger_df.join(broadcast_if_small(duplicates_df), "id", "left_anti"),
        output_path,
    )
    return duplicates_df


def repair_market_caps(ledger: Ledger, trades: DataFrame) -> DataFrame:
    """Update market caps to ``true_cap``, matching on ``message_id``, and insert missing trades.

    Only date partitions with changed rows are rewritten, and row ids are preserved. The update and
    the insert are each atomic and idempotent, so the job is safe to rerun after a failure.
    Returns the ``id`` of each updated row.
    """
    trades = materialize(trades)
    base = ledger.current()
    ledger_df = ledger.read(base)
    new_caps_df = trades.filter(F.col("true_cap").isNotNull()).select(
        "message_id", "true_cap"
    )
    message_trades_df = ledger_df.filter(F.col("message_id").isNotNull())
    old_caps_df = message_trades_df.select(
        "id", "message_id", "trade_date", "market_cap"
    )
    updates_df = materialize(
        lookup_join(
            old_caps_df, new_caps_df, "message_id", table_rows=row_count(trades)
        )
        .filter(~F.col("market_cap").eqNullSafe(F.col("true_cap")))
        .select("id", "trade_date", "true_cap")
    )
    affected_days = [
        day for (day,) in updates_df.select("trade_date").distinct().collect()
    ]
    if affected_days:
        affected_df = ledger_df.filter(F.col("trade_date").isin(affected_days))
        rows_per_day = {
            day: stats.rows for day, stats in compute_day_stats(affected_df).items()
        }
        repaired_df = (
            affected_df.join(
                broadcast_if_small(updates_df).drop("trade_date"), "id", "left"
            )
            .withColumn("market_cap", F.coalesce("true_cap", "market_cap"))
            .select(STORED_LEDGER_SCHEMA.names)
        )
        folders = [
            f
            for f in base.folders
            if date.fromisoformat(partition_of(f)) in rows_per_day
        ]
        ledger.rewrite(folders, spread_over_files(repaired_df, rows_per_day))
    ledger.insert(trades.withColumn("market_cap", F.col("true_cap")), ["timestamp"])
    return updates_df.select("id")
