"""Maintenance jobs that read a data directory and write to the shared scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetape.ingest.rules import extract_history_trades
from tradetape.reports.tokens import trades_with_scaled_cap
from tradetape.sources import tables
from tradetape.sources.scratch import copy_ledger
from tradetape.sources.versioned import VERSION, publish
from tradetape.upkeep import audit, repairs
from tradetape.workspace import new_scratch_path


def ledger_recent_scan(
    spark: SparkSession, data_dir: str, as_of: datetime = tables.AS_OF, days: int = 7
) -> DataFrame:
    """Write a date-partitioned copy of the ledger and read back only the trailing days."""
    return copy_ledger(spark, data_dir).read_trailing(days, as_of)


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all audit findings and count the rows and wallets that violate each ledger rule."""
    findings_df = audit.find_rule_violations(
        tables.wallet_transactions(spark, data_dir)
    )
    return audit.summarize_findings(
        publish(findings_df, new_scratch_path(spark, "findings"))
    )


def ledger_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger against trades rebuilt from the current message history."""
    history = tables.message_history(spark, data_dir)
    rebuilt_df = extract_history_trades(
        history, tables.get_watched_channels(spark, data_dir)
    )
    return audit.reconcile(tables.wallet_transactions(spark, data_dir), rebuilt_df)


def repeated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the ledger and return the duplicate trades."""
    ledger_df = tables.wallet_transactions(spark, data_dir)
    return repairs.copy_without_duplicates(ledger_df, new_scratch_path(spark, "ledger"))


def market_cap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scaled market caps from history and return the ledger with each row's change type."""
    ledger = copy_ledger(spark, data_dir)
    history = tables.message_history(spark, data_dir)
    trades = trades_with_scaled_cap(
        history, tables.get_watched_channels(spark, data_dir)
    )
    updated_df = repairs.repair_market_caps(ledger, trades).withColumn(
        "is_updated", F.lit(True)
    )
    latest_version = ledger.current()
    change_type = (
        F.when(F.col(VERSION) == latest_version.number, "inserted")
        .when(F.col("is_updated"), "updated")
        .otherwise("unchanged")
    )
    output_columns = (
        "message_id",
        "timestamp",
        "wallet_address",
        "amount_sol",
        "market_cap",
    )
    joined_df = ledger.read_versioned(latest_version).join(updated_df, "id", "left")
    return joined_df.select(*output_columns, change_type.alias("change"))
