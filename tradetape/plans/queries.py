"""End-to-end queries over a data directory. Output is written to the shared scratch directory."""

from contextlib import suppress
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetape.errors import StorageError
from tradetape.operators.ordered import with_row_number
from tradetape.plans.application import Settings, publish_reports, run_application
from tradetape.reports.wallets import HORIZON_DAYS
from tradetape.sources import tables
from tradetape.sources.ledger import Ledger
from tradetape.sources.replay import replay_in_order
from tradetape.sources.scratch import copy_ledger, create_empty_ledger
from tradetape.sources.versioned import VersionedTable
from tradetape.workspace import new_scratch_path

RANKING_METRICS = {
    "wallet_scorecard": "roi_percentage",
    "trailing_pnl": f"pnl_{max(HORIZON_DAYS)}d",
    "trailing_roi": f"roi_{max(HORIZON_DAYS)}d",
}


def alerts_to_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = tables.AS_OF
) -> DataFrame:
    """Build a ledger from historical and live messages, and join the three reports by wallet."""
    root = new_scratch_path(spark, "application")
    settings = Settings(
        f"{root}/ledger", f"{root}/checkpoint", f"{root}/reports", as_of=as_of
    )
    reports = run_application(
        tables.message_history(spark, data_dir),
        replay_in_order(tables.live_messages(spark, data_dir), "ingest_seq"),
        tables.channels(spark, data_dir),
        settings,
    )
    report_cols = {
        "wallet_scorecard": [
            "total_sells",
            "win_rate",
            "total_sol_gain",
            "roi_percentage",
        ],
        "trailing_pnl": [f"pnl_{days}d" for days in HORIZON_DAYS],
        "trailing_roi": [f"roi_{days}d" for days in HORIZON_DAYS],
    }
    trades_by_wallet = (
        Ledger(spark, settings.ledger_path).read().groupBy("wallet_address")
    )
    wallets = reports["trailing_pnl"].select("wallet_address", "wallet_alias")
    wallets = wallets.join(
        trades_by_wallet.agg(F.count("*").alias("trades")), "wallet_address"
    )
    for name, columns in report_cols.items():
        metrics = reports[name].select("wallet_address", *columns)
        wallets = wallets.join(metrics, "wallet_address", "left")
    return wallets


def publish_sorted_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = tables.AS_OF
) -> DataFrame:
    """Publish the three reports and read them back after a rerun on a missing ledger fails."""
    reports_path = new_scratch_path(spark, "reports")
    publish_reports(copy_ledger(spark, data_dir), reports_path, as_of)
    with suppress(StorageError):
        publish_reports(create_empty_ledger(spark), reports_path, as_of)
    published = [
        VersionedTable(spark, f"{reports_path}/{name}")
        .read()
        .select(
            F.lit(name).alias("report"),
            "wallet_address",
            "wallet_alias",
            F.col(metric).alias("metric"),
            "sort_position",
            F.struct("_metadata.file_name", "_metadata.row_index").alias("place"),
        )
        for name, metric in RANKING_METRICS.items()
    ]
    combined = reduce(DataFrame.union, published)
    return with_row_number(
        combined, "stored_position", [F.col("place")], ["report"]
    ).drop("place")
