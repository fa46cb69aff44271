"""Streaming jobs that read a data directory and write to the shared scratch directory.

The input table is replayed as a stream. Each job stops after every batch and restarts from its
checkpoint for the next.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetape.ingest.loading import OUTCOME_COLUMNS
from tradetape.reports.wallets import strong_wallets
from tradetape.schemas import TRADE_COLUMNS
from tradetape.sources import tables
from tradetape.sources.ledger import Ledger
from tradetape.sources.replay import replay_in_order, replay_by_hash
from tradetape.sources.scratch import copy_ledger, create_empty_ledger, with_added_flag
from tradetape.sources.versioned import VersionedTable
from tradetape.streaming import listener
from tradetape.streaming.flips import LiveQuickFlips
from tradetape.streaming.positions import LiveOpenPositions
from tradetape.streaming.sessions import LiveSessions
from tradetape.streaming.totals import LiveBuyClusters, LiveScorecard, LiveTokenVolume
from tradetape.streaming.trailing import LiveTrailingReport
from tradetape.workspace import new_scratch_path


def live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after ingesting the live feed; ``added`` marks the new rows."""
    ledger = copy_ledger(spark, data_dir)
    _run_listener_to_completion(data_dir, ledger)
    return with_added_flag(ledger).select(*TRADE_COLUMNS, "added")


def live_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of why the listener saved or skipped each embed."""
    log = VersionedTable(spark, new_scratch_path(spark, "outcomes"))
    _run_listener_to_completion(
        data_dir, copy_ledger(spark, data_dir), listener.make_outcome_log_hook(log)
    )
    return log.read().select(OUTCOME_COLUMNS)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many times each ingested message was received and stored."""
    ledger = create_empty_ledger(spark)
    _run_listener_to_completion(data_dir, ledger)
    received = tables.live_messages(spark, data_dir).groupBy("message_id").count()
    stored = ledger.read().groupBy("message_id").count()
    return received.join(stored, "message_id").toDF(
        "message_id", "times_received", "times_stored"
    )


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingested trades by trade date, including arbitrarily late data."""
    ledger = create_empty_ledger(spark)
    _run_listener_to_completion(data_dir, ledger)
    by_day = ledger.read().groupBy("trade_date")
    return by_day.agg(
        F.count("*").alias("trades"), F.min("timestamp").alias("first_at")
    )


def stream_top_wallet_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each live buy by a wallet with a strong scorecard."""
    alerts = VersionedTable(spark, new_scratch_path(spark, "alerts"))
    top_wallets = strong_wallets(tables.wallet_transactions(spark, data_dir))
    _run_listener_to_completion(
        data_dir,
        copy_ledger(spark, data_dir),
        listener.make_buy_alert_hook(top_wallets, alerts),
    )
    return alerts.read()


def stream_token_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume per token by streaming from the ledger as the listener loads it."""
    ledger = create_empty_ledger(spark)
    volume = LiveTokenVolume(spark, new_scratch_path(spark, "volume"))
    checkpoint = new_scratch_path(spark, "checkpoint")
    for _ in _run_listener(data_dir, ledger):
        volume.follow(ledger.stream(), checkpoint, until_idle=True).awaitTermination()
    return volume.read()


def stream_wallet_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the wallet scorecard."""
    return _run_live_table(spark, data_dir, LiveScorecard)


def stream_trailing_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute trailing PnL and ROI as of the latest trade."""
    return _run_live_table(spark, data_dir, LiveTrailingReport)


def stream_open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each wallet's open positions."""
    return _run_live_table(spark, data_dir, LiveOpenPositions)


def stream_buy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a signal whenever three wallets buy the same token within minutes."""
    return _run_live_table(spark, data_dir, LiveBuyClusters)


def stream_quick_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hold times of tokens sold within five minutes of being bought."""
    return _run_live_table(spark, data_dir, LiveQuickFlips)


def stream_wallet_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sessionize each wallet's trades."""
    return _run_live_table(spark, data_dir, LiveSessions)


def _run_listener(
    data_dir: str, ledger: Ledger, *hooks: listener.PostLoadHook
) -> Iterator[None]:
    """Run the listener on the live feed, yielding after each batch."""
    spark = ledger.spark
    channels = tables.get_watched_channels(spark, data_dir)
    checkpoint = new_scratch_path(spark, "checkpoint")
    for stream in replay_in_order(tables.live_messages(spark, data_dir), "ingest_seq"):
        listener.listen(
            stream, channels, ledger.path, checkpoint, hooks, until_idle=True
        ).awaitTermination()
        yield


def _run_listener_to_completion(
    data_dir: str, ledger: Ledger, *hooks: listener.PostLoadHook
) -> None:
    list(_run_listener(data_dir, ledger, *hooks))


def _run_live_table(spark: SparkSession, data_dir: str, table_cls: type) -> DataFrame:
    table = table_cls(spark, new_scratch_path(spark, "table"))
    checkpoint = new_scratch_path(spark, "checkpoint")
    for stream in replay_by_hash(tables.wallet_transactions(spark, data_dir), "id"):
        table.follow(stream, checkpoint, until_idle=True).awaitTermination()
    return table.read()
