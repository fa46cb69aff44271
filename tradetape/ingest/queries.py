"""Ingest jobs that run on a data directory and write to the shared scratch directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetape.functions.times import to_utc_ntz
from tradetape.ingest import backfill as loads
from tradetape.ingest import blind_spots, extract, feed_health, layouts, recovery
from tradetape.ingest.loading import (
    OUTCOME_COLUMNS,
    validate_and_materialize,
    load_messages,
    build_outcome_log,
)
from tradetape.ingest.rules import (
    BACKFILL_RULES,
    LIVE_RULES,
    filter_eligible_messages,
    select_first_valid_trades,
)
from tradetape.schemas import NUMBER_TYPES, TRADE_COLUMNS
from tradetape.sources import tables
from tradetape.sources.json_export import ID_FIELDS, import_export
from tradetape.sources.ledger import filter_new_messages
from tradetape.sources.messages import filter_by_channels
from tradetape.sources.scratch import copy_ledger, create_empty_ledger, with_added_flag
from tradetape.sources.versioned import VERSION, publish
from tradetape.workspace import new_scratch_path

FIRST_RUN_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


def extract_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a candidate trade from every embed in the message history."""
    return extract.extract_trades(tables.message_history(spark, data_dir))


def validate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged trades, returning each verdict and the typed values of valid rows."""
    staged = tables.staged_trades(spark, data_dir)
    validated = loads.validate_and_quarantine_staged(
        staged, new_scratch_path(spark, "quarantine")
    )
    typed_columns = [f"trade.{name}" for name in ("ticker", *NUMBER_TYPES)]
    return validated.select("stage_id", "verdict", "missing_fields", *typed_columns)


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the watched channels and return the ledger; ``added`` flags the new rows."""
    ledger = copy_ledger(spark, data_dir)
    history = tables.message_history(spark, data_dir)
    loads.backfill(history, tables.channels(spark, data_dir), ledger.path)
    return with_added_flag(ledger).select(*TRADE_COLUMNS, "added")


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a ledger newest first in two runs, the second resuming from the saved cursor."""
    history = tables.message_history(spark, data_dir)
    channels = tables.get_watched_channels(spark, data_dir)
    ledger = create_empty_ledger(spark)
    recent = filter_by_channels(history, channels).filter(
        F.col("created_at") >= FIRST_RUN_CUTOFF
    )
    cursor = recent.agg(F.min("message_id")).first()[0]
    if cursor is not None:
        loads.backfill_older(history, channels, ledger, down_to=cursor)
    first_run_version = ledger.current().number
    loads.backfill_older(history, channels, ledger)
    load_messages(
        filter_eligible_messages(history, channels, BACKFILL_RULES),
        ledger,
        BACKFILL_RULES,
    )
    load_run = F.col(VERSION) - first_run_version + 1
    return ledger.read_versioned().select(*TRADE_COLUMNS, load_run.alias("load_run"))


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the JSON export into a typed message, or flag it as corrupt."""
    messages, corrupt = import_export(
        tables.message_lines(spark, data_dir),
        new_scratch_path(spark, "messages"),
        new_scratch_path(spark, "quarantine"),
    )
    parsed_rows = messages.select(
        F.col("ingest_seq").alias("line_id"),
        F.lit("ok").alias("status"),
        *ID_FIELDS,
        to_utc_ntz(F.col("created_at")).alias("created_at"),
        F.coalesce(F.array_size("embeds"), F.lit(0)).alias("embed_count"),
        F.get("embeds.description", 0).alias("first_description"),
    )
    corrupt_rows = corrupt.select("line_id", F.lit("corrupt").alias("status"))
    return parsed_rows.unionByName(corrupt_rows, allowMissingColumns=True)


def json_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ledger from the JSON export alone, with the source ``line_id`` of each trade."""
    result = loads.backfill_export(
        tables.message_lines(spark, data_dir),
        create_empty_ledger(spark),
        new_scratch_path(spark, "messages"),
        new_scratch_path(spark, "quarantine"),
    )
    line_ids = select_first_valid_trades(result.judged).select(
        "message_id", F.col("ingest_seq").alias("line_id")
    )
    return (
        result.ledger.read()
        .join(line_ids, "message_id")
        .select(*TRADE_COLUMNS, "line_id")
    )


def ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new, valid staged trades and return the ledger; ``added`` flags the new rows."""
    ledger = copy_ledger(spark, data_dir)
    staged = tables.staged_trades(spark, data_dir)
    loads.append_staged(staged, ledger, new_scratch_path(spark, "quarantine"))
    return with_added_flag(ledger).select(*TRADE_COLUMNS, "trade_date", "added")


def merge_history_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the live feed and then the history into one ledger, with first-write-wins semantics."""
    channels = tables.get_watched_channels(spark, data_dir)
    ledger = create_empty_ledger(spark)
    live = filter_eligible_messages(
        tables.live_messages(spark, data_dir), channels, LIVE_RULES
    )
    history = filter_eligible_messages(
        tables.message_history(spark, data_dir), channels, BACKFILL_RULES
    )
    live_result = load_messages(live, ledger, LIVE_RULES)
    load_messages(history, ledger, BACKFILL_RULES)
    source = F.when(F.col(VERSION) == live_result.version, "live").otherwise("history")
    return ledger.read_versioned().select(*TRADE_COLUMNS, source.alias("source"))


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the outcome log of why a backfill saves or skips each embed."""
    channels = tables.get_watched_channels(spark, data_dir)
    history = filter_eligible_messages(
        tables.message_history(spark, data_dir), channels, BACKFILL_RULES
    )
    validated = validate_and_materialize(history, BACKFILL_RULES)
    saved = filter_new_messages(
        select_first_valid_trades(validated),
        tables.wallet_transactions(spark, data_dir),
    )
    outcome_log = publish(
        build_outcome_log(validated, saved), new_scratch_path(spark, "outcomes")
    )
    return outcome_log.select(OUTCOME_COLUMNS)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and embeds per channel in the history and the live feed."""
    sources = {
        "history": tables.message_history(spark, data_dir),
        "live": tables.live_messages(spark, data_dir),
    }
    return feed_health.ingest_counts(sources, tables.channels(spark, data_dir))


def field_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily extraction rate of each alert field in the message history."""
    return feed_health.field_coverage_daily(tables.message_history(spark, data_dir))


def listener_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of messages in the watched channels that the listener missed."""
    return feed_health.listener_gaps(
        tables.message_history(spark, data_dir),
        tables.live_messages(spark, data_dir),
        tables.get_watched_channels(spark, data_dir),
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late arrivals and redeliveries in the live feed."""
    return feed_health.delivery_lateness(tables.live_messages(spark, data_dir))


def ingest_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the live messages that a backfill would store differently from the listener."""
    live = tables.live_messages(spark, data_dir)
    return blind_spots.ingest_mode_diff(
        live, tables.get_watched_channels(spark, data_dir)
    )


def unread_pnl_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per wallet, the reported profit and loss that extraction misses."""
    history = tables.message_history(spark, data_dir)
    return blind_spots.unread_pnl_recovery(
        history, tables.get_watched_channels(spark, data_dir)
    )


def misread_sells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per wallet, the sells misclassified as buys because their text contains BUY."""
    history = tables.message_history(spark, data_dir)
    return blind_spots.misread_sells(
        history, tables.get_watched_channels(spark, data_dir)
    )


def lost_embed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trades that are dropped because the ledger stores only one per message."""
    history = tables.message_history(spark, data_dir)
    return blind_spots.lost_embed_trades(
        history, tables.get_watched_channels(spark, data_dir)
    )


def alert_layout_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the layouts of rejected alerts across the history and the live feed."""
    history = tables.message_history(spark, data_dir)
    return layouts.summarize_alert_layouts(
        history.unionByName(tables.live_messages(spark, data_dir))
    )


def rejected_alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades that a backfill rejects but a replay of its outcome log recovers."""
    channels = tables.get_watched_channels(spark, data_dir)
    history = filter_eligible_messages(
        tables.message_history(spark, data_dir), channels, BACKFILL_RULES
    )
    result = load_messages(history, create_empty_ledger(spark), BACKFILL_RULES)
    outcome_log = publish(result.outcomes(), new_scratch_path(spark, "outcomes"))
    return recovery.replay_rejected(outcome_log, result.ledger).select(*TRADE_COLUMNS)
