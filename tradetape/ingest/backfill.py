"""Batch loads into the ledger. Each is idempotent and safe to interrupt at any point."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.errors import require_settings
from tradetape.functions.times import time_literal
from tradetape.ingest.loading import LoadResult, LoadReport, load_messages
from tradetape.ingest.rules import BACKFILL_RULES, IngestRules, filter_eligible_messages
from tradetape.ingest.validate import VALID, select_valid_trades, validate_trades
from tradetape.sources.json_export import import_export
from tradetape.sources.ledger import Ledger
from tradetape.sources.messages import Channel, select_channels
from tradetape.sources.versioned import VersionedTable, publish
from tradetape.workspace import materialize

LOG = logging.getLogger(__name__)

MIN_MESSAGE_ID = -(2**63)


def backfill(
    history: DataFrame,
    channels: DataFrame,
    ledger_path: str,
    channel_ids: Sequence[int] | None = None,
    outcomes_path: str | None = None,
    rules: IngestRules = BACKFILL_RULES,
) -> LoadReport:
    """Load the full history of the selected channels into the ledger.

    :param channels: the table of known channels.
    :param channel_ids: the channels to load; defaults to the watched channels. An unknown id
        raises an error before anything is written.
    :param outcomes_path: output path for the log of why each embed was saved or skipped.
    """
    require_settings(history=history, channels=channels, ledger_path=ledger_path)
    messages_df = filter_eligible_messages(
        history, select_channels(channels, channel_ids), rules
    )
    result = load_messages(
        messages_df, Ledger(history.sparkSession, ledger_path), rules
    )
    if outcomes_path:
        publish(result.outcomes(), outcomes_path)
    report = result.report()
    LOG.info("Backfill of %s: %s", ledger_path, report)
    return report


def backfill_older(
    history: DataFrame,
    channels: Sequence[Channel],
    ledger: Ledger,
    down_to: int = MIN_MESSAGE_ID,
) -> LoadResult:
    """Resume a newest-first backfill, loading ids below the saved cursor and at least ``down_to``.

    The new cursor is committed atomically with the trades, so it never advances past them.
    """
    cursor = get_saved_cursor(ledger, channels)
    page_df = filter_eligible_messages(history, channels, BACKFILL_RULES).filter(
        F.col("message_id") >= down_to
    )
    if cursor is not None:
        page_df = page_df.filter(F.col("message_id") < cursor)
        down_to = min(down_to, cursor)
    return load_messages(
        page_df, ledger, BACKFILL_RULES, notes={_cursor_key(channels): down_to}
    )


def get_saved_cursor(ledger: Ledger, channels: Sequence[Channel]) -> int | None:
    """Return the message id these channels are backfilled down to, or None before the first run."""
    return ledger.current().notes.get(_cursor_key(channels))


def backfill_export(
    lines_df: DataFrame, ledger: Ledger, messages_path: str, quarantine_path: str
) -> LoadResult:
    """Load all channels from a raw JSON Lines export, quarantining corrupt lines."""
    messages_df, _ = import_export(lines_df, messages_path, quarantine_path)
    return load_messages(messages_df, ledger, BACKFILL_RULES)


def validate_and_quarantine_staged(
    staged_df: DataFrame, quarantine_path: str
) -> DataFrame:
    """Validate staged trades and append rejected rows, with their raw values, to the quarantine.

    If the ``timestamp`` column is missing, it defaults to the current time. Rows already in the
    quarantine table are not appended again.
    """
    if "timestamp" not in staged_df.columns:
        staged_df = staged_df.withColumn("timestamp", time_literal())
    validated_df = materialize(validate_trades(staged_df))
    rejected_df = validated_df.filter(F.col("verdict") != VALID).drop("trade")
    quarantine = VersionedTable(staged_df.sparkSession, quarantine_path)
    base_version = quarantine.current()
    if base_version.number:
        existing_df = quarantine.read(base_version)
        join_conditions = [
            rejected_df[c].eqNullSafe(existing_df[c])
            for c in staged_df.columns
            if c != "timestamp"
        ]
        rejected_df = rejected_df.join(existing_df, join_conditions, "left_anti")
    quarantine.append(rejected_df, base=base_version)
    return validated_df


def append_staged(staged_df: DataFrame, ledger: Ledger, quarantine_path: str) -> int:
    """Insert the first valid staged trade per message and return the resulting ledger version."""
    validated_df = validate_and_quarantine_staged(staged_df, quarantine_path)
    return ledger.insert(select_valid_trades(validated_df, "stage_id"), ["stage_id"])


def _cursor_key(channels: Sequence[Channel]) -> str:
    return "cursor of " + ",".join(
        str(channel.channel_id) for channel in sorted(channels)
    )
