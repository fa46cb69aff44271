"""Test idempotency, resumption and crash safety of batch loads, using synthetic alerts."""

import uuid
from datetime import timedelta
from unittest.mock import patch

import pytest

from tests.builders import (
    DEFAULT_ALERT,
    OTHER_CHANNEL,
    WATCHED_CHANNELS,
    make_alert,
    make_channels_df,
    make_df,
    make_ledger_df,
    message,
    make_messages_df,
    staged,
    trade,
)
from tests.stops import Stop, stop_before_publishing
from tradetape.errors import SettingsError
from tradetape.functions.times import to_naive_utc
from tradetape.ingest.backfill import (
    append_staged,
    backfill,
    backfill_older,
    get_saved_cursor,
)
from tradetape.ingest.loading import LoadReport, load_messages
from tradetape.ingest.recovery import replay_rejected
from tradetape.ingest.rules import BACKFILL_RULES, LIVE_RULES
from tradetape.schemas import STAGED_TRADES_SCHEMA
from tradetape.sources.ledger import Ledger
from tradetape.sources.versioned import VersionedTable

MALFORMED_ALERT = make_alert("+2.25", "1.2.3")


@pytest.fixture(scope="module")
def history(spark):
    messages = [
        message(1, DEFAULT_ALERT, DEFAULT_ALERT),
        message(2, MALFORMED_ALERT, DEFAULT_ALERT),
        message(3),
        *[message(4, DEFAULT_ALERT)] * 2,
        message(4, make_alert("alice", "edited"), ingest_seq=9),
        message(5, DEFAULT_ALERT, channel_id=OTHER_CHANNEL),
    ]
    return make_messages_df(spark, messages)


def read_message_ids(ledger: Ledger) -> list[int]:
    return sorted(row.message_id for row in ledger.read().collect())


def test_backfill_reports_all_outcomes_and_is_idempotent(spark, history, tmp_path):
    ledger = Ledger(spark, tmp_path / "ledger")
    outcomes_table = VersionedTable(spark, tmp_path / "log")
    report = backfill(
        history, make_channels_df(spark), ledger.path, outcomes_path=outcomes_table.path
    )
    skipped = {"malformed_number": 1, "no_embeds": 1}
    assert report == LoadReport(5, {"saved": 3, "duplicate": 2, **skipped})
    assert (
        dict(outcomes_table.read().groupBy("outcome").count().collect())
        == report.outcomes
    )
    assert outcomes_table.read().select("description").dropna().collect() == [
        (MALFORMED_ALERT,)
    ]

    rows = sorted(ledger.read().collect())
    assert len({uuid.UUID(row.id) for row in rows}) == 3
    assert {row.wallet_alias for row in rows} == {"alice"}
    rerun_report = backfill(history, make_channels_df(spark), ledger.path)
    assert rerun_report.outcomes == {"duplicate": 5, **skipped}
    assert sorted(ledger.read().collect()) == rows


def test_backfill_accepts_unwatched_channel_but_rejects_unknown_channel(
    spark, history, tmp_path
):
    with pytest.raises(SettingsError, match="Unknown channel: 404"):
        backfill(history, make_channels_df(spark), tmp_path, [OTHER_CHANNEL, 404])
    assert not list(tmp_path.iterdir())
    backfill(history, make_channels_df(spark), tmp_path, [OTHER_CHANNEL])
    assert read_message_ids(Ledger(spark, tmp_path)) == [5]


def test_cursor_is_committed_atomically_with_trades(spark, history, tmp_path):
    ledger = Ledger(spark, tmp_path)
    backfill_older(history, WATCHED_CHANNELS, ledger, down_to=3)
    with stop_before_publishing(ledger.path), pytest.raises(Stop):
        backfill_older(history, WATCHED_CHANNELS, ledger, down_to=2)
    assert (get_saved_cursor(ledger, WATCHED_CHANNELS), read_message_ids(ledger)) == (
        3,
        [4],
    )
    assert backfill_older(history, WATCHED_CHANNELS, ledger).report().messages_read == 2
    assert read_message_ids(ledger) == [1, 2, 4]


def test_concurrent_write_does_not_create_duplicates(spark, history, tmp_path):
    ledger = Ledger(spark, tmp_path)
    concurrent_df = make_ledger_df(spark, [trade("Rival", "X", "BUY", 1, message_id=2)])
    original_append = ledger.append

    def append_after_concurrent_write(*args):
        Ledger.from_rows(concurrent_df, tmp_path)
        return original_append(*args)

    with patch.object(ledger, "append", append_after_concurrent_write):
        load_result = load_messages(history, ledger, BACKFILL_RULES)
    assert read_message_ids(ledger) == [1, 2, 4, 5]
    assert sorted(row.message_id for row in load_result.added.collect()) == [1, 4, 5]


def test_direct_load_defaults_to_current_time_and_quarantines_raw_rejects_once(
    spark, tmp_path
):
    ledger = Ledger(spark, tmp_path / "ledger")
    quarantine_path = f"{tmp_path}/quarantine"
    rows = [
        staged(1, message_id=8, pnl="+-1"),
        staged(2, message_id=8),
        staged(3, message_id=8),
    ]
    for _ in range(2):
        append_staged(
            make_df(spark, rows, STAGED_TRADES_SCHEMA).drop("timestamp"),
            ledger,
            quarantine_path,
        )
    (stored,) = ledger.read().collect()
    assert timedelta(0) < to_naive_utc() - stored.timestamp < timedelta(minutes=10)
    (rejected,) = VersionedTable(spark, quarantine_path).read().collect()
    assert (rejected.stage_id, rejected.pnl, rejected.verdict) == (
        1,
        "+-1",
        "malformed_number",
    )


def test_replay_recovers_format_variants_once_and_skips_invalid_values(spark, tmp_path):
    format_variants = [
        ("\n", "\r\n"),
        ("[TX]", "🧾 [TX]"),
        ("SELL", "Sell"),
        ("1,234.5", "１,２３４.５"),
    ]
    messages = [
        *[
            message(message_id, make_alert(*variant))
            for message_id, variant in enumerate(format_variants, 1)
        ],
        message(5, "a transfer", DEFAULT_ALERT),
        message(6, MALFORMED_ALERT),
        message(7, make_alert(*format_variants[0]), DEFAULT_ALERT),
    ]
    ledger = Ledger(spark, tmp_path)
    outcomes_df = load_messages(
        make_messages_df(spark, messages), ledger, LIVE_RULES
    ).outcomes()
    assert [replay_rejected(outcomes_df, ledger).count() for _ in range(2)] == [5, 0]
    assert read_message_ids(ledger) == [1, 2, 3, 4, 5, 7]
    assert ledger.read().drop("id", "message_id").distinct().count() == 1
