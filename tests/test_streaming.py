"""Tests that streaming results are unaffected by batch boundaries, crashes and replays. Alerts are synthetic."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    DEFAULT_ALERT,
    CHANNEL,
    START_TIME,
    WALLET,
    WATCHED_CHANNELS,
    make_alert,
    make_df,
    write_landing_file,
    make_ledger_df,
    message,
    trade,
    fill_missing_ids,
)
from tests.compare import assert_matches_sql
from tests.reads import track_checkpoint_reads, rows_read
from tests.stops import Stop, stop_after_writes
from tradetape.errors import SettingsError
from tradetape.schemas import LEDGER_SCHEMA, MESSAGES_SCHEMA
from tradetape.sources.keyed import KeyedTable
from tradetape.sources.ledger import Ledger
from tradetape.sources.messages import Channel, stream_messages
from tradetape.sources.versioned import BatchId, VersionedTable
from tradetape.sql_specs import load_sql_spec
from tradetape.streaming import flips
from tradetape.streaming.day_log import (
    DayLog,
    collect_distinct_days,
    collect_covered_days,
    days_between,
)
from tradetape.streaming.flips import LiveQuickFlips
from tradetape.streaming.listener import (
    make_buy_alert_hook,
    listen,
    make_outcome_log_hook,
)
from tradetape.streaming.positions import LiveOpenPositions
from tradetape.streaming.sessions import LiveSessions
from tradetape.streaming.totals import LiveBuyClusters, LiveScorecard, LiveTokenVolume
from tradetape.streaming.trailing import LiveTrailingReport
from tradetape.upkeep.compaction import compact
from tradetape.workspace import materialize

MINUTE, DAY = 60, 24 * 3600

# (live table class, name of the SQL spec for its expected result, writes per micro-batch)
LIVE_TABLES = [
    (LiveScorecard, "stream_wallet_scorecard", 1),
    (LiveBuyClusters, "stream_buy_clusters", 1),
    (LiveQuickFlips, "stream_quick_flips", 2),
    (LiveTrailingReport, "stream_trailing_pnl", 2),
    (LiveOpenPositions, "stream_open_positions", 2),
    (LiveSessions, "stream_wallet_sessions", 2),
]


@pytest.fixture(autouse=True)
def fold_early(monkeypatch):
    """Lower the compaction thresholds so that a few batches behave like a long-running stream."""
    monkeypatch.setattr(VersionedTable, "MAX_APPENDS", 2)
    monkeypatch.setattr(KeyedTable, "MAX_CHANGES", 2)


def expect_stream_failure():
    return pytest.raises(StreamingQueryException, match="Stop")


@pytest.mark.parametrize(
    "live_table, name, writes", LIVE_TABLES, ids=[t[1] for t in LIVE_TABLES]
)
def test_ordered_batches_match_sql_spec_with_crash_after_each_write(
    spark, awkward_dir, tmp_path, live_table, name, writes
):
    rows = sorted(
        generate_edge_case_tables()["wallet_transactions"],
        key=lambda row: row["timestamp"],
    )
    table = live_table(spark, f"{tmp_path}/table")

    def run_stream() -> None:
        stream_df = spark.readStream.schema(LEDGER_SCHEMA).parquet(f"{tmp_path}/feed")
        table.follow(
            stream_df, f"{tmp_path}/checkpoint", until_idle=True
        ).awaitTermination()

    for batch, writes_before_crash in (
        (rows[:200], None),
        (rows[200:450], 1),
        (rows[450:], writes),
    ):
        write_landing_file(tmp_path / "feed", batch, LEDGER_SCHEMA)
        if writes_before_crash:
            with stop_after_writes(writes_before_crash), expect_stream_failure():
                run_stream()
        run_stream()
    assert_matches_sql(table.read(), awkward_dir, load_sql_spec(name))


def test_ledger_log_and_alerts_are_consistent_after_crash_recovery(spark, tmp_path):
    ledger = Ledger(spark, tmp_path / "ledger")
    log_table, alerts_table = (
        VersionedTable(spark, tmp_path / name) for name in ("log", "alerts")
    )
    top_wallets_df = spark.createDataFrame(
        [{"wallet_address": WALLET, "total_sells": 10, "win_rate": 60}]
    )
    buy_alert = make_alert("SELL", "BUY")
    a_year_ago = datetime(2023, 1, 10, tzinfo=UTC)
    batches = [
        [message(1, buy_alert)],
        [
            message(1, make_alert("alice", "edited"), ingest_seq=2),
            message(3, DEFAULT_ALERT),
        ],
        [message(4, buy_alert, created_at=a_year_ago)],
    ]

    def run_stream() -> None:
        stream_df = stream_messages(spark, f"{tmp_path}/feed")
        hooks = [
            make_outcome_log_hook(log_table),
            make_buy_alert_hook(top_wallets_df, alerts_table),
        ]
        query = listen(
            stream_df,
            WATCHED_CHANNELS,
            ledger.path,
            f"{tmp_path}/checkpoint",
            hooks,
            True,
        )
        query.awaitTermination()

    for writes_before_crash, batch in enumerate(batches, 1):
        write_landing_file(tmp_path / "feed", batch, MESSAGES_SCHEMA)
        make_buy_alert_hook(top_wallets_df, alerts_table)
        with stop_after_writes(writes_before_crash), expect_stream_failure():
            run_stream()
        run_stream()
    write_landing_file(tmp_path / "feed", batches[0] + batches[1], MESSAGES_SCHEMA)
    run_stream()

    ledger_rows = (
        ledger.read().select("message_id", "wallet_alias", "trade_date").collect()
    )
    today = START_TIME.date()
    last_year = date(2023, 1, 10)
    assert sorted(ledger_rows) == [
        (1, "alice", today),
        (3, "alice", today),
        (4, "alice", last_year),
    ]
    outcomes = sorted(log_table.read().select("ingest_seq", "outcome").collect())
    assert outcomes == [(1, "saved"), (2, "duplicate"), (3, "saved"), (4, "saved")]
    assert sorted(row.message_id for row in alerts_table.read().collect()) == [1, 4]


def test_listener_rejects_missing_settings(spark, tmp_path):
    stream_df = stream_messages(spark, str(tmp_path))
    with pytest.raises(SettingsError, match="ledger_path, checkpoint"):
        listen(stream_df, WATCHED_CHANNELS, " ", None)
    with pytest.raises(SettingsError, match="listener_id"):
        listen(
            stream_df,
            [Channel(CHANNEL)],
            f"{tmp_path}/ledger",
            f"{tmp_path}/checkpoint",
        )


def test_ledger_stream_does_not_reprocess_compacted_rows(spark, tmp_path):
    ledger = Ledger(spark, tmp_path / "ledger")
    clusters = LiveBuyClusters(spark, tmp_path / "out")

    def load_buys_and_read_clusters(*wallets: str) -> list[tuple]:
        ledger.load(
            make_ledger_df(spark, [trade(wallet, "X", "BUY", 1) for wallet in wallets])
        )
        compact(ledger)
        clusters.follow(
            ledger.stream(), tmp_path / "progress", until_idle=True
        ).awaitTermination()
        return clusters.read().select("buyers", "buys").collect()

    assert load_buys_and_read_clusters("A", "A", "B") == []
    assert load_buys_and_read_clusters("C") == [(3, 4)] * 2
    assert load_buys_and_read_clusters("A", "D") == [(4, 6)] * 2


def make_batch_updater(spark, table):
    """Return a function that applies a batch of trades to the table and returns its sorted rows."""
    batch_numbers = iter(range(100))

    def update(*trades: dict) -> list:
        table.update(
            make_ledger_df(spark, list(trades)), BatchId("test", next(batch_numbers))
        )
        return sorted(table.read().collect())

    return update


def test_late_trade_merges_two_sessions(spark, tmp_path):
    update = make_batch_updater(spark, LiveSessions(spark, tmp_path))
    assert (
        len(update(trade("A", "X", "BUY", 1), trade("A", "X", "SELL", 3, 60 * MINUTE)))
        == 2
    )
    (session,) = update(trade("A", "Y", "BUY", 1, 30 * MINUTE))
    assert session == ("A", START_TIME, START_TIME.replace(hour=1), 3, 2, 1)


@pytest.mark.parametrize("wallets", ["A", "ABCD"], ids=["broadcast", "salted"])
def test_batch_reads_stored_sessions_and_visits_once(
    spark, tmp_path, everything_is_hot, wallets
):
    update = make_batch_updater(spark, LiveSessions(spark, tmp_path))
    hot_wallet_trades = [trade("A", f"T{n}", "BUY", 1, n) for n in range(20)]
    update(*hot_wallet_trades, *[trade(wallet, "X", "BUY", 1) for wallet in "BCD"])
    later_trades = [
        trade(wallet, "T0", "SELL", 2, n * MINUTE)
        for wallet in wallets
        for n in (1, 2, 3)
    ]
    with rows_read(spark, KeyedTable, "changes") as session_reads:
        with rows_read(spark, DayLog, "read") as visit_reads:
            sessions = update(*later_trades)
    assert sessions[0] == ("A", START_TIME, START_TIME.replace(minute=3), 23, 20, -14)
    # The final table read scans the four existing rows again, plus the new ones.
    assert (session_reads.value, visit_reads.value) == (4 + 4 + len(wallets), 19)


def test_single_token_sessions_read_no_visits(spark, tmp_path):
    update = make_batch_updater(spark, LiveSessions(spark, tmp_path))
    update(trade("A", "X", "BUY", 1), trade("B", "X", "BUY", 1))
    with rows_read(spark, DayLog, "read") as visit_reads:
        sessions = update(
            trade("A", "X", "BUY", 1, MINUTE), trade("B", "Y", "BUY", 1, MINUTE)
        )
    assert [session.contracts for session in sessions] == [1, 2]
    assert visit_reads.value == 0


def test_tokens_are_counted_once_when_session_first_token_changes(
    spark, tmp_path, everything_is_hot
):
    table = LiveSessions(spark, tmp_path)

    def update(batch_number: int, *buys: tuple) -> None:
        rows = [
            trade("A", "X", "BUY", 1, n * MINUTE, contract_address=token)
            for token, n in buys
        ]
        table.update(
            make_df(spark, fill_missing_ids(rows), LEDGER_SCHEMA.toNullable()),
            BatchId("test", batch_number),
        )

    update(0, ("X", 10), ("Y", 60), (None, 110), ("W", 110))
    bridging_buys = [("Z", 0), ("Z", 35), ("Z", 85)]
    with stop_after_writes(1), pytest.raises(Stop):
        update(1, *bridging_buys)
    update(1, *bridging_buys)
    update(2, ("V", 0), ("Y", 5))
    assert table.read().select("trades", "contracts").collect() == [(9, 5)]


def test_legacy_sessions_without_first_token_can_be_updated(spark, tmp_path):
    time_exprs = {"session_start": "timestamp", "session_end": "timestamp"}
    day_expr = "date(timestamp)"
    total_exprs = {
        "trades": "1L",
        "contracts": "1L",
        "net_sol": "CAST(-1 AS decimal(38,6))",
    }
    column_exprs = (
        time_exprs
        | total_exprs
        | {"first_day": day_expr, "last_day": day_expr, "removed": "false"}
    )
    buy_df = make_ledger_df(spark, [trade("A", "X", "BUY", 1)]).withColumn(
        "start", F.col("timestamp")
    )
    session_df = buy_df.selectExpr(
        "wallet_address", *[f"{expr} AS {name}" for name, expr in column_exprs.items()]
    )
    VersionedTable(spark, tmp_path / "sessions").append(session_df)
    visits_schema = (
        "wallet_address string, contract_address string, start timestamp_ntz"
    )
    DayLog(spark, tmp_path / "visits", visits_schema, "start").append(
        buy_df, BatchId("earlier")
    )
    table = LiveSessions(spark, tmp_path)
    assert table.read().collect() == [("A", START_TIME, START_TIME, 1, 1, -1)]
    assert make_batch_updater(spark, table)(trade("A", "Y", "BUY", 1)) == [
        ("A", START_TIME, START_TIME, 2, 2, -2)
    ]


def test_session_update_collects_days_without_extra_scan(spark, tmp_path):
    update = make_batch_updater(spark, LiveSessions(spark, tmp_path))
    update(trade("A", "X", "BUY", 1))
    with track_checkpoint_reads(spark) as checkpoint_reads:
        (session,) = update(trade("A", "X", "SELL", 3, MINUTE))
    assert session == ("A", START_TIME, START_TIME.replace(minute=1), 2, 1, 2)
    # Reads: the trade and the stored session twice, the two session fragments once,
    # and the one partial aggregate three times.
    assert checkpoint_reads.value <= 2 * 2 + 2 + 3


def test_unaffected_sessions_are_not_reaggregated(spark, tmp_path):
    update = make_batch_updater(spark, LiveSessions(spark, tmp_path))
    update(*[trade("A", "X", "BUY", 1, hour * 60 * MINUTE) for hour in range(5)])
    with track_checkpoint_reads(spark) as checkpoint_reads:
        sessions = update(
            trade("A", "X", "BUY", 1, 30 * MINUTE - 1), trade("A", "X", "BUY", 1, DAY)
        )
    assert [session.trades for session in sessions] == [2, 1, 1, 1, 1, 1]
    # Reads: two trades and five sessions twice, the seven session fragments once,
    # and only two partial aggregates three times.
    assert checkpoint_reads.value <= 7 * 2 + 7 + 2 * 3


@pytest.mark.parametrize(
    "spans, days",
    [
        ([], []),
        ([(None, None)], []),
        ([(9, 9), (1, 3), (1, 3), (3, 4), (None, None), (6, None)], [1, 2, 3, 4, 9]),
    ],
    ids=["empty", "only nulls", "repeats and nulls"],
)
def test_days_observed_during_materialization_match_full_scan(spark, spans, days):
    intervals = [
        [day and datetime(2024, 1, day, 23, 59) for day in span] for span in spans
    ]
    intervals_df = spark.createDataFrame(
        intervals, "start timestamp_ntz, end timestamp_ntz"
    )
    bounds = (F.col("start"), F.col("end"))
    expected = [date(2024, 1, day) for day in days]
    assert (
        collect_distinct_days(
            materialize(intervals_df, days=collect_covered_days(*bounds))
        )
        == expected
    )
    assert collect_distinct_days(intervals_df, days_between(*bounds)) == expected


def test_only_sessions_with_new_trades_are_rewritten(spark, tmp_path):
    update = make_batch_updater(spark, LiveSessions(spark, tmp_path))
    update(*[trade("A", "X", "BUY", 1, hour * 60 * MINUTE) for hour in range(5)])
    sessions = update(
        trade("A", "Y", "BUY", 1, MINUTE), trade("A", "Y", "BUY", 1, 241 * MINUTE)
    )
    assert [session.trades for session in sessions] == [2, 1, 1, 1, 2]
    assert VersionedTable(spark, tmp_path / "sessions").read_added(2).count() == 2


def test_overnight_session_does_not_affect_next_day_of_other_wallets(spark, tmp_path):
    update = make_batch_updater(spark, LiveSessions(spark, tmp_path))
    noon = DAY / 2
    overnight_trades = [
        trade("B", "X", "BUY", 1, DAY + n * 20 * MINUTE) for n in range(-3, 2)
    ]
    sessions_before = update(
        *[trade("A", "X", "BUY", 1, noon + n * DAY) for n in (0, 1, 4)],
        *overnight_trades,
    )
    later_trades = [trade("A", "X", "BUY", 1, noon + n * DAY + 1) for n in (0, 4)]
    sessions_after = update(*later_trades, trade("B", "X", "BUY", 1, DAY - 70 * MINUTE))
    assert sessions_after[1] == sessions_before[1]
    assert [session.trades for session in sessions_after] == [2, 1, 2, 6]


def test_sessions_handle_null_keys_and_duplicate_ids(
    spark, tmp_path, everything_is_hot
):
    table = LiveSessions(spark, tmp_path)
    nullable_schema = LEDGER_SCHEMA.toNullable()
    row = trade("A", "X", "BUY", 1, id="twice")
    rows_with_nulls = [
        row | {name: None}
        for name in ("wallet_address", "contract_address", "timestamp")
    ]
    other_wallet_rows = [trade(wallet, "X", "SELL", 1, id=None) for wallet in "BCD"]
    for batch_number, rows in enumerate(
        [[row, row, *rows_with_nulls], [], [row, *rows_with_nulls, *other_wallet_rows]]
    ):
        table.update(
            make_df(spark, rows, nullable_schema), BatchId("test", batch_number)
        )
    assert set(table.read().collect()) == {
        ("A", START_TIME, START_TIME, 5, 1, -5),
        ("A", None, None, 1, 1, -1),
        (None, START_TIME, START_TIME, 1, 1, -1),
        *[(wallet, START_TIME, START_TIME, 1, 1, 1) for wallet in "BCD"],
    }


def test_flip_across_week_boundary_is_detected_in_either_arrival_order(spark, tmp_path):
    update = make_batch_updater(spark, LiveQuickFlips(spark, tmp_path))
    monday = 5 * DAY
    buys = [trade(wallet, "X", "BUY", 1, monday - 100) for wallet in "AB"]
    sells = [trade(wallet, "X", "SELL", 2, monday + 200) for wallet in "AB"]
    assert update(buys[0], sells[1]) == []
    assert [flip.hold_time_seconds for flip in update(sells[0])] == [300]
    assert [flip.hold_time_seconds for flip in update(buys[1])] == [300, 300]


def test_trades_without_new_match_are_filtered_before_flip_join(
    spark, tmp_path, monkeypatch
):
    join_input_counts = []
    original_band_join = flips.band_join

    def band_join_spy(buys_df, sells_df, *args):
        join_input_counts.append(buys_df.count() + sells_df.count())
        return original_band_join(buys_df, sells_df, *args)

    monkeypatch.setattr(flips, "band_join", band_join_spy)
    update = make_batch_updater(spark, LiveQuickFlips(spark, tmp_path))
    buys = [trade(f"W{n}", "X", "BUY", 1, 299) for n in range(300)]
    slow_sells = [trade(f"W{n}", "X", "SELL", 2, 60 * MINUTE) for n in range(300)]
    assert len(update(*buys, trade("W0", "X", "SELL", 2, 300))) == 1
    detected_flips = update(*slow_sells, trade("W1", "X", "SELL", 2, 599))
    assert sorted(flip.hold_time_seconds for flip in detected_flips) == [1, 300]
    assert sum(join_input_counts) <= 30


def follower(spark, table, base_dir):
    """Like :func:`make_batch_updater`, but runs a streaming query, for tables with streaming state."""

    def update(*trades: dict) -> list:
        write_landing_file(
            base_dir / "feed",
            fill_missing_ids(list(trades)),
            LEDGER_SCHEMA.toNullable(),
        )
        stream_df = spark.readStream.schema(LEDGER_SCHEMA).parquet(f"{base_dir}/feed")
        table.follow(
            stream_df, f"{base_dir}/checkpoint", until_idle=True
        ).awaitTermination()
        return sorted(table.read().collect())

    return update


def test_hourly_volume_counts_replayed_batch_once(spark, tmp_path):
    update = follower(spark, LiveTokenVolume(spark, tmp_path / "table"), tmp_path)
    update(trade("A", "X", "BUY", 1), trade("A", "X", "SELL", 4, 60 * MINUTE))
    with stop_after_writes(1), expect_stream_failure():
        update(
            trade("A", "X", "SELL", 2, 60 * MINUTE - 1e-6), trade("B", "X", "BUY", 0.5)
        )
    assert update() == [
        ("X", START_TIME, 2, 1, 1.5, 2, 2),
        ("X", START_TIME.replace(hour=1), 0, 1, 0, 4, 1),
    ]


@pytest.mark.parametrize(
    "live_table", [LiveOpenPositions, LiveSessions, LiveQuickFlips]
)
def test_row_arriving_a_year_late_does_not_scan_intervening_partitions(
    spark, tmp_path, monkeypatch, live_table
):
    update = follower(spark, live_table(spark, tmp_path / "table"), tmp_path)
    noon, year = DAY / 2, 365 * DAY
    update(*[trade("A", f"T{n}", "BUY", 1, noon + n * year / 5) for n in range(6)])
    scanned_days, original_read = [], DayLog.read
    monkeypatch.setattr(
        DayLog,
        "read",
        lambda log, days: scanned_days.extend(days) or original_read(log, days),
    )
    update(
        trade("A", "T0", "SELL", 1, noon - 1, sold_percent=100),
        trade("A", "T5", "SELL", 1, noon + year - 1, sold_percent=100),
    )
    assert scanned_days == [START_TIME.date(), date(2025, 1, 9)]


def test_new_stream_starts_from_current_ledger_snapshot(spark, tmp_path):
    ledger = Ledger(spark, tmp_path / "ledger")
    volume = LiveTokenVolume(spark, tmp_path / "out")

    def load_and_count_buys(*wallets: str) -> int:
        for wallet in wallets:
            ledger.load(make_ledger_df(spark, [trade(wallet, "X", "BUY", 1)]))
        compact(ledger)
        # Truncate the files to simulate a retention job deleting superseded folders.
        for folder in ledger.superseded_folders()[:2]:
            for file in Path(folder).glob("*.parquet"):
                file.write_bytes(b"")
        checkpoint_dir = f"{tmp_path}/progress"
        volume.follow(
            ledger.stream_for(checkpoint_dir), checkpoint_dir, until_idle=True
        ).awaitTermination()
        return volume.read().first().buys

    assert (load_and_count_buys("A", "B", "C"), load_and_count_buys("D")) == (3, 4)


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_edit_with_null_ingest_seq_is_not_dropped_as_duplicate(
    spark, tmp_path, files_per_batch
):
    for text in ("a transfer", DEFAULT_ALERT):
        write_landing_file(
            tmp_path / "feed",
            [message(1, text, DEFAULT_ALERT, ingest_seq=None)],
            MESSAGES_SCHEMA,
        )
    stream_df = stream_messages(
        spark, f"{tmp_path}/feed", files_per_batch=files_per_batch
    )
    listen(
        stream_df,
        WATCHED_CHANNELS,
        f"{tmp_path}/ledger",
        f"{tmp_path}/progress",
        (),
        True,
    ).awaitTermination()
    assert Ledger(spark, tmp_path / "ledger").read().count() == 1


def test_late_trades_correct_open_position(spark, tmp_path):
    update = follower(spark, LiveOpenPositions(spark, tmp_path / "table"), tmp_path)
    (position,) = update(trade("A", "X", "BUY", 1), trade("A", "X", "BUY", 2, 20 * DAY))
    assert (position.trades, position.sol_in) == (2, 3)
    (position,) = update(trade("A", "X", "SELL", 5, DAY, sold_percent=100))
    assert (position.trades, position.sol_in, position.sol_out) == (1, 2, 0)
    assert update(trade("A", "X", "SELL", 5, 21 * DAY, sold_percent=100)) == []
    assert update(trade("A", "X", "BUY", 9, 2 * DAY)) == []


def test_positions_resolved_from_state_need_one_scan_besides_log_write(spark, tmp_path):
    update = follower(spark, LiveOpenPositions(spark, tmp_path / "table"), tmp_path)
    sells = [trade(wallet, "X", "SELL", 2, 1, sold_percent=100) for wallet in "ABC"]
    update(trade("A", "X", "BUY", 1), trade("B", "X", "BUY", 1), sells[0])
    assert VersionedTable(spark, tmp_path / "table/positions").read().count() == 1
    with track_checkpoint_reads(spark) as checkpoint_reads:
        positions = update(
            trade("C", "X", "BUY", 1), trade("D", "X", "BUY", 1), *sells[1:]
        )
    assert positions == [("D", "X", START_TIME, START_TIME, 1, 1, 0)]
    # Three state rows and two buys, each read twice.
    assert checkpoint_reads.value == 2 * (3 + 2)


def test_reopened_position_does_not_read_full_sells_from_log(spark, tmp_path):
    update = follower(spark, LiveOpenPositions(spark, tmp_path / "table"), tmp_path)
    with rows_read(spark, DayLog, "read") as log_reads:
        update(
            trade("A", "X", "SELL", 5, sold_percent=100), trade("A", "X", "BUY", 1, 1)
        )
        (position,) = update(
            trade("A", "X", "BUY", 2, 2), trade("A", "X", "SELL", 4, 3)
        )
    assert (position.trades, position.sol_in, position.sol_out) == (3, 3, 4)
    # Only the first buy is read: a batch does not reread its own trades from the log either.
    assert log_reads.value == 1


def test_position_reopened_over_multiple_days_counts_each_trade_once(spark, tmp_path):
    update = follower(spark, LiveOpenPositions(spark, tmp_path / "table"), tmp_path)
    buys = [trade("A", "X", "BUY", 1, day * DAY, id="twice") for day in (0, 2, 3, 3)]
    rows_with_nulls = [buys[-1] | {name: None} for name in ("timestamp", "id")]
    with rows_read(spark, DayLog, "read") as log_reads:
        (position,) = update(
            trade("A", "X", "SELL", 5, DAY, sold_percent=100), *buys, *rows_with_nulls
        )
    assert (position.trades, position.sol_in, log_reads.value) == (3, 3, 0)
    with stop_after_writes(1), expect_stream_failure():
        update(trade("A", "X", "BUY", 2, 4 * DAY), *rows_with_nulls)
    (position,) = update()
    assert (position.trades, position.sol_in) == (4, 5)


def test_positions_handle_nulls_and_duplicate_ids(spark, tmp_path, everything_is_hot):
    table = LiveOpenPositions(spark, tmp_path / "table")
    update = follower(spark, table, tmp_path)
    row = trade("A", "X", "BUY", 1, 1, id="twice")
    assert update() == []
    rows_with_nulls = [
        row | {"sold_percent": 100, name: None}
        for name in ("action", "timestamp", "id")
    ]
    sells = [trade(wallet, "X", "SELL", 5, sold_percent=100) for wallet in "ABC"]
    other_wallet_rows = [trade(wallet, "X", "BUY", 1, 1) for wallet in "BC"]
    null_token_row = row | {"wallet_address": "D", "contract_address": None}
    positions = update(
        *sells, row, row, *rows_with_nulls, *other_wallet_rows, null_token_row
    )
    assert [position.trades for position in positions] == [3, 1, 1, 1]
    with stop_after_writes(1), expect_stream_failure():
        update(
            row,
            *rows_with_nulls,
            null_token_row | {"action": "SELL", "sold_percent": 100, "message_id": 1},
        )
    ts = row["timestamp"]
    assert update() == [
        ("A", "X", ts, ts, 5, 3, 0),
        *[(w, "X", ts, ts, 1, 1, 0) for w in "BC"],
    ]


def test_trades_expire_from_trailing_window_when_another_wallet_advances_event_time(
    spark, tmp_path
):
    update = make_batch_updater(spark, LiveTrailingReport(spark, tmp_path))
    assert update(trade("A", "X", "SELL", 4))[0][2:5] == (4, 4, 4)
    assert update(trade("B", "X", "BUY", 1, 7 * DAY))[0][2:5] == (0, 4, 4)
    assert update(trade("B", "X", "BUY", 1, 7 * DAY + 1e-6))[0][2:5] == (0, 0, 4)
