"""Tests that compaction, repairs and the wallet directory never lose or duplicate rows, even after a crash."""

from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.builders import (
    START_TIME,
    WATCHED_CHANNELS,
    make_alert,
    make_df,
    make_ledger_df,
    message,
    make_messages_df,
    trade,
)
from tests.compare import assert_dataframes_equal
from tests.reads import rows_read
from tests.stops import Stop, stop_after_writes, stop_before_publishing
from tradetape.errors import StorageError
from tradetape.reports.tokens import trades_with_scaled_cap
from tradetape.schemas import LEDGER_SCHEMA
from tradetape.session import ROWS_PER_TASK
from tradetape.sources import tables
from tradetape.sources.ledger import Ledger
from tradetape.sources.versioned import BatchId
from tradetape.upkeep import compaction
from tradetape.upkeep.audit import reconcile
from tradetape.upkeep.directory import WalletDirectory
from tradetape.upkeep.repairs import copy_without_duplicates, repair_market_caps


@pytest.fixture
def fragmented(spark, awkward_dir, tmp_path) -> Ledger:
    ledger = Ledger(spark, tmp_path)
    trades_df = tables.wallet_transactions(spark, awkward_dir)
    for bucket in range(3):
        ledger.load(trades_df.filter(f"pmod(hash(id), 3) = {bucket}"))
    return ledger


def test_compaction_after_crash_preserves_rows_in_one_file_per_day(
    spark, awkward_dir, fragmented
):
    version_before = fragmented.current()
    with stop_before_publishing(fragmented.path), pytest.raises(Stop):
        compaction.compact(fragmented)
    assert fragmented.current() == version_before
    assert compaction.compact(fragmented)
    expected_df = tables.wallet_transactions(spark, awkward_dir)
    assert_dataframes_equal(fragmented.read().drop("trade_date"), expected_df)
    daily_stats = compaction.summarize_days(fragmented, version_before).collect()
    assert (
        {day.files_after for day in daily_stats},
        max(day.files_before for day in daily_stats),
    ) == ({1}, 3)
    assert sum(day.distinct_ids for day in daily_stats) == expected_df.count()
    assert compaction.compact(fragmented) == []


def test_compaction_merges_late_trades_without_rewriting_large_files(spark, tmp_path):
    single_trade_df = make_ledger_df(spark, [trade("A", "X", "BUY", 1)])
    large_df = single_trade_df.withColumn("id", F.expr("explode(sequence(1, 250000))"))
    ledger = Ledger.from_rows(large_df, tmp_path)
    large_files = set(ledger.read().inputFiles())
    for late_id in "abc":
        ledger.load(single_trade_df.withColumn("id", F.lit(late_id)))
    assert compaction.compact(ledger) == [START_TIME.date()]
    files = set(ledger.read().inputFiles())
    assert large_files < files and len(files) == len(large_files) + 1
    assert ledger.read().count() == 250_003
    assert compaction.compact(ledger) == []


def test_compaction_aborts_if_values_change(fragmented):
    version_before = fragmented.current()

    def corrupt_aliases(df, files):
        return df.withColumn("wallet_alias", F.trim("wallet_alias"))

    with patch.object(compaction, "spread_over_files", corrupt_aliases), pytest.raises(
        StorageError
    ):
        compaction.compact(fragmented)
    assert fragmented.current() == version_before


@pytest.mark.parametrize(
    "damaged",
    [
        lambda df, files: df.filter("action = 'BUY'"),
        lambda df, files: df.withColumn("copy", F.expr("explode(array(1, 2))")).drop(
            "copy"
        ),
        lambda df, files: df.withColumn("trade_date", F.date_add("trade_date", 1)),
    ],
    ids=["lost", "repeated", "misfiled"],
)
def test_compaction_aborts_if_partition_rows_change(fragmented, damaged):
    version_before = fragmented.current()
    with patch.object(compaction, "spread_over_files", damaged), pytest.raises(
        StorageError
    ):
        compaction.compact(fragmented)
    assert fragmented.current() == version_before


def test_compaction_scans_source_rows_once(spark, fragmented):
    with rows_read(spark, Ledger, "read") as ledger_reads:
        compacted_days = compaction.compact(fragmented)
    assert (
        ledger_reads.value
        == fragmented.read().filter(F.col("trade_date").isin(compacted_days)).count()
        > 0
    )


def test_compaction_tolerates_metrics_double_counted_by_task_retry(fragmented):
    original_get = Observation.get.fget
    doubled_metrics = property(
        lambda obs: {name: 2 * value for name, value in original_get(obs).items()}
    )
    with patch.object(Observation, "get", doubled_metrics):
        assert compaction.compact(fragmented)


def test_files_are_counted_without_being_opened(spark, tmp_path):
    ledger = Ledger(spark, tmp_path)
    for wallet in "AB":
        ledger.load(make_ledger_df(spark, [trade(wallet, "X", "BUY", 1)]))
    # Deliberately corrupt the files so that any attempt to open one fails.
    for file in tmp_path.rglob("*.parquet"):
        file.write_bytes(b"no Parquet")
    assert compaction.count_files_per_day(ledger) == {START_TIME.date(): 2}
    expired_version = replace(
        ledger.current(), folders=["version=1/kind=added/trade_date=2020-01-01"]
    )
    with pytest.raises(StorageError, match="gone"):
        compaction.count_files_per_day(ledger, expired_version)


def test_compaction_handles_empty_ledger_nulls_and_duplicate_ids(spark, tmp_path):
    ledger = Ledger(spark, tmp_path)
    row = trade("A", "X", "BUY", 1, id="twice", message_id=1)
    assert compaction.compact(ledger) == []
    assert compaction.summarize_days(ledger, ledger.current()).collect() == []
    rows_with_nulls = [
        row | {name: None}
        for name in ("id", "message_id", "wallet_address", "amount_sol")
    ]
    for rows in ([row, row, *rows_with_nulls], [], [row, *rows_with_nulls]):
        ledger.load(make_df(spark, rows, LEDGER_SCHEMA.toNullable()))
    version_before = ledger.current()
    assert compaction.compact(ledger) == [START_TIME.date()]
    assert Counter(ledger.read().collect()) == Counter(
        ledger.read(version_before).collect()
    )
    (day_stats,) = compaction.summarize_days(ledger, version_before).collect()
    assert day_stats == (START_TIME.date(), 11, 1, 9, 9, START_TIME, START_TIME, 2, 1)


def test_interrupted_repair_completes_on_rerun(spark, tmp_path):
    existing_rows = [
        trade("A", "X", "BUY", 1, message_id=1, market_cap=1.5, id="wrong"),
        trade("A", "X", "BUY", 1, market_cap=7, id="beside it"),
    ]
    ledger = Ledger.from_rows(make_ledger_df(spark, existing_rows), tmp_path)
    messages_df = make_messages_df(
        spark, [message(n, make_alert("950.25", f"{n}.5M")) for n in (1, 2)]
    )
    trades_df = trades_with_scaled_cap(messages_df, WATCHED_CHANNELS)
    with stop_after_writes(1), pytest.raises(Stop):
        repair_market_caps(ledger, trades_df)
    assert repair_market_caps(ledger, trades_df).count() == 0
    caps_by_id = dict(ledger.read().select("id", "market_cap").collect())
    assert (
        caps_by_id.pop("wrong"),
        caps_by_id.pop("beside it"),
        *caps_by_id.values(),
    ) == (1_500_000, 7, 2_500_000)


def test_deduplicated_copy_keeps_first_of_chained_duplicates(spark, tmp_path):
    rows = [
        trade("A", "X", "BUY", 1, second, id=str(second)) for second in (0, 10, 20, 31)
    ]
    duplicates_df = copy_without_duplicates(make_ledger_df(spark, rows), tmp_path)
    assert dict(duplicates_df.select("id", "original_id").collect()) == {
        "10": "0",
        "20": "0",
    }
    assert {row.id for row in Ledger(spark, tmp_path).read().collect()} == {"0", "31"}


def test_directory_update_is_idempotent_and_keeps_latest_alias(spark, tmp_path):
    batches = {
        "newer": [trade("A", "X", "BUY", 1, 5, wallet_alias=" New ", message_id=1)],
        "older": [
            trade("A", "X", "SELL", 1, second, wallet_alias="old") for second in (0, 5)
        ],
        "other": [trade("B", "X", "BUY", 1)],
    }
    directory = WalletDirectory(spark, tmp_path)
    for name in ("newer", "older", "newer", "other", "older"):
        directory.update(make_ledger_df(spark, batches[name]), BatchId(name))
    assert sorted(directory.read().collect()) == [
        ("A", " New ", START_TIME, START_TIME.replace(second=5), 3),
        ("B", "b", START_TIME, START_TIME, 1),
    ]


def make_trades_df(spark, message_ids):
    return make_ledger_df(
        spark, [trade("A", "X", "BUY", 1, message_id=n) for n in message_ids]
    )


def test_reconcile_bounds_rows_per_task(spark, request):
    spark.conf.set(ROWS_PER_TASK.setting, 100)
    request.addfinalizer(lambda: spark.conf.unset(ROWS_PER_TASK.setting))
    reconciled_df = reconcile(
        make_trades_df(spark, range(1, 2_001)),
        make_trades_df(spark, range(1_001, 3_001)),
    )
    rows = reconciled_df.select(
        "status", F.spark_partition_id().alias("task")
    ).collect()
    expected = dict.fromkeys(["ledger_only", "same", "missing"], 1_000)
    assert Counter(row.status for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) <= 120


def test_reconcile_does_not_report_skewed_message_ids_as_missing(
    spark, everything_is_hot
):
    reconciled_df = reconcile(
        make_trades_df(spark, [1, 2, 3, 4] * 7 + [5]),
        make_trades_df(spark, [1, 2, 3, 6]),
    )
    status_counts = Counter(
        (row.message_id, row.status) for row in reconciled_df.collect()
    )
    expected_unmatched = {
        (4, "ledger_only"): 7,
        (5, "ledger_only"): 1,
        (6, "missing"): 1,
    }
    assert status_counts == {(n, "same"): 7 for n in (1, 2, 3)} | expected_unmatched
