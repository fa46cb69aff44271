"""Tests for table storage: atomic commits, idempotent writes, crashes and concurrent writers."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tests.builders import write_landing_file, make_ledger_df, trade
from tests.compare import assert_dataframes_equal
from tests.stops import Stop, stop_before_publishing
from tradetape.errors import ConcurrentWriteError, SettingsError, StorageError
from tradetape.schemas import LEDGER_SCHEMA, LEDGER_COLUMNS
from tradetape.sources import tables
from tradetape.sources.keyed import KeyedTable
from tradetape.sources.ledger import Ledger, to_ledger_rows
from tradetape.sources.versioned import (
    ADDED_PARTITION,
    REWRITTEN_PARTITION,
    BatchId,
    VersionedTable,
)
from tradetape.workspace import (
    clears_its_steps,
    new_scratch_path,
    get_checkpoint_dir,
    write_step,
)

SECONDS_PER_DAY = 24 * 3600


def read_ids(table: VersionedTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_append_is_idempotent_per_writer_and_batch(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    first_version = table.append(spark.range(2), BatchId("a", 0))
    table.append(spark.range(2, 3), BatchId("b", 0))
    assert table.append(spark.range(2), BatchId("a", 0)) == first_version
    assert read_ids(table) == [0, 1, 2]


def test_crash_before_commit_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.append(spark.range(2))
    with stop_before_publishing(table.path), pytest.raises(Stop):
        table.replace(spark.range(5, 9))
    assert read_ids(table) == [0, 1]


def test_append_from_stale_version_raises_concurrent_write_error(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    base_version = table.current()
    table.append(spark.range(1), base=base_version)
    with pytest.raises(ConcurrentWriteError):
        table.append(spark.range(5, 6), base=base_version)
    assert read_ids(table) == [0]


def test_replace_retains_old_files_for_existing_readers(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.append(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(7, 8))
    assert (snapshot_df.count(), read_ids(table)) == (3, [7])
    assert table.superseded_folders() == [f"{tmp_path}/version=1/kind=added"]


def test_current_returns_latest_version_as_history_grows(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    for version in range(1, 19):
        assert table.declare(LEDGER_SCHEMA) == table.current().number == version


def test_read_rejects_directory_with_non_table_data(spark, tmp_path):
    write_landing_file(tmp_path, [], LEDGER_SCHEMA)
    with pytest.raises(StorageError, match="something other"):
        Ledger(spark, tmp_path).read()


def test_rewrite_preserves_concurrent_appends_and_fails_on_conflicting_rewrite(
    spark, tmp_path
):
    def make_rows_df(*ids: int):
        return spark.createDataFrame([(n, n % 2) for n in ids], "id int, part int")

    table = VersionedTable(spark, tmp_path, partition_by="part")
    even_partition, _ = table.version(table.append(make_rows_df(1, 2))).folders
    table.append(make_rows_df(4))
    table.rewrite([even_partition], make_rows_df(20))
    with pytest.raises(ConcurrentWriteError):
        table.rewrite([even_partition], make_rows_df(200))
    assert read_ids(table) == [1, 4, 20]


def test_appends_are_compacted_once_and_replayed_batch_is_skipped(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.MAX_APPENDS = 3
    for batch_number in [0, 1, 2, 2, 3, 4, 5, 6]:
        table.append(
            spark.range(batch_number, batch_number + 1), BatchId("stream", batch_number)
        )
        table.fold_appends()
    assert read_ids(table) == list(range(7))
    kinds = [folder.split("/")[1] for folder in table.current().folders]
    assert kinds == [REWRITTEN_PARTITION, REWRITTEN_PARTITION, ADDED_PARTITION]


def test_read_fails_without_schema_or_data(spark, tmp_path):
    with pytest.raises(StorageError, match="no table"):
        VersionedTable(spark, tmp_path).read()


def test_upsert_inserts_updates_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], "key int, value int")
    table.MAX_CHANGES = 2
    expected = {}
    for step in range(5):
        changes = [
            (step, step, False),
            (step - 1, -step, False),
            (step - 3, None, True),
        ]
        table.upsert(
            spark.createDataFrame(changes, "key int, value int, removed boolean")
        )
        expected |= {step: step, step - 1: -step}
        expected.pop(step - 3, None)
        assert dict(table.read().collect()) == expected
        assert len(table.current().folders) <= 2


def test_uninitialized_ledger_reads_as_empty(spark, tmp_path):
    ledger = Ledger(spark, tmp_path / "not yet")
    assert ledger.read().columns == [*LEDGER_COLUMNS, "trade_date"]
    assert ledger.read().count() == ledger.read_trailing(7).count() == 0


def test_read_trailing_prunes_earlier_partitions(spark, tmp_path):
    trades_df = make_ledger_df(
        spark, [trade("A", "X", "BUY", 1, n * SECONDS_PER_DAY / 2) for n in range(10)]
    )
    recent_df = Ledger.from_rows(trades_df, tmp_path).read_trailing(
        1, datetime(2024, 1, 14, 12)
    )
    assert recent_df.count() == 3
    partitions = {Path(file).parent.name for file in recent_df.inputFiles()}
    assert partitions == {"trade_date=2024-01-13", "trade_date=2024-01-14"}


def test_insert_deduplicates_messages_across_dates_and_id_ranges(spark, tmp_path):
    existing_rows = [
        trade("A", "X", "BUY", 1, -400 * SECONDS_PER_DAY, message_id=n**3)
        for n in range(0, 40, 2)
    ]
    incoming_rows = [
        trade("B", "X", "BUY", 1, n * SECONDS_PER_DAY, message_id=n**3)
        for n in range(40)
    ]
    ledger = Ledger.from_rows(make_ledger_df(spark, existing_rows), tmp_path)
    version = ledger.insert(
        make_ledger_df(spark, incoming_rows).drop("id"), ["timestamp"]
    )
    inserted_ids = sorted(
        row.message_id for row in ledger.read_added(version).collect()
    )
    assert inserted_ids == [n**3 for n in range(1, 40, 2)]


def test_message_lookup_prunes_partitions_by_id_range(spark, tmp_path):
    rows = [
        trade("A", "X", "BUY", 1, n * SECONDS_PER_DAY / 10, message_id=n)
        for n in range(100)
    ]
    ledger = Ledger.from_rows(make_ledger_df(spark, rows), tmp_path)
    misdated_df = make_ledger_df(
        spark, [trade("A", "X", "BUY", 1, 7 * SECONDS_PER_DAY, message_id=500)]
    )
    ledger.insert(misdated_df, ["timestamp"])
    matched_df = ledger.read_messages_within([(12, 13), (400, 600)])
    assert sorted(row.message_id for row in matched_df.collect()) == [12, 13, 500]
    partitions = {Path(file).parent.name for file in matched_df.inputFiles()}
    assert partitions == {"trade_date=2024-01-11", "trade_date=2024-01-17"}


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    single_trade_df = make_ledger_df(spark, [trade("A", "X", "BUY", 1)])
    large_df = single_trade_df.withColumn("id", F.expr("explode(sequence(1, 800000))"))
    ledger = Ledger.from_rows(large_df, tmp_path)
    assert ledger.read().groupBy("trade_date").count().collect() == [
        (date(2024, 1, 10), 800_000)
    ]
    assert 3 <= len(ledger.read().inputFiles()) <= 8


def test_schema_upgrade_adds_column_without_rewriting_files(spark, tmp_path):
    ledger = Ledger(spark, tmp_path)
    old_df = make_ledger_df(spark, [trade("A", "X", "BUY", 1)] * 2)
    new_df = make_ledger_df(spark, [trade("A", "X", "SELL", 2, message_id=5)])
    ledger.append(to_ledger_rows(old_df).drop("message_id"))
    old_files = ledger.read().inputFiles()
    assert "message_id" not in ledger.read().columns
    with pytest.raises(StorageError, match="upgrade"):
        ledger.load(new_df)
    ledger.upgrade()
    ledger.load(new_df)
    assert_dataframes_equal(ledger.read().drop("trade_date"), old_df.union(new_df))
    assert set(old_files) < set(ledger.read().inputFiles())


def test_import_deduplicates_by_id_and_message_id(spark, tmp_path):
    ledger = Ledger(spark, tmp_path)
    ledger.insert(
        make_ledger_df(spark, [trade("A", "X", "BUY", 1, id="old", message_id=1)]),
        ["id"],
    )
    expected_rows = [
        trade("", "X", "BUY", 0, id="no message"),
        trade("A", "X", "SELL", 1, id="none either"),
        trade("A", "X", "BUY", 1, 5, id="b", message_id=2),
    ]
    duplicate_rows = [
        trade("B", "X", "BUY", 1, id="old", message_id=2),
        trade("B", "X", "BUY", 1, id="known message", message_id=1),
        trade("B", "X", "BUY", 1, 6, id="a", message_id=2),
        trade("B", "X", "BUY", 1, 5, id="c", message_id=2),
        expected_rows[0],
    ]
    dump_df = make_ledger_df(
        spark, [*duplicate_rows, *expected_rows, trade("C", "X", "buy", 1)]
    )
    dump_df = dump_df.union(dump_df.limit(1).withColumn("ticker", F.lit(None)))
    assert ledger.import_rows(dump_df) == (3, 5, 2)
    version = ledger.current()
    assert_dataframes_equal(
        ledger.read_added(2).drop("trade_date"), make_ledger_df(spark, expected_rows)
    )
    assert (ledger.import_rows(dump_df), ledger.current()) == ((0, 8, 2), version)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_job_deletes_intermediate_data_but_keeps_input_and_result(spark):
    input_df = write_step(spark.range(3))
    intermediate_dfs = []

    @clears_its_steps
    def double_ids(df):
        intermediate_dfs.append(write_step(df.selectExpr("2 * id AS id")))
        return intermediate_dfs[0]

    assert sorted(double_ids(input_df).union(input_df).collect()) == [
        (n,) for n in (0, 0, 1, 2, 2, 4)
    ]
    assert not Path(urlsplit(intermediate_dfs[0].inputFiles()[0]).path).parent.exists()


def test_default_spark_config_does_not_override_caller_settings(spark):
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert spark.conf.get("spark.sql.session.timeZone") == "Australia/Adelaide"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
