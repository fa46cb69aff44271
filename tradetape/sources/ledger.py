"""The trade ledger table: 13 typed columns, partitioned by day, at most one trade per message."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from datetime import date, datetime, timedelta
from functools import reduce
from math import ceil
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradetape.errors import ConcurrentWriteError, StorageError
from tradetape.functions.times import to_naive_utc, time_literal
from tradetape.functions.trades import trade_date
from tradetape.operators.rows import first_row_per_group
from tradetape.operators.skew import lookup_join
from tradetape.schemas import ACTIONS, LEDGER_SCHEMA, NUMBER_TYPES, TRADE_COLUMNS
from tradetape.session import shuffle_parallelism
from tradetape.sources.files import FileSystemClient
from tradetape.sources.versioned import (
    ADDED_PARTITION,
    REWRITTEN_PARTITION,
    VERSION,
    BatchId,
    Version,
    VersionedTable,
)
from tradetape.workspace import materialize, get_observed_metrics, row_count

STORED_LEDGER_SCHEMA = StructType([*LEDGER_SCHEMA]).add("trade_date", "date")
MIN_FILE_ROWS = 100_000
MAX_FILE_ROWS = 2_000_000
MAX_ID_RANGES = 16
MAX_INSERT_ATTEMPTS = 5

# Version metadata key for each day's min and max message id.
_ID_RANGES_BY_DAY_KEY = "message ids by day"


class DayStats(NamedTuple):
    """Trade count and message id range for one day. The bounds are None without message ids."""

    rows: int
    lowest_id: int | None
    highest_id: int | None


class ImportReport(NamedTuple):
    """Counts of the rows stored, skipped and rejected by an import."""

    stored: int
    skipped: int
    rejected: int

    def __str__(self) -> str:
        return f"Stored {self.stored} rows, skipped {self.skipped}, rejected {self.rejected}."


def to_ledger_rows(trades: DataFrame) -> DataFrame:
    """Cast trades to the ledger schema and add ``trade_date``.

    A missing ``id`` column defaults to a random UUID, and a missing ``timestamp`` column to the
    current UTC time. Do not shuffle generated ids: a retried task may assign them differently.
    """
    defaults = {"id": F.expr("uuid()"), "timestamp": time_literal()}
    filled_df = trades.withColumns(
        {n: v for n, v in defaults.items() if n not in trades.columns}
    )
    casts = [
        f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
        for c in LEDGER_SCHEMA
    ]
    return filled_df.selectExpr(*casts).withColumn("trade_date", trade_date())


def deduplicate_by_message(trades: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first trade per message by ``order_by``, breaking ties with a hash of the values."""
    row_hash = F.xxhash64(*TRADE_COLUMNS, *map(F.isnull, NUMBER_TYPES))
    return first_row_per_group(trades, ["message_id"], [*order_by, row_hash])


def filter_new_messages(
    trades: DataFrame, existing_df: DataFrame, may_repeat: bool = False
) -> DataFrame:
    """Return the trades whose message id is not in ``existing_df``.

    :param may_repeat: whether many trades may share a message id. If so, a skew-aware join spreads
        hot keys across tasks, and ``trades`` should be materialized.
    """
    existing_ids = existing_df.select("message_id").dropna().distinct()
    if may_repeat:
        return lookup_join(trades, existing_ids, "message_id", "anti")
    return trades.join(existing_ids, "message_id", "left_anti")


def compute_day_stats(trades: DataFrame) -> dict[date, DayStats]:
    """Compute the trade count and message id range for each calendar day."""
    aggs = F.count("*"), F.min("message_id"), F.max("message_id")
    return {
        day: DayStats(*stats)
        for day, *stats in trades.groupBy(trade_date()).agg(*aggs).collect()
    }


def plan_files_per_day(
    spark: SparkSession, rows_per_day: dict[date, int]
) -> dict[date, int]:
    """Choose a file count per day that avoids small files but writes large days in parallel."""
    target_rows = sum(rows_per_day.values()) // (2 * shuffle_parallelism(spark))
    rows_per_file = min(max(target_rows, MIN_FILE_ROWS), MAX_FILE_ROWS)
    return {day: ceil(count / rows_per_file) for day, count in rows_per_day.items()}


def spread_over_files(df: DataFrame, rows_per_day: dict[date, int]) -> DataFrame:
    """Repartition trades so no day exceeds its file count from :func:`plan_files_per_day`."""
    files_per_day = plan_files_per_day(df.sparkSession, rows_per_day)
    salted_days_sql = ", ".join(
        f"DATE '{day}', {count}" for day, count in files_per_day.items() if count > 1
    )
    key = "id" if "id" in df.columns else "message_id"
    salt_cols = (
        [F.pmod(F.xxhash64(key), F.expr(f"map({salted_days_sql})")[trade_date()])]
        if salted_days_sql
        else []
    )
    num_partitions = min(
        sum(files_per_day.values()),
        max([shuffle_parallelism(df.sparkSession), *files_per_day.values()]),
    )
    return df.repartition(max(num_partitions, 1), trade_date(), *salt_cols)


class Ledger(VersionedTable):
    """The ledger at ``path``. It reads as empty until the first write creates it.

    Add trades with :meth:`insert`, :meth:`import_rows` or :meth:`load`, which record each day's
    message id range in the version metadata.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORED_LEDGER_SCHEMA, partition_by="trade_date")

    @classmethod
    def from_rows(cls, df: DataFrame, path: str) -> Ledger:
        """Copy trusted rows from another ledger without validation.

        If the ledger at ``path`` already has rows, merge using :meth:`import_rows` instead.
        """
        ledger = cls(df.sparkSession, path)
        base = ledger._writable()
        if base.folders:
            ledger.import_rows(df)
        else:
            ledger._store(df, compute_day_stats(df), None, base)
        return ledger

    def existing(self) -> Ledger:
        """Return this ledger, or raise if it does not exist, so a mistyped path is not read as empty."""
        if not self.current().number:
            raise StorageError(f"There is no ledger at {self.path}")
        return self

    def upgrade(self) -> None:
        """Create the ledger, or add columns missing from an older schema, without rewriting data."""
        current = self.current()
        if current.number == 0 or self._missing_columns(current):
            self.declare(STORED_LEDGER_SCHEMA)

    def load(self, df: DataFrame, batch: BatchId | None = None) -> int:
        """Append trusted rows without deduplicating against existing messages."""
        return self._store(df, compute_day_stats(df), batch, self._writable())

    def insert(
        self,
        trades: DataFrame,
        order_by: Sequence[str],
        batch: BatchId | None = None,
        notes: dict | None = None,
    ) -> int:
        """Insert the first trade per message by ``order_by``, skipping messages already stored.

        Existing rows are never updated, so the insert is idempotent. On a concurrent write, it is
        retried against the latest version.

        :param trades: valid trades. Evaluated twice, so they should be materialized or cheap.
        :return: the number of the version that holds the new rows.
        """
        day_stats = compute_day_stats(trades)
        deduped_df = deduplicate_by_message(trades, order_by)

        def append_new_rows(base: Version) -> int:
            existing_df = self.read_messages_within(
                _get_id_ranges(day_stats).values(), base
            )
            return self._store(
                filter_new_messages(deduped_df, existing_df),
                day_stats,
                batch,
                base,
                notes,
            )

        return self._on_newest(append_new_rows)

    def import_rows(self, dump_df: DataFrame) -> ImportReport:
        """Merge a dump of complete ledger rows into the ledger, preserving every value.

        A row is rejected if a required column is null or its action is neither BUY nor SELL. It is
        skipped if its id or message id is already in the ledger, from any source. The remaining
        rows are deduplicated by id and by message id, keeping the first by timestamp and id. Ids
        therefore stay unique, and the import is idempotent.
        """
        not_null_checks = [
            F.isnotnull(column.name) for column in LEDGER_SCHEMA if not column.nullable
        ]
        is_valid = reduce(and_, not_null_checks, F.col("action").isin(*ACTIONS))
        staged_df = materialize(
            dump_df.select(LEDGER_SCHEMA.names), valid=F.count_if(is_valid)
        )
        deduped_df = first_row_per_group(
            staged_df.filter(is_valid), ["id"], ["timestamp", *TRADE_COLUMNS]
        )

        def append_new_rows(base: Version) -> int:
            existing_df = self.read(base)
            has_message = F.col("message_id").isNotNull()
            unmatched_df = materialize(deduped_df.join(existing_df, "id", "left_anti"))
            first_per_message = first_row_per_group(
                unmatched_df.filter(has_message), ["message_id"], ["timestamp", "id"]
            )
            new_messages = filter_new_messages(first_per_message, existing_df)
            new_df = materialize(
                unmatched_df.filter(~has_message).unionByName(new_messages)
            )
            if row_count(new_df) or not base.number:
                self._store(new_df, compute_day_stats(new_df), None, base)
            return row_count(new_df)

        stored_count = self._on_newest(append_new_rows)
        valid_count = get_observed_metrics(staged_df)["valid"]
        return ImportReport(
            stored_count, valid_count - stored_count, row_count(staged_df) - valid_count
        )

    def read_trailing(self, days: int, as_of: datetime | None = None) -> DataFrame:
        """Read rows from ``days`` * 24 hours before ``as_of`` onward, pruning earlier partitions."""
        start = to_naive_utc(as_of) - timedelta(days=days)
        recent_df = self.read(
            partitions=lambda day: date.fromisoformat(day) >= start.date()
        )
        return recent_df.filter(F.col("timestamp") >= time_literal(start))

    def read_messages_within(
        self, id_ranges: Iterable[Sequence[int]], version: Version | None = None
    ) -> DataFrame:
        """Read a superset of the rows whose message id is in ``id_ranges``, regardless of date.

        Ids increase over time, so all but a few daily partitions can be pruned. The cost of a
        micro-batch therefore does not grow with the ledger.
        """
        version = version or self.current()
        merged_ranges = _merge_id_ranges(id_ranges)
        id_ranges_by_day = version.notes.get(_ID_RANGES_BY_DAY_KEY, {})

        def may_contain_ids(day: str) -> bool:
            bounds = id_ranges_by_day.get(day)
            return any(
                bounds is None or (low <= bounds[1] and bounds[0] <= high)
                for low, high in merged_ranges
            )

        predicate = " OR ".join(
            f"message_id BETWEEN {low} AND {high}" for low, high in merged_ranges
        )
        return self.read(version, may_contain_ids).filter(predicate or "false")

    def stream(self, start_version: int = 0) -> DataFrame:
        """Stream each trade once: the snapshot at ``start_version``, plus all later appends.

        Rows rewritten by compaction or repairs are not emitted again.
        """
        reader = self.spark.readStream.schema(LEDGER_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if not start_version:
            return reader.parquet(f"{self.path}/{VERSION}=*/{ADDED_PARTITION}")
        path_pattern = rf"({VERSION}=(\d+)/([^/]+)/[^/]+)/[^/]+$"
        path = F.col("_metadata.file_path")
        folder, version, kind = (
            F.regexp_extract(path, path_pattern, group) for group in (1, 2, 3)
        )
        is_added_later = (kind == ADDED_PARTITION) & (
            version.cast("int") > start_version
        )
        stream_df = reader.parquet(
            f"{self.path}/{VERSION}=*/{{{ADDED_PARTITION},{REWRITTEN_PARTITION}}}"
        )
        return stream_df.filter(
            folder.isin(self.version(start_version).folders) | is_added_later
        )

    def stream_for(self, checkpoint: str) -> DataFrame:
        """Return the :meth:`stream` for the consumer that uses ``checkpoint``.

        A new consumer starts from the current version, so it sees every trade even if folders
        superseded by compaction were deleted. The start version is saved in the checkpoint.
        """
        fs = FileSystemClient(self.spark, checkpoint)
        version_file = f"{checkpoint}/ledger-version"
        if not fs.exists(version_file):
            has_offsets = fs.exists(f"{checkpoint}/offsets")
            fs.write_text(
                version_file, "0" if has_offsets else str(self.current().number)
            )
        return self.stream(int(fs.read_text(version_file)))

    def _on_newest(self, write_fn: Callable[[Version], int]) -> int:
        """Run ``write_fn`` against the latest version, retrying on concurrent write conflicts."""
        for _ in range(MAX_INSERT_ATTEMPTS - 1):
            with suppress(ConcurrentWriteError):
                return write_fn(self._writable())
        return write_fn(self._writable())

    def _store(
        self,
        trades: DataFrame,
        day_stats: dict[date, DayStats],
        batch: BatchId | None,
        base: Version,
        notes: dict | None = None,
    ) -> int:
        id_ranges_by_day = dict(base.notes.get(_ID_RANGES_BY_DAY_KEY, {}))
        for day, id_range in _get_id_ranges(day_stats).items():
            bounds = [*id_range, *id_ranges_by_day.get(day, [])]
            id_ranges_by_day[day] = [min(bounds), max(bounds)]
        ledger_df = to_ledger_rows(
            spread_over_files(trades, {day: day_stats[day].rows for day in day_stats})
        )
        return self.append(
            ledger_df,
            batch,
            base,
            {_ID_RANGES_BY_DAY_KEY: id_ranges_by_day, **(notes or {})},
        )

    def _missing_columns(self, version: Version) -> list[str]:
        return [
            name
            for name in STORED_LEDGER_SCHEMA.names
            if name not in self.schema(version).names
        ]

    def _writable(self) -> Version:
        current = self.current()
        missing = self._missing_columns(current)
        if missing:
            raise StorageError(
                f"The ledger at {self.path} lacks {missing}; upgrade it first"
            )
        return current


def _get_id_ranges(day_stats: dict[date, DayStats]) -> dict[str, tuple[int, int]]:
    return {
        str(day): (low, high)
        for day, (_, low, high) in day_stats.items()
        if low is not None
    }


def _merge_id_ranges(id_ranges: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge ranges into at most ``MAX_ID_RANGES`` covering ranges for Parquet predicate pushdown."""
    ranges: list[list[int]] = []
    for low, high in sorted(id_ranges):
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], high)
        else:
            ranges.append([low, high])
    while len(ranges) > MAX_ID_RANGES:
        min_gap_index = min(
            range(1, len(ranges)), key=lambda i: ranges[i][0] - ranges[i - 1][1]
        )
        ranges[min_gap_index - 1][1] = ranges.pop(min_gap_index)[1]
    return ranges
