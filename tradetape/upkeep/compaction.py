"""Compact the small files produced by streaming ingestion without changing any rows."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from tradetape.errors import StorageError
from tradetape.functions.trades import sum_sol
from tradetape.sources.files import FileSystemClient
from tradetape.sources.ledger import MIN_FILE_ROWS, Ledger, spread_over_files
from tradetape.sources.versioned import VERSION, Version, partition_of, version_of


class _PartitionStats(NamedTuple):
    """File and row counts for a single write to a date partition."""

    folder: str
    files: int
    rows: int


def compact(ledger: Ledger) -> list[date]:
    """Compact the small files in each date partition and return the affected dates.

    Sufficiently large files are skipped, so a late-arriving trade does not trigger a full partition
    rewrite. The new files replace the old ones atomically, after being read back and validated.
    A failure before the commit leaves the ledger unchanged, and the listener can append trades
    concurrently.
    """
    base = ledger.current()
    write_counts = Counter(map(partition_of, base.folders))
    multi_write_folders = [
        folder for folder in base.folders if write_counts[partition_of(folder)] > 1
    ]
    stats_by_day = _get_partition_stats_by_day(
        ledger, replace(base, folders=multi_write_folders)
    )
    candidates_by_day = {
        day: _select_compaction_candidates(parts) for day, parts in stats_by_day.items()
    }
    candidates = [part for parts in candidates_by_day.values() for part in parts]
    if not candidates:
        return []
    source_df = ledger.read(replace(base, folders=[part.folder for part in candidates]))
    observation = Observation()
    observed_df = (
        _with_row_hash(source_df)
        .observe(observation, *_checksum_aggregates())
        .drop("_hash")
    )

    def validate_checksums(compacted_df: DataFrame) -> None:
        checksums = _compute_daily_checksums(compacted_df)
        totals = {
            name: sum(row[name] for row in checksums.values())
            for name in ("rows", "checksum")
        }
        # Task retries can double-count observed metrics, so confirm a mismatch against the source files.
        if totals != observation.get and checksums != _compute_daily_checksums(
            source_df
        ):
            raise StorageError(
                f"Compacting {ledger.path} would change rows; nothing was replaced"
            )

    rows_per_day = {
        day: sum(part.rows for part in parts)
        for day, parts in candidates_by_day.items()
        if parts
    }
    ledger.rewrite(
        [part.folder for part in candidates],
        spread_over_files(observed_df, rows_per_day),
        validate_checksums,
    )
    return sorted(rows_per_day)


def count_files_per_day(
    ledger: Ledger, version: Version | None = None
) -> Counter[date]:
    """Count the data files per date partition in a ledger version, defaulting to the latest."""
    fs = FileSystemClient(ledger.spark, ledger.path)
    counts = Counter()
    for folder in (version or ledger.current()).folders:
        file_names = [
            n
            for n in fs.names(f"{ledger.path}/{folder}")
            if not n.startswith(("_", "."))
        ]
        if not file_names:
            raise StorageError(f"The files of {ledger.path}/{folder} are gone")
        counts[date.fromisoformat(partition_of(folder))] += len(file_names)
    return counts


def summarize_days(ledger: Ledger, previous_version: Version) -> DataFrame:
    """Return daily control totals, with file counts for ``previous_version`` and the current one."""
    ledger_df = ledger.read()
    files_before = count_files_per_day(ledger, previous_version)
    files_after = count_files_per_day(ledger)
    days = F.lit(sorted(files_after)).cast("array<date>")

    def lookup_file_count(counts: Counter[date]) -> Column:
        counts_array = F.lit([counts[day] for day in sorted(files_after)]).cast(
            "array<bigint>"
        )
        return F.map_from_arrays(days, counts_array)[F.col("trade_date")]

    return (
        ledger_df.groupBy("trade_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count("message_id").alias("message_ids"),
            sum_sol(F.col("amount_sol")).alias("total_sol"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .withColumns(
            {
                "files_before": lookup_file_count(files_before),
                "files_after": lookup_file_count(files_after),
            }
        )
    )


def _get_partition_stats_by_day(
    ledger: Ledger, version: Version
) -> dict[date, list[_PartitionStats]]:
    """Return per-folder file and row counts by date. Both are computed on the executors."""
    folders = {
        (version_of(folder), partition_of(folder)): folder for folder in version.folders
    }
    stats_by_day = defaultdict(list)
    if folders:
        files_df = ledger.read_versioned(version).select(
            VERSION, "trade_date", "_metadata.file_name"
        )
        aggregates = F.count_distinct("file_name"), F.count("*")
        for version_number, day, *counts in (
            files_df.groupBy(VERSION, "trade_date").agg(*aggregates).collect()
        ):
            stats_by_day[day].append(
                _PartitionStats(folders[version_number, str(day)], *counts)
            )
    return stats_by_day


def _select_compaction_candidates(
    parts: list[_PartitionStats],
) -> list[_PartitionStats]:
    """Select all of a day's folders if they fit in one file, else those with files under half full."""
    if sum(part.rows for part in parts) > MIN_FILE_ROWS:
        parts = [part for part in parts if 2 * part.rows < part.files * MIN_FILE_ROWS]
    return parts if sum(part.files for part in parts) > 1 else []


def _compute_daily_checksums(rows: DataFrame) -> dict[date, Row]:
    """Compute the row count and an order-independent checksum of all columns for each date."""
    checksums_df = (
        _with_row_hash(rows).groupBy("trade_date").agg(*_checksum_aggregates())
    )
    return {row.trade_date: row for row in checksums_df.collect()}


def _with_row_hash(rows: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
    return rows.withColumn("_hash", row_hash.cast("decimal(28,0)"))


def _checksum_aggregates() -> list[Column]:
    """Return aggregates for the row count (``rows``) and the sum of row hashes (``checksum``)."""
    return [F.count("*").alias("rows"), F.sum("_hash").alias("checksum")]
