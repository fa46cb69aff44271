"""An append-only log for live tables that lets each batch read only the days it needs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradetape.sources.versioned import BatchId, VersionedTable
from tradetape.workspace import get_observed_metrics


def collect_distinct_days(df: DataFrame, days: Column | None = None) -> list[date]:
    """Collect the sorted distinct dates in an array column. The date range bounds the result size.

    :param days: the array column. Omit it if ``df`` was materialized with
        :func:`collect_covered_days` as its ``days`` metric, which avoids running a Spark job.
    """
    if days is None:
        return sorted(get_observed_metrics(df)["days"])
    return sorted(day for (day,) in df.select(F.explode(days)).distinct().collect())


def days_between(start: Column, end: Column) -> Column:
    """Return an array of the dates between two timestamps, inclusive."""
    return F.sequence(start.cast("date"), end.cast("date"))


def collect_covered_days(start: Column, end: Column) -> Column:
    """Aggregate the distinct :func:`days_between` of all rows. Tasks buffer only date pairs."""
    date_ranges = F.collect_set(F.array(start.cast("date"), end.cast("date")))
    days = F.transform(date_ranges, lambda bounds: days_between(bounds[0], bounds[1]))
    return F.array_distinct(F.flatten(F.array_compact(days)))


class DayLog:
    """A log at ``path``, partitioned by the week of ``time_col`` and sorted by day.

    Parquet can skip pages on a date column but not on ``timestamp_ntz``. This layout allows
    single-day reads, while a batch that touches every day still writes few files.
    """

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str, time_col: str):
        schema = StructType.fromDDL(f"{schema_ddl}, day date, week date")
        self._table = VersionedTable(spark, path, schema, "week")
        self._columns = schema.names[:-2]
        self._time = time_col

    def is_empty(self) -> bool:
        """Return whether the log has no rows."""
        return not self._table.current().folders

    def holds(self, batch: BatchId) -> bool:
        """Return whether the batch has been committed to the log."""
        return self._table.current().stored_in(batch) is not None

    def append(self, df: DataFrame, batch: BatchId) -> None:
        """Append the rows of a batch, unless it is already committed."""
        day = F.col(self._time).cast("date")
        dated = df.select(
            *self._columns, day.alias("day"), F.trunc(day, "week").alias("week")
        )
        sort_cols = ["week", "day"]
        self._table.append(
            dated.hint("rebalance", "week").sortWithinPartitions(sort_cols), batch
        )
        self._table.fold_appends(sort_cols)

    def read(self, days: Sequence[date]) -> DataFrame:
        """Return the rows for the given days."""
        weeks = {str(day - timedelta(days=day.weekday())) for day in days}
        df = self._table.read(partitions=lambda week: week in weeks)
        return df.filter(F.col("day").isin(list(days))).select(self._columns)
