"""Hot key detection and salted lookup joins for skewed data.

Spark's adaptive skew join applies only when both sides come directly from a shuffle and nothing
depends on their partitioning. Joining a DataFrame to its own aggregate never qualifies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetape.session import (
    MAX_BROADCAST_ROWS,
    MIN_SLICE_ROWS,
    ROWS_PER_TASK,
    shuffle_parallelism,
)
from tradetape.workspace import materialize, row_count

# A key is hot if it has more rows than an evenly loaded task. Hot keys are split into slices.
SLICES_PER_TASK = 2
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 50


class SkewSample(NamedTuple):
    """A random sample for estimating group sizes; ``stride`` sampled rows represent one slice.

    The sample only affects partitioning, never results.
    """

    rows: DataFrame
    stride: int

    @classmethod
    def of(cls, df: DataFrame, slice_size: int) -> SkewSample:
        """Sample enough rows to estimate how many slices of ``slice_size`` rows a group needs."""
        stride = min(SAMPLES_PER_SLICE, slice_size)
        return cls(df.sample(stride / slice_size, seed=0), stride)

    def slices(self, sample_count: Column) -> Column:
        """Estimate a group's slice count from its number of sampled rows."""
        return F.greatest(F.ceil(sample_count / self.stride), F.lit(1))

    def is_hot(self, sample_count: Column) -> Column:
        """Return whether a group with ``sample_count`` sampled rows is too large for one task."""
        return self.slices(sample_count) > SLICES_PER_TASK


def sample_for_hot_keys(df: DataFrame) -> SkewSample | None:
    """Return a sample sized by parallelism rather than data size, or None if no key can be hot."""
    spark, num_rows = df.sparkSession, row_count(df)
    num_slices = min(SLICES_PER_TASK * shuffle_parallelism(spark), MAX_SLICES)
    slice_size = max(MIN_SLICE_ROWS.get(spark), num_rows // num_slices)
    return (
        SkewSample.of(df, slice_size)
        if num_rows > SLICES_PER_TASK * slice_size
        else None
    )


def can_broadcast(spark: SparkSession, num_rows: int) -> bool:
    """Return whether a narrow table with ``num_rows`` rows is small enough to broadcast."""
    return num_rows <= MAX_BROADCAST_ROWS.get(spark)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit."""
    return F.broadcast(df) if can_broadcast(df.sparkSession, row_count(df)) else df


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so both sides are shuffled, regardless of Spark's size estimates."""
    return df.hint("merge")


@dataclass(frozen=True)
class HotKeys:
    """The hot values of ``keys``. ``salts`` holds their salt counts, or None if no key is hot."""

    keys: list[str]
    salts: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: str | Sequence[str]) -> HotKeys:
        """Detect hot keys in a materialized DataFrame. The result can be reused across joins."""
        keys = [keys] if isinstance(keys, str) else list(keys)
        sample = sample_for_hot_keys(df)
        if sample is None:
            return cls(keys, None)
        hot = sample.rows.groupBy(keys).count().filter(sample.is_hot(F.col("count")))
        salt_counts = materialize(
            hot.select(*keys, sample.slices(F.col("count")).alias("_salts"))
        )
        return cls(
            keys, broadcast_if_small(salt_counts) if row_count(salt_counts) else None
        )

    @classmethod
    def of_sizes(cls, sizes: DataFrame, key: str, size: Column, total: int) -> HotKeys:
        """Detect hot keys from ``sizes`` that sum to ``total`` rows, without scanning the data.

        Each hot key exceeds one task's share of the total, so there are few enough to broadcast.
        """
        spark = sizes.sparkSession
        slice_size = max(
            MIN_SLICE_ROWS.get(spark),
            total // (SLICES_PER_TASK * shuffle_parallelism(spark)),
        )
        salt_counts = sizes.groupBy(key).agg(
            F.ceil(F.sum(size) / slice_size).alias("_salts")
        )
        return cls(
            [key], F.broadcast(salt_counts.filter(F.col("_salts") > SLICES_PER_TASK))
        )

    @property
    def salted_keys(self) -> list[str]:
        """The join keys for the outputs of :meth:`deal` and :meth:`repeat`."""
        return self.keys if self.salts is None else [*self.keys, "_salt"]

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row of a hot key a salt based on a hash of the row's values."""
        row_hash = F.xxhash64(*df.columns)
        return self._salted(
            df, lambda n: F.when(n > 1, F.pmod(row_hash, n)).otherwise(0)
        )

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per salt."""
        return self._salted(lookup_df, lambda n: F.explode(F.sequence(F.lit(0), n - 1)))

    def spread(self, df: DataFrame, replicate: Column) -> DataFrame:
        """In one scan, :meth:`repeat` the rows matching ``replicate`` and :meth:`deal` the rest."""

        def build_salt(num_salts: Column) -> Column:
            hashed = F.array(F.pmod(F.xxhash64(*df.columns), num_salts))
            return F.explode(
                F.when(replicate, F.sequence(F.lit(0), num_salts - 1)).otherwise(hashed)
            )

        return self._salted(df, build_salt)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run a salted join to a table with unique keys; ``how`` is inner, left, semi or anti."""
        return (
            self.deal(df)
            .join(self.repeat(lookup_df), self.salted_keys, how)
            .drop("_salt")
        )

    def _salted(
        self, df: DataFrame, build_salt: Callable[[Column], Column]
    ) -> DataFrame:
        if self.salts is None:
            return df
        joined = df.join(self.salts, self.keys, "left")
        return joined.withColumn(
            "_salt", build_salt(F.coalesce("_salts", F.lit(1)))
        ).drop("_salts")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | list[str],
    how: str = "inner",
    table_rows: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join materialized, mostly distinct rows to a table with one row per key, handling skew.

    :param table_rows: upper bound on the lookup table's row count, if known. The table is broadcast
        if the bound is small enough. Otherwise both sides are shuffled, with hot keys salted.
    :param hot: precomputed hot keys of ``df``, if available. Detecting them takes two extra scans.
    """
    if table_rows is not None and can_broadcast(df.sparkSession, table_rows):
        return df.join(F.broadcast(lookup_df), keys, how)
    return (hot or HotKeys.of(df, keys)).join(df, lookup_df, how)


def lookup_join_by_row_count(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | list[str],
    table_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Run a :func:`lookup_join` in which only ``table_rows`` determines whether to broadcast.

    Spark's own threshold uses compressed size, so it sends far larger tables through the driver.
    """
    if can_broadcast(df.sparkSession, table_rows):
        return df.join(F.broadcast(lookup_df), keys, how)
    hot = HotKeys.of(df, keys)
    replicated = force_shuffle_join(hot.repeat(lookup_df))
    return hot.deal(df).join(replicated, hot.salted_keys, how).drop("_salt")


def full_outer_lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run a full outer :func:`lookup_join`, keeping unmatched rows from both sides.

    The partition count scales with the combined row count to bound each task's sort size.
    """
    spark, hot = df.sparkSession, HotKeys.of(df, key)
    num_tasks = max(
        shuffle_parallelism(spark),
        (row_count(df) + row_count(lookup_df)) // ROWS_PER_TASK.get(spark),
    )
    sides = hot.deal(df).withColumn("_has_row", F.lit(True)), hot.repeat(lookup_df)
    left, right = (side.repartition(num_tasks, *hot.salted_keys) for side in sides)
    joined = left.join(right, hot.salted_keys, "full")
    if hot.salts is not None:
        # Hot keys always exist on the left, so drop lookup replicas whose salt received no rows.
        joined = joined.join(hot.salts, key, "left").filter(
            "_has_row OR _salts IS NULL"
        )
    return joined.drop("_has_row", "_salt", "_salts")


@contextmanager
def repeated_lookup(df: DataFrame, key: str, table_rows: int) -> Iterator[Callable]:
    """Yield a function that runs a :func:`lookup_join` against a given table, for iterative jobs.

    Unless the lookup tables are small enough to broadcast, the materialized ``df`` is salted,
    repartitioned, sorted and cached once. Each iteration then shuffles only its lookup table,
    bypassing the driver. Partitions lost with an executor are recomputed from storage.
    """
    spark = df.sparkSession
    if can_broadcast(spark, table_rows):
        yield lambda lookup_df, how="inner": df.join(F.broadcast(lookup_df), key, how)
        return
    hot = HotKeys.of(df, key)
    keys = hot.salted_keys
    partitioned = (
        hot.deal(df)
        .repartition(shuffle_parallelism(spark), *keys)
        .sortWithinPartitions(keys)
    )

    def join(lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        return partitioned.join(
            force_shuffle_join(hot.repeat(lookup_df)), keys, how
        ).drop("_salt")

    try:
        # Spark's planner uses a cache's partitioning only after the cache has been populated.
        partitioned.persist().count()
        yield join
    finally:
        partitioned.unpersist()
