"""Running totals, ranks and as-of joins over groups of any size.

A window function sends each group to one task, which becomes a straggler when a wallet or a channel
holds a third of all rows. :class:`OrderedGroups` range-partitions skewed groups into slices of
about equal size, evaluates the window per slice, and merges in the aggregates of preceding slices.
Slice boundaries are sampled, but they only affect partitioning: every row is processed, and the
result equals that of a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tradetape.operators.rows import with_columns_evaluated_once
from tradetape.operators.skew import sample_for_hot_keys
from tradetape.workspace import materialize

_SLICE_COLUMN = "_slice"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Fold(NamedTuple):
    """An associative aggregation that ignores nulls."""

    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Fold(F.sum, lambda value, _: F.sum(value), lambda a, b: F.coalesce(a + b, a, b))
MIN = Fold(F.min, lambda value, _: F.min(value), F.least)
MAX = Fold(F.max, lambda value, _: F.max(value), F.greatest)
LAST = Fold(
    lambda value: F.last(value, ignorenulls=True),
    lambda value, sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
    lambda earlier, later: F.coalesce(later, earlier),
)


class Scan(NamedTuple):
    """A running aggregate of ``value`` from a group's first row to the frame bound ``end``."""

    fold: Fold
    value: Column
    end: int


def before(fold: Fold, value: Column) -> Scan:
    """Aggregate the group's preceding rows; the result is null for its first row."""
    return Scan(fold, value, -1)


def so_far(fold: Fold, value: Column) -> Scan:
    """Aggregate the group's rows up to and including the current row."""
    return Scan(fold, value, Window.currentRow)


def overall(fold: Fold, value: Column) -> Scan:
    """Aggregate the entire group."""
    return Scan(fold, value, Window.unboundedFollowing)


def row_number() -> Scan:
    """Number the group's rows from 1, as a 64-bit integer."""
    return so_far(SUM, F.lit(1))


def group_size_scan() -> Scan:
    """Count the group's rows."""
    return overall(SUM, F.lit(1))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` (ascending, nulls first).

    Rows that tie in ``order`` share a slice, so the last sort column should be unique.
    ``is_split`` is a predicate matching the rows of split groups, or None if no group was split.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_split: Column | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group a DataFrame that is cheap to read repeatedly, such as a materialized table."""
        bounds = _sample_slice_boundaries(df, keys, order_by)
        if not bounds:
            return cls(df, keys, order_by)
        is_split = F.xxhash64(*keys).isin({b.group for b in bounds})
        sort_key = F.when(is_split, _point(keys, order_by))
        return cls(
            _assign_slices(df, sort_key, [b.point for b in bounds]),
            keys,
            order_by,
            is_split,
        )

    @classmethod
    def of_result(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group a join or aggregation result, materializing it first to avoid recomputation."""
        return cls.of(materialize(df), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added by previous scans."""
        return self.sliced.drop(_SLICE_COLUMN)

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add a column for each scan. Later calls can use these columns without another shuffle."""
        partition_cols = (
            self.keys if self.is_split is None else [*self.keys, _SLICE_COLUMN]
        )
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        partial = self.sliced.withColumns(
            {
                name: _fold_over_window(scan, scan.value, window)
                for name, scan in scans.items()
            }
        )
        if self.is_split is None:
            return replace(self, sliced=partial)

        merged = {}
        for name, scan in scans.items():
            combine = (
                F.coalesce
                if scan.end == Window.unboundedFollowing
                else scan.fold.combine
            )
            value = combine(F.col(f"_carried_{name}"), F.col(name))
            merged[name] = (
                value.cast(partial.schema[name].dataType) if scan.fold is SUM else value
            )
        join_key = F.when(F.col(_SLICE_COLUMN).isNotNull(), F.struct(*partition_cols))
        # Safe to broadcast: one row per slice, so a few per shuffle partition at any data size.
        joined = partial.join(
            F.broadcast(self._carried(scans)), join_key == F.col("_piece"), "left"
        )
        return replace(self, sliced=joined.withColumns(merged).select(partial.columns))

    def peek(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the next row's ``value`` (lead); null for the last row of a group or slice."""
        partition_cols = (
            self.keys if self.is_split is None else [*self.keys, _SLICE_COLUMN]
        )
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return replace(
            self, sliced=self.sliced.withColumn(output_col, F.lead(value).over(window))
        )

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the cross-slice aggregates to merge into each slice of a split group."""
        sort_key = F.struct(*self.order)
        slice_aggs = (
            self.sliced.filter(self.is_split)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *[
                    s.fold.over_slice(s.value, sort_key).alias(name)
                    for name, s in scans.items()
                ]
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        cols = []
        for name, scan in scans.items():
            slice_scan = (
                scan._replace(end=-1) if scan.end == Window.currentRow else scan
            )
            cols.append(
                _fold_over_window(slice_scan, F.col(name), window).alias(
                    f"_carried_{name}"
                )
            )
        return slice_aggs.select(
            F.struct(*self.keys, _SLICE_COLUMN).alias("_piece"), *cols
        )


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group, or over the whole table if there are no ``keys``.

    Negate a numeric column in ``order_by`` to sort it descending; nulls still come first.
    """
    return _build_numbered_groups(df, output_col, order_by, keys).rows


def with_sorted_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add a global row number as in :func:`with_row_number` and sort the result by it."""
    groups = _build_numbered_groups(df, output_col, order_by, ())
    # A table too small to split is already in a single partition.
    is_unsplit = groups.is_split is None
    return (
        groups.rows.sortWithinPartitions(output_col)
        if is_unsplit
        else groups.rows.orderBy(output_col)
    )


def _build_numbered_groups(
    df: DataFrame, output_col: str, order_by: Sequence[Column], keys: Sequence[str]
) -> OrderedGroups:
    sort_cols = {
        f"_sort_{position}": column for position, column in enumerate(order_by)
    }
    prepared = df.withColumns({**sort_cols, "_table": F.lit(0)})
    groups = OrderedGroups.of_result(prepared, keys or ["_table"], list(sort_cols))
    numbered = groups.scan(**{output_col: row_number()})
    return replace(numbered, sliced=numbered.sliced.drop("_table", *sort_cols))


def asof_join_running_totals(
    probes: DataFrame, events: DataFrame, key: str, amounts: dict[str, Column]
) -> DataFrame:
    """For each probe row, sum ``amounts`` over strictly earlier events with the same key.

    This is an as-of join onto running totals. Both sides need ``key``, ``timestamp`` and ``id``
    columns. A sum is null if there is no earlier event.
    """
    tiebreaker = F.xxhash64("id").alias("_tiebreak")
    deltas = [amount.alias(f"_{name}") for name, amount in amounts.items()]
    timeline = probes.select(
        "*", F.lit(False).alias("_is_event"), tiebreaker
    ).unionByName(
        events.select(
            key, "timestamp", F.lit(True).alias("_is_event"), tiebreaker, *deltas
        ),
        allowMissingColumns=True,
    )
    return (
        OrderedGroups.of(timeline, [key], ["timestamp", "_is_event", "_tiebreak"])
        .scan(**{name: so_far(SUM, F.col(f"_{name}")) for name in amounts})
        .rows.filter(~F.col("_is_event"))
        .select(*probes.columns, *amounts)
    )


def _fold_over_window(scan: Scan, value: Column, window: WindowSpec) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, scan.end)
    return scan.fold.over_window(value).over(frame)


def _point(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build a global sort key. Hash collisions are harmless: those groups share boundaries."""
    return F.struct(F.xxhash64(*keys).alias("_group"), *order_by)


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[Row]:
    """Return sorted slice boundaries for the groups that are too large for one task.

    Each boundary holds the group hash in ``group`` and the sort key in ``point``, serialized as
    JSON so that values of any type can be embedded in a query plan. There is one boundary per
    slice, so at most a few per shuffle partition are collected.
    """
    sample = sample_for_hot_keys(df)
    if sample is None:
        return []
    window = Window.partitionBy(*keys)
    is_boundary = F.row_number().over(window.orderBy(*order_by)) % sample.stride == 0
    bounds = (
        sample.rows.withColumn(
            "_is_cut", is_boundary & sample.is_hot(F.count("*").over(window))
        )
        .filter("_is_cut")
        .agg(
            F.explode(F.sort_array(F.collect_list(_point(keys, order_by)))).alias(
                "point"
            )
        )
    )
    serialized = bounds.select(
        "point._group", F.to_json("point", _LOSSLESS_JSON_OPTIONS)
    )
    return serialized.toDF("group", "point").collect()


def _assign_slices(df: DataFrame, sort_key: Column, bounds: Sequence[str]) -> DataFrame:
    """Add a slice index: the number of ``bounds`` at or below ``sort_key``, or null for a null key.

    The index depends only on the row's values, so it is deterministic across task retries.
    """
    search_df = df.withColumns({"_point": sort_key, "_path": F.lit(0)})
    schema = ArrayType(search_df.schema["_point"].dataType)
    # Unrolled binary search: each step embeds only the boundaries at its level of the search tree.
    for power in reversed(range(len(bounds).bit_length())):
        level_json = ",".join(bounds[2**power - 1 :: 2 ** (power + 1)])
        bound = F.get(
            F.from_json(F.lit(f"[{level_json}]"), schema, _LOSSLESS_JSON_OPTIONS),
            "_path",
        )
        branch_bit = F.when(bound <= F.col("_point"), 1).otherwise(0)
        search_df = search_df.withColumn("_path", 2 * F.col("_path") + branch_bit)
    slice_id = F.when(F.col("_point").isNotNull(), F.col("_path"))
    return with_columns_evaluated_once(search_df, {_SLICE_COLUMN: slice_id}).drop(
        "_point", "_path"
    )
