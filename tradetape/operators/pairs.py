"""Many-to-many joins that handle skewed keys and avoid generating unnecessary pairs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.operators.ordered import (
    SUM,
    OrderedGroups,
    with_row_number,
    overall,
    so_far,
)
from tradetape.operators.skew import SkewSample, broadcast_if_small, lookup_join
from tradetape.session import DENSE_GROUP_ROWS, TILE_ROWS, shuffle_parallelism
from tradetape.workspace import materialize, row_count

_TILE_COLUMNS = ["_row", "_column"]


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a skew-tolerant inner equi-join, for cases where every matching pair is needed.

    The cross product of a hot key's left and right rows is split into tiles of about a thousand
    rows per side, which are joined in different tasks. Both inputs are read twice, and their rows
    should be distinct, since rows are assigned to tiles by a hash of their values.
    """
    keys = list(keys)
    grids = _compute_tile_grids(left, right, keys)
    if grids is None:
        return left.join(right, keys)

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        return (
            df.join(grids, keys, "left")
            .fillna(1, ["_rows", "_columns"])
            .withColumn(hash_axis, F.pmod(F.xxhash64(*df.columns), f"{hash_axis}s"))
            .withColumn(
                replica_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)),
            )
            .drop("_rows", "_columns")
        )

    return _join_tiles(
        assign_tiles(left, "_row", "_column"),
        assign_tiles(right, "_column", "_row"),
        keys,
    )


def tiled_inequality_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
) -> DataFrame:
    """Inner join on ``keys`` where ``left_col`` is strictly less than ``right_col``.

    Hot keys are tiled as in :func:`tiled_join`, but by the rank of the compared values, which must
    not be null. Each row is replicated only to the tiles in which it has a match, so the cost
    scales with the output size, even when all values are equal.
    """
    keys, condition = list(keys), F.col(left_col) < F.col(right_col)
    grids = _compute_tile_grids(left, right, keys)
    if grids is None:
        return left.join(right, keys).filter(condition)

    def select_hot_rows(df: DataFrame, side: str, value_col: str) -> DataFrame:
        return df.join(grids, keys, "semi").select(
            *keys,
            F.col(value_col).alias("_value"),
            F.lit(side == "_left").alias("_is_left"),
            F.xxhash64(*df.columns).alias("_tiebreak"),
            F.struct(*df.drop(*keys).columns).alias(side),
        )

    hot_rows = select_hot_rows(left, "_left", left_col).unionByName(
        select_hot_rows(right, "_right", right_col), allowMissingColumns=True
    )
    is_left = F.col("_is_left")
    tile_size = TILE_ROWS.get(left.sparkSession)
    ranked = materialize(
        OrderedGroups.of_result(hot_rows, keys, ["_value", "_is_left", "_tiebreak"])
        .scan(
            _lefts=so_far(SUM, is_left.cast("int")),
            _rights=so_far(SUM, (~is_left).cast("int")),
            _all_rights=overall(SUM, (~is_left).cast("int")),
        )
        .rows
    )
    left_tiled = ranked.filter("_is_left AND _rights < _all_rights").selectExpr(
        *keys,
        "_left.*",
        f"(_lefts - 1) div {tile_size} AS _row",
        f"explode(sequence(_rights div {tile_size}, (_all_rights - 1) div {tile_size})) AS _column",
    )
    right_tiled = ranked.filter("NOT _is_left AND _lefts > 0").selectExpr(
        *keys,
        "_right.*",
        f"explode(sequence(0, (_lefts - 1) div {tile_size})) AS _row",
        f"(_rights - 1) div {tile_size} AS _column",
    )

    def add_untiled(tiled: DataFrame, df: DataFrame) -> DataFrame:
        untiled = df.join(grids, keys, "anti").withColumns(
            dict.fromkeys(_TILE_COLUMNS, F.lit(0))
        )
        return untiled.unionByName(tiled)

    return _join_tiles(
        add_untiled(left_tiled, left), add_untiled(right_tiled, right), keys
    ).filter(condition)


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    earlier: str,
    later: str,
    within: int,
) -> DataFrame:
    """Inner join on ``keys`` where the integer ``later`` exceeds ``earlier`` by 1 to ``within``.

    Values are assigned to bins of width ``within``. A right row matches left rows at a smaller
    offset in its own bin, and at an equal or greater offset in the previous bin. Both cases are
    handled by :func:`tiled_inequality_join`.
    """

    def assign_bins(
        df: DataFrame, value_col: str, is_later: int, offset_col: str
    ) -> DataFrame:
        offset = f"pmod({value_col}, {within})"
        start = f"{value_col} - {offset}"
        cross_bin = f"{start} - {is_later * within}, true, {is_later} - {offset}"
        return df.selectExpr(
            "*",
            f"stack(2, {start}, false, {offset}, {cross_bin}) AS (_cell, _across, {offset_col})",
        )

    sides = assign_bins(left, earlier, 0, "_lower"), assign_bins(
        right, later, 1, "_higher"
    )
    matches = tiled_inequality_join(
        *sides, [*keys, "_cell", "_across"], "_lower", "_higher"
    )
    return matches.drop("_cell", "_across", "_lower", "_higher")


def _compute_tile_grids(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Return the grid size (``_rows``, ``_columns``) per multi-tile key, or None if none exist."""
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    sample = SkewSample.of(tagged_keys, TILE_ROWS.get(left.sparkSession))
    grids = materialize(
        sample.rows.groupBy(keys)
        .agg(
            sample.slices(F.count_if("is_left")).alias("_rows"),
            sample.slices(F.count_if(~F.col("is_left"))).alias("_columns"),
        )
        .filter("_rows * _columns > 1")
    )
    return broadcast_if_small(grids) if row_count(grids) else None


def _join_tiles(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    # Pin the partition count, since AQE coalesces by input size rather than join output size.
    tile_keys = [*keys, *_TILE_COLUMNS]
    num_tasks = shuffle_parallelism(left.sparkSession)
    return (
        left.repartition(num_tasks, *tile_keys)
        .join(right.repartition(num_tasks, *tile_keys), tile_keys)
        .drop(*_TILE_COLUMNS)
    )


def overlapping_pairs(
    memberships: DataFrame,
    *,
    needed: Column,
    matches: Column | None = None,
    within: int | None = None,
    least_needed: Column | None = None,
    sums: dict[str, Column] | None = None,
    propose: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Find all pairs of items that match in at least ``needed`` groups.

    This uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): a pair that matches in k
    groups still matches in one after any k - 1 memberships of its first item are excluded. Each
    item therefore defers its densest groups, generates candidates from the rest, and checks only
    those candidates against the deferred groups. The result is exact, but avoids a quadratic
    self-join on a token that every wallet bought, or a wallet that bought every token.

    Without ``matches`` and ``within``, any two members of a group match and each pair is returned
    once, in either order. Both items can then defer groups, as dense groups have a global ranking.

    :param memberships: materialized rows, unique by ``item`` and ``group``.
    :param needed: minimum match count for the items of the memberships ``a`` and ``b``.
    :param matches: match predicate on the ordered pair ``a``, ``b``.
    :param within: match if ``a.micros`` exceeds ``b.micros`` by 1 to this many microseconds.
    :param least_needed: lower bound on ``needed`` for ``a``, if ``needed`` depends on ``b``.
    :param sums: expressions on ``a`` and ``b`` to sum over each pair's matches.
    :param propose: generates candidate pairs (``item_a``, ``item_b``) for each ``item_a`` with more
        dense groups than it can safely defer. Dense groups are then never self-joined, so a pair
        that matches only in dense groups is missed unless it is proposed.
    :return: ``item_a``, ``item_b``, the match count as ``shared``, and the sums.
    """
    sums = {"shared": F.lit(1), **(sums or {})}
    pair_cols = ["item_a", "item_b"]
    is_symmetric = matches is None and within is None
    if within is not None:
        matches = (F.col("a.micros") - F.col("b.micros")).between(1, within)
    row_struct = F.struct(*memberships.columns)
    members_a = memberships.select(
        F.col("item").alias("item_a"), "group", row_struct.alias("a")
    )
    members_b = memberships.select(
        F.col("item").alias("item_b"), "group", row_struct.alias("b")
    )

    def generate_pairs(probes: DataFrame) -> DataFrame:
        if within is not None:
            return band_join(
                members_b, probes, ["group"], "b.micros", "a.micros", within
            )
        if not is_symmetric:
            return tiled_join(probes, members_b, ["group"])
        # item_a has the later deferral cutoff, so item_b retains every shared group item_a retains.
        ranked_a = probes.withColumn(
            "rank_a", F.struct("last_aside", F.col("item_a").alias("item"))
        )
        ranked_b = ranked_a.selectExpr(
            "item_a AS item_b", "group", "a AS b", "rank_a AS rank_b"
        )
        return tiled_inequality_join(ranked_b, ranked_a, ["group"], "rank_b", "rank_a")

    def select_matches(joined: DataFrame, *extra_cols: str) -> DataFrame:
        metrics = [value.alias(name) for name, value in sums.items()]
        matched = joined if is_symmetric else joined.filter(matches)
        return matched.select(*pair_cols, needed.alias("needed"), *extra_cols, *metrics)

    def sum_by_pair(df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.groupBy(*pair_cols, "needed", *extra_cols).agg(
            *[F.sum(n).alias(n) for n in sums]
        )

    dense_members = _rank_dense_memberships(members_a, within)
    if dense_members is None:
        totals = sum_by_pair(
            select_matches(generate_pairs(members_a.withColumn("last_aside", F.lit(0))))
        )
        return totals.filter("shared >= needed").drop("needed")

    can_defer = F.col("rank") < (needed if least_needed is None else least_needed)
    deferred = materialize(
        dense_members if propose else dense_members.filter(can_defer)
    )
    deferred_stats = deferred.groupBy("item_a").agg(
        F.count("*").alias("unchecked"), F.max("standing").alias("last_aside")
    )
    enriched = lookup_join(
        members_a, deferred_stats, "item_a", "left", row_count(deferred)
    )
    probes = materialize(
        enriched.join(broadcast_if_small(deferred), ["item_a", "group"], "anti")
    )
    partial_totals = materialize(
        sum_by_pair(select_matches(generate_pairs(probes), "unchecked"), "unchecked")
        .filter("shared + coalesce(unchecked, 0) >= needed")
        .drop("unchecked")
    )
    candidates = partial_totals.select(pair_cols)
    if propose:
        overflow_items = materialize(
            deferred.filter(~can_defer).select("item_a").distinct()
        )
        if row_count(overflow_items):
            candidates = materialize(
                candidates.union(propose(overflow_items)).distinct()
            )
    to_verify = materialize(
        tiled_join(candidates, deferred.select("item_a", "group", "a"), ["item_a"])
    )
    join_keys = ["item_b", "group"]
    deferred_pairs = lookup_join(
        to_verify, members_b, join_keys, table_rows=row_count(memberships)
    )
    totals = sum_by_pair(partial_totals.unionByName(select_matches(deferred_pairs)))
    return totals.filter("shared >= needed").drop("needed")


def _rank_dense_memberships(
    members_a: DataFrame, within: int | None
) -> DataFrame | None:
    """Return dense-group memberships with a per-item ``rank``, or None if no group is dense.

    The densest group has the lowest ``standing``. With ``within``, density is counted per time bin.
    """
    time_bin = F.lit(0) if within is None else F.floor(F.col("a.micros") / within)
    probe_bins = (
        F.array(time_bin) if within is None else F.array(time_bin - 1, time_bin)
    )
    is_dense = F.col("count") > DENSE_GROUP_ROWS.get(members_a.sparkSession)
    dense_bins = materialize(
        members_a.groupBy("group", time_bin.alias("cell")).count().filter(is_dense)
    )
    if not row_count(dense_bins):
        return None
    dense_members = (
        members_a.withColumn("cell", F.explode(probe_bins))
        .join(broadcast_if_small(dense_bins), ["group", "cell"])
        .groupBy("item_a", "group", "a")
        .agg(F.struct((-F.sum("count")).alias("company"), "group").alias("standing"))
    )
    return with_row_number(dense_members, "rank", [F.col("standing")], ["item_a"])
