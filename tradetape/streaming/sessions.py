"""Incremental sessionization of each wallet's trades."""

from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetape.functions.times import MINUTE, micros_to_interval
from tradetape.functions.trades import POSITION_KEY, signed_sol_amount, sum_sol
from tradetape.operators.ordered import MAX, OrderedGroups, before, so_far
from tradetape.operators.skew import HotKeys, lookup_join
from tradetape.sources.keyed import KeyedTable
from tradetape.sources.versioned import BatchId, Version
from tradetape.streaming.batches import MergedTable
from tradetape.streaming.day_log import (
    DayLog,
    collect_distinct_days,
    collect_covered_days,
)
from tradetape.workspace import materialize, get_observed_metrics, row_count

SESSION_KEY = ["wallet_address", "session_start"]

# Parquet can skip files on a date but not on timestamp_ntz, so sessions also store their dates.
_SESSIONS_SCHEMA = """
    wallet_address string, session_start timestamp_ntz, session_end timestamp_ntz, trades bigint,
    contracts bigint, net_sol decimal(38,6), first_contract string, first_day date, last_day date
"""
_VISITS_SCHEMA = "wallet_address string, contract_address string, start timestamp_ntz"


class _SessionTable(KeyedTable):
    """Supports sessions stored without ``first_contract``, whose tokens are all in the visit log."""

    def changes(self, version: Version | None = None) -> DataFrame:
        df = super().changes(version)
        if "first_contract" in df.columns:
            return df
        return df.withColumn("first_contract", F.lit(None).cast("string"))


class LiveSessions(MergedTable):
    """Wallet sessions stored at ``path``, split by more than ``gap_minutes`` of inactivity.

    Spark's session windows cannot accept arbitrarily late rows without re-emitting every session.
    Instead, each batch's trades are merged as intervals with only the nearby stored sessions.
    To count distinct tokens without rereading old trades, a session stores its first token and logs
    one visit (wallet, token, timestamp) for each other token. Visits are looked up by timestamp, so
    they need no update when sessions merge.
    """

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30):
        self._sessions = _SessionTable(
            spark, f"{path}/sessions", SESSION_KEY, _SESSIONS_SCHEMA, "last_day"
        )
        self._visits = DayLog(spark, f"{path}/visits", _VISITS_SCHEMA, "start")
        self._gap = micros_to_interval(gap_minutes * MINUTE)

    def read(self) -> DataFrame:
        """Return the sessions as of the last completed batch, including those still open."""
        return self._sessions.read().drop("first_contract", "first_day", "last_day")

    def update(self, trades: DataFrame, batch: BatchId) -> None:
        """Process a batch. Visits are written first, since rereading them on replay is harmless."""
        base = self._sessions.current()
        if base.stored_in(batch):
            return
        intervals = trades.select(
            "wallet_address",
            "contract_address",
            # The id is only a tiebreaker, so a numeric hash is enough.
            F.when(F.col("id").isNotNull(), F.xxhash64("id")).alias("id"),
            F.col("timestamp").alias("start"),
            F.col("timestamp").alias("end"),
            F.lit(1).alias("trades"),
            signed_sol_amount().alias("net_sol"),
            F.lit(None).cast("timestamp_ntz").alias("stored_start"),
        )
        if base.number:
            intervals = self._with_stored_pieces(intervals, base)

        is_new_trade = F.col("trades").isNotNull() & F.col("stored_start").isNull()
        lacks_visit = (F.count("id") == F.count("*")) | (F.count("stored_start") > 0)
        is_superseded = F.col("stored_start") != F.col("session_start")
        old_start = F.explode_outer(
            F.when(is_superseded, F.array(F.lit(None), "stored_start"))
        )
        # One row per token in a merged session, plus one per stored session it supersedes.
        partial_aggs = materialize(
            self._with_session_start(intervals)
            .filter(is_new_trade | F.expr("is_alone IS NOT TRUE"))
            .withColumn("old_start", old_start)
            .groupBy(*SESSION_KEY, "contract_address", "old_start")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                F.sum("trades").alias("trades"),
                F.sum("net_sol").alias("net_sol"),
                lacks_visit.alias("lacks_visit"),
                F.bool_or("is_first").alias("is_first"),
                F.bool_or(is_new_trade).alias("has_new_trade"),
            )
        )
        token_aggs = partial_aggs.filter("old_start IS NULL")
        self._visits.append(token_aggs.filter("lacks_visit AND NOT is_first"), batch)

        first_contract = F.when(
            F.col("lacks_visit") & F.col("is_first"), F.col("contract_address")
        )
        merged = token_aggs.groupBy(SESSION_KEY).agg(
            F.max("end").alias("session_end"),
            F.sum("trades").alias("trades"),
            F.count("contract_address").alias("contracts"),
            sum_sol(F.col("net_sol")).alias("net_sol"),
            F.min(first_contract).alias("first_contract"),
            F.lit(False).alias(KeyedTable.REMOVED),
            F.bool_or("has_new_trade").alias("has_new_trade"),
        )
        # Leave sessions without new trades unchanged. For some of them, only the visits were read.
        upserts = merged.filter("has_new_trade")
        tombstones = partial_aggs.filter("old_start IS NOT NULL").select(
            "wallet_address",
            F.col("old_start").alias("session_start"),
            F.col("end").alias("session_end"),
            F.lit(True).alias(KeyedTable.REMOVED),
        )
        changes = upserts.unionByName(tombstones, allowMissingColumns=True)
        session_bounds = {
            "first_day": F.col("session_start"),
            "last_day": F.col("session_end"),
        }
        dated = changes.withColumns(
            {name: ts.cast("date") for name, ts in session_bounds.items()}
        )
        self._sessions.upsert(dated.sortWithinPartitions("last_day"), batch, base)

    def _with_stored_pieces(self, trades: DataFrame, base: Version) -> DataFrame:
        """Union the trades with the stored sessions they may extend or merge, and their visits."""
        start = F.col("start")
        earliest = F.col("earliest")
        latest = F.col("latest")
        trades = materialize(
            trades,
            wallets=F.approx_count_distinct("wallet_address"),
            days=collect_covered_days(start - self._gap, start + self._gap),
        )
        wallet_count = get_observed_metrics(trades)["wallets"]
        candidate_days = collect_distinct_days(trades)
        changes = self._sessions.changes(base).filter(_overlaps_any_day(candidate_days))
        # Sessions are more than one gap apart, so even a very active wallet has few per day.
        no_hot_keys = HotKeys(["wallet_address"], salts=None)
        # Sessions only grow, so if an old version passes this filter, its newer versions do too.
        nearby_changes = (
            _join_wallet_spans(changes, trades, wallet_count, no_hot_keys)
            .filter(F.col("session_end") + self._gap >= earliest)
            .filter(F.col("session_start") - self._gap <= latest)
        )
        logged_token_count = F.col("contracts") - F.col(
            "contract_address"
        ).isNotNull().cast("int")
        sessions = materialize(
            self._sessions.resolve(nearby_changes)
            .withColumn("stored_start", F.col("session_start"))
            .withColumnsRenamed({"session_start": "start", "session_end": "end"})
            .withColumnRenamed("first_contract", "contract_address")
            .drop("first_day", "last_day"),
            visits=F.coalesce(F.sum(logged_token_count), F.lit(0)),
            days=collect_covered_days(start, F.col("end")),
        )
        session_days = collect_distinct_days(sessions)
        # Each logged token has about one visit. Spark handles any remaining skew in this join.
        estimated_visits = get_observed_metrics(sessions)["visits"]
        hot_keys = HotKeys.of_sizes(
            sessions, "wallet_address", logged_token_count, estimated_visits
        )
        visits = (
            _join_wallet_spans(
                self._visits.read(session_days), sessions, wallet_count, hot_keys
            )
            .filter(F.col("start").between(earliest, latest))
            .select(*POSITION_KEY, "start", F.col("start").alias("end"))
        )
        stored_intervals = sessions.drop("contracts").unionByName(
            visits, allowMissingColumns=True
        )
        return trades.unionByName(stored_intervals, allowMissingColumns=True)

    def _with_session_start(self, intervals: DataFrame) -> DataFrame:
        """Assign intervals to sessions, starting a new session when inactivity exceeds the gap.

        ``is_first`` marks a session's first interval. ``is_alone`` is also set if the next interval
        is known to start another session.
        """
        continues_session = F.col("start") <= F.col("reached") + self._gap
        is_first = ~continues_session.eqNullSafe(True)
        is_alone = is_first & (F.col("next_start") > F.col("end") + self._gap)
        return (
            OrderedGroups.of_result(
                intervals, ["wallet_address"], ["start", "contract_address", "id"]
            )
            .peek("next_start", F.col("start"))
            .scan(reached=before(MAX, F.col("end")))
            .scan(
                session_start=so_far(
                    MAX, F.when(continues_session, None).otherwise(F.col("start"))
                )
            )
            .rows.withColumns({"is_first": is_first, "is_alone": is_alone})
        )


def _overlaps_any_day(days: Sequence[date]) -> Column:
    """Build a pushdown predicate for sessions that overlap any of the sorted ``days``."""
    conditions = []
    for _, consecutive_days in groupby(
        enumerate(days), lambda entry: entry[1].toordinal() - entry[0]
    ):
        dates = [f"DATE '{day}'" for _, day in consecutive_days]
        conditions.append(f"(first_day <= {dates[-1]} AND last_day >= {dates[0]})")
    return F.expr(" OR ".join(conditions) or "false")


def _join_wallet_spans(
    stored: DataFrame, intervals: DataFrame, wallet_count: int, hot_keys: HotKeys
) -> DataFrame:
    """Inner-join the stored rows to each wallet's time span in ``intervals``.

    :param wallet_count: approximate number of wallets in the batch. Like ``hot_keys``, it only
        affects the query plan.
    """
    spans = intervals.groupBy("wallet_address").agg(
        F.min("start").alias("earliest"), F.max("end").alias("latest")
    )
    table_rows = min(wallet_count, row_count(intervals))
    return lookup_join(
        stored, spans, "wallet_address", table_rows=table_rows, hot=hot_keys
    )
