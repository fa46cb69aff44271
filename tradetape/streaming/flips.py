"""Quick flips: tokens that a wallet sells within minutes of buying them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradetape.functions.times import (
    SECOND,
    micros_to_interval,
    to_epoch_micros,
    period_index,
    round_to_seconds,
)
from tradetape.functions.trades import POSITION_KEY, is_buy, is_sell
from tradetape.operators.bloom import bloom_prefilter
from tradetape.operators.pairs import band_join
from tradetape.operators.skew import can_broadcast
from tradetape.sources.versioned import BatchId, VersionedTable
from tradetape.streaming.batches import MergedTable
from tradetape.streaming.day_log import DayLog, collect_distinct_days, days_between
from tradetape.workspace import materialize, row_count

_FLIPS_SCHEMA = """
    buy_id string, sell_id string, wallet_address string, contract_address string,
    buy_sol decimal(12,6), sell_sol decimal(12,6), hold_time_seconds bigint
"""
_TRADES_SCHEMA = """
    wallet_address string, contract_address string, id string, timestamp timestamp_ntz,
    action string, amount_sol decimal(12,6)
"""
# Bit flags for the kinds of trade present in a bucket.
_BUY, _SELL, _NEW = 1, 2, 4


class LiveQuickFlips(MergedTable):
    """A table pairing each buy with the sells of the same position up to ``within_seconds`` later.

    A stream-stream join could not split a skewed position and would keep the whole ledger in
    state. Instead, trades are appended to a log. Each batch reads only the days within its join
    window and shuffles only the trades that are likely to match.
    """

    def __init__(self, spark: SparkSession, path: str, within_seconds: int = 300):
        self._flips = VersionedTable(
            spark, f"{path}/flips", StructType.fromDDL(_FLIPS_SCHEMA)
        )
        self._log = DayLog(spark, f"{path}/trades", _TRADES_SCHEMA, "timestamp")
        self._within = within_seconds * SECOND

    def read(self) -> DataFrame:
        """Return the pairs whose buy and sell have both arrived, in either order."""
        return self._flips.read()

    def update(self, trades: DataFrame, batch: BatchId) -> None:
        """Process a batch. Pairs are written first so the join does not see the batch in the log."""
        new_trades = materialize(
            trades.select(*POSITION_KEY, "id", "timestamp", "action", "amount_sol")
        )
        if not self._flips.current().stored_in(batch):
            self._flips.append(self._new_pairs(new_trades), batch)
        self._log.append(new_trades, batch)
        self._flips.fold_appends()

    def _new_pairs(self, new_trades: DataFrame) -> DataFrame:
        """Return the pairs with at least one trade from ``new_trades``."""
        trades = new_trades.withColumn("is_new", F.lit(True))
        if self._log.is_empty():
            candidates = self._likely_to_pair(trades)
            return self._pairs(buys=candidates, sells=candidates)
        logged = self._logged_near(new_trades).withColumn("is_new", F.lit(False))
        candidates = self._likely_to_pair(trades.unionByName(logged))
        new_trades = candidates.filter("is_new")
        old_trades = candidates.filter("NOT is_new")
        return self._pairs(buys=candidates, sells=new_trades).union(
            self._pairs(buys=new_trades, sells=old_trades)
        )

    def _likely_to_pair(self, trades: DataFrame) -> DataFrame:
        """Prefilter to candidates for pairs with an ``is_new`` trade, without shuffling strings.

        The bucket key (``place``) is the position hash plus a time bin, so a buy falls in the same
        bucket as its sell or the previous one. Collisions only add false positives.
        """
        bucket = F.col("place")
        time_bin = period_index(F.col("timestamp"), self._within)
        bucketed = trades.withColumn(
            "place", F.shiftright(F.xxhash64(*POSITION_KEY), 1) + time_bin
        )
        target_buckets = F.when(is_buy(), F.array(bucket, bucket + 1)).otherwise(
            F.array(bucket)
        )
        flags = F.when(is_buy(), _BUY).when(is_sell(), _SELL) + _NEW * F.col(
            "is_new"
        ).cast("int")
        candidate_buckets = materialize(
            bucketed.select(
                F.explode(target_buckets).alias("place"), flags.alias("kind")
            )
            .groupBy("place")
            .agg(F.bit_or("kind").alias("kinds"))
            .filter(F.col("kinds") == _BUY + _SELL + _NEW)
            .select(F.explode(F.array(bucket - 1, bucket)).alias("place"))
        )
        return materialize(
            bloom_prefilter(bucketed, candidate_buckets, "place", keys_per_word=4).drop(
                "place"
            )
        )

    def _logged_near(self, trades: DataFrame) -> DataFrame:
        """Return a superset of the logged trades close enough in time to pair with ``trades``."""
        timestamp = F.col("timestamp")
        window = micros_to_interval(self._within)
        time_bin = period_index(timestamp, self._within)
        logged = self._log.read(
            collect_distinct_days(
                trades, days_between(timestamp - window, timestamp + window)
            )
        )
        # Unlike positions, time bins have low cardinality regardless of batch size.
        join_keys = (
            POSITION_KEY
            if can_broadcast(trades.sparkSession, 3 * row_count(trades))
            else []
        )
        nearby_bins = trades.select(
            *join_keys,
            F.explode(F.array(time_bin - 1, time_bin, time_bin + 1)).alias("cell"),
        )
        nearby_bins = materialize(nearby_bins.distinct())
        if not can_broadcast(trades.sparkSession, row_count(nearby_bins)):
            return logged
        binned = logged.withColumn("cell", time_bin)
        return binned.join(F.broadcast(nearby_bins), nearby_bins.columns, "semi").drop(
            "cell"
        )

    def _pairs(self, buys: DataFrame, sells: DataFrame) -> DataFrame:
        def select_join_side(trades: DataFrame, prefix: str) -> DataFrame:
            projected = trades.select(
                *POSITION_KEY, "id", "amount_sol", to_epoch_micros(F.col("timestamp"))
            )
            return projected.toDF(
                *POSITION_KEY, f"{prefix}_id", f"{prefix}_sol", f"{prefix}_at"
            )

        buy_side = select_join_side(buys.filter(is_buy()), "buy")
        sell_side = select_join_side(sells.filter(is_sell()), "sell")
        hold_time = round_to_seconds(F.col("sell_at") - F.col("buy_at")).alias(
            "hold_time_seconds"
        )
        flips = band_join(
            buy_side, sell_side, POSITION_KEY, "buy_at", "sell_at", self._within
        )
        return flips.select(
            "buy_id", "sell_id", *POSITION_KEY, "buy_sol", "sell_sol", hold_time
        )
