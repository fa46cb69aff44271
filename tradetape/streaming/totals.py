"""Live tables of trade aggregations, backed by Spark's streaming state store.

Each batch is partially aggregated within its tasks first, and only changed rows are written.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradetape.functions.trades import (
    is_buy,
    is_sell,
    is_win,
    latest_trade_struct,
    buy_sell_aggregates,
    sum_sol,
    trade_hour,
)
from tradetape.reports.wallets import scorecard_from_totals
from tradetape.sources.keyed import KeyedTable
from tradetape.streaming.batches import (
    LiveTable,
    first_sightings,
    write_stream_to_table,
    with_first_occurrences,
)


class LiveTotals(LiveTable):
    """A table at ``path`` maintained by a streaming aggregation."""

    KEYS: list[str]
    SCHEMA: str

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self.KEYS, self.SCHEMA)

    def follow(
        self, trades: DataFrame, checkpoint: str, until_idle=False
    ) -> StreamingQuery:
        return write_stream_to_table(
            self.aggregate(trades), self._table, checkpoint, until_idle
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def aggregate(self, trades: DataFrame) -> DataFrame:
        """Aggregate ``trades``, a streaming or batch DataFrame, into the table's rows."""


class LiveScorecard(LiveTotals):
    """The wallet scorecard, without its ranking."""

    KEYS = ["wallet_address"]
    SCHEMA = """
        wallet_address string, wallet_alias string, successful_sells bigint, total_sells bigint,
        win_rate decimal(38,2), avg_buy_amount_sol decimal(38,2), total_sol_bought decimal(38,2),
        total_sol_sold decimal(38,2), total_sol_gain decimal(38,2), total_contracts_traded bigint,
        roi_percentage decimal(38,2)
    """

    def aggregate(self, trades: DataFrame) -> DataFrame:
        message_id = F.col("message_id").cast("string")
        distinct_cols = {
            "successful_sells": F.when(is_win(), message_id),
            "total_sells": message_id,
            "total_contracts_traded": F.col("contract_address"),
        }
        # The three distinct counts share one deduplication state store.
        first_occurrences = first_sightings(
            trades.filter(is_sell())
            .withColumns(distinct_cols)
            .unpivot(["wallet_address", "id"], list(distinct_cols), "counter", "value")
            .filter(F.col("value").isNotNull())
        )
        totals = (
            trades.unionByName(first_occurrences, allowMissingColumns=True)
            .groupBy("wallet_address")
            .agg(
                latest_trade_struct("wallet_alias")["wallet_alias"].alias(
                    "wallet_alias"
                ),
                *buy_sell_aggregates(),
                *[
                    F.count_if(F.col("counter") == name).alias(name)
                    for name in distinct_cols
                ],
            )
        )
        return scorecard_from_totals(totals.filter(F.col("sells") > 0))


class LiveTokenVolume(LiveTotals):
    """Each token's buys, sells and distinct wallets per clock hour."""

    KEYS = ["contract_address", "hour_start"]
    SCHEMA = """
        contract_address string, hour_start timestamp_ntz, buys bigint, sells bigint,
        sol_bought decimal(38,6), sol_sold decimal(38,6), wallets bigint
    """

    def aggregate(self, trades: DataFrame) -> DataFrame:
        hourly = trades.withColumn("hour_start", trade_hour())
        return (
            with_first_occurrences(hourly, self.KEYS, "wallet_address")
            .groupBy(self.KEYS)
            .agg(*buy_sell_aggregates(), F.count("first_sighting").alias("wallets"))
        )


class LiveBuyClusters(LiveTotals):
    """A signal for each token and sliding window in which several wallets bought it.

    A signal is written once its window reaches ``min_buyers``, and is updated from then on.
    """

    KEYS = ["contract_address", "window_start"]
    SCHEMA = """
        contract_address string, window_start timestamp_ntz, buyers bigint, buys bigint,
        sol_bought decimal(38,6), first_buy_at timestamp_ntz
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_buyers: int = 3,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, path)
        self._min_buyers = min_buyers
        self._window = F.window("timestamp", length, slide)

    def aggregate(self, trades: DataFrame) -> DataFrame:
        buys = trades.filter(is_buy()).withColumn("window_start", self._window["start"])
        return (
            with_first_occurrences(buys, self.KEYS, "wallet_address")
            .groupBy(self.KEYS)
            .agg(
                F.count("first_sighting").alias("buyers"),
                F.count("id").alias("buys"),
                sum_sol(F.col("amount_sol")).alias("sol_bought"),
                F.min("timestamp").alias("first_buy_at"),
            )
            .filter(F.col("buyers") >= self._min_buyers)
        )
