"""Data quality metrics for the message feed: completeness, lateness and layout drift."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetape.functions.times import SECOND, to_utc_ntz
from tradetape.functions.trades import is_buy, is_sell, trade_date
from tradetape.ingest.extract import DELIVERY_KEY, EMBED_KEY, parse_embeds
from tradetape.operators.ordered import MAX, SUM, OrderedGroups, so_far
from tradetape.schemas import ALERT_FIELDS
from tradetape.sources.messages import Channel, filter_by_channels
from tradetape.workspace import materialize


def ingest_counts(sources: dict[str, DataFrame], channels: DataFrame) -> DataFrame:
    """Count rows, deliveries, messages and embeds per source and channel.

    Channels without messages are included with counts of zero.
    """
    channel_names = channels.select("channel_id", "channel_name")

    def count_by_channel(source: str, messages: DataFrame) -> DataFrame:
        counts = (
            messages.groupBy("channel_id", *DELIVERY_KEY)
            .agg(
                F.count("*").alias("copies"),
                F.coalesce(F.max(F.array_size("embeds")), F.lit(0)).alias("embeds"),
            )
            .groupBy("channel_id")
            .agg(
                F.sum("copies").alias("rows_read"),
                F.count("*").alias("deliveries"),
                F.count_distinct("message_id").alias("messages"),
                F.sum("embeds").alias("embeds_seen"),
                F.count_if(F.col("embeds") == 0).alias("empty_deliveries"),
            )
        )
        joined = channel_names.join(counts, "channel_id", "full").fillna(
            0, counts.columns[1:]
        )
        return joined.select(F.lit(source).alias("source"), "*")

    return reduce(
        DataFrame.unionByName, [count_by_channel(*source) for source in sources.items()]
    )


def field_coverage_daily(messages: DataFrame, prior_days: int = 7) -> DataFrame:
    """Compute each field's extraction rate per day and over the preceding ``prior_days``.

    A drop in coverage indicates a new alert layout.
    """
    presence_flags = [
        F.isnotnull(field).alias(f"has_{field}") for field in ALERT_FIELDS
    ]
    expected_when = {
        "market_cap": is_buy(),
        "sold_percent": is_sell(),
        "pnl": is_sell(),
    }
    field_counts = []
    for field in ALERT_FIELDS:
        is_expected = expected_when.get(field, F.lit(True))
        field_counts.append(
            F.struct(
                F.lit(field).alias("field"),
                F.count_if(is_expected).alias("expected"),
                F.count_if(is_expected & F.col(f"has_{field}")).alias("found"),
            )
        )
    # Each window partition has only one row per day.
    prior_window = Window.partitionBy("field").orderBy(F.unix_date("alert_date"))
    prior_window = prior_window.rangeBetween(-prior_days, -1)
    prior_coverage = F.try_divide(
        F.sum("found").over(prior_window), F.sum("expected").over(prior_window)
    )
    return (
        parse_embeds(messages)
        .filter(F.col("skip_reason").isNull())
        .select(*EMBED_KEY, trade_date().alias("alert_date"), "action", *presence_flags)
        .distinct()
        .groupBy("alert_date")
        .agg(F.array(*field_counts).alias("tallies"))
        .select("alert_date", F.inline("tallies"))
        .withColumn("coverage", F.try_divide("found", "expected"))
        .withColumn("prior_coverage", prior_coverage)
    )


def listener_gaps(
    history: DataFrame, live: DataFrame, channels: Sequence[Channel]
) -> DataFrame:
    """Find the ranges of consecutive history messages that the listener never received."""
    received = live.select("message_id").distinct().withColumn("received", F.lit(1))
    messages = (
        filter_by_channels(history, channels)
        .groupBy("channel_id", "message_id")
        .agg(F.min("created_at").alias("created_at"))
        .join(received, "message_id", "left")
    )
    # Gaps and islands: messages in the same gap share a running count of received messages.
    return (
        OrderedGroups.of_result(messages, ["channel_id"], ["message_id"])
        .scan(gap=so_far(SUM, F.col("received")))
        .rows.filter(F.col("received").isNull())
        .groupBy("channel_id", "gap")
        .agg(
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
            F.count("*").alias("missed_messages"),
            to_utc_ntz(F.min("created_at")).alias("started_at"),
            to_utc_ntz(F.max("created_at")).alias("ended_at"),
        )
        .drop("gap")
    )


def delivery_lateness(live: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Count redeliveries and measure the lateness of first deliveries, per channel and day.

    Lateness is the lag behind the latest ``created_at`` seen so far in the channel.
    """
    deliveries = materialize(live.drop("author_id", "embeds").distinct())
    first_deliveries = deliveries.groupBy("message_id").agg(
        F.min("ingest_seq").alias("ingest_seq"), F.lit(True).alias("is_first")
    )
    # Break ingest_seq ties by event time, so that tied deliveries don't make each other look late.
    arrivals = OrderedGroups.of_result(
        deliveries.join(first_deliveries, DELIVERY_KEY, "left"),
        ["channel_id"],
        ["ingest_seq", "created_at", "message_id"],
    ).scan(newest=so_far(MAX, F.unix_micros("created_at")))
    lateness = F.when(F.col("is_first"), F.col("newest") - F.unix_micros("created_at"))
    message_date = to_utc_ntz(F.col("created_at")).cast("date").alias("message_date")
    return arrivals.rows.groupBy("channel_id", message_date).agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("is_first").isNull()).alias("redeliveries"),
        F.count_if(lateness > late_after_seconds * SECOND).alias("late_messages"),
        F.call_function("div", F.max(lateness), F.lit(SECOND)).alias(
            "max_late_seconds"
        ),
    )
