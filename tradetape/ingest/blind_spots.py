"""Measure the data that the ingestion rules drop or misparse, using the source messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetape.functions.alerts import has_sell_headline, extract_pnl
from tradetape.functions.trades import is_buy, is_sell, net_sol, sum_sol, sum_sol_if
from tradetape.ingest.extract import ARRIVAL_ORDER, EMBED_KEY, parse_embeds
from tradetape.ingest.rules import (
    BACKFILL_RULES,
    LIVE_RULES,
    IngestRules,
    filter_eligible_messages,
    select_first_valid_trades,
    extract_history_trades,
    validate_embeds,
    validate_messages,
    with_cutoff_position,
)
from tradetape.ingest.validate import select_valid_trades
from tradetape.operators.rows import first_row_per_group
from tradetape.sources.messages import Channel, filter_by_channels
from tradetape.workspace import materialize


def ingest_mode_diff(messages_df: DataFrame, channels: Sequence[Channel]) -> DataFrame:
    """Return messages that backfill and live ingestion would store differently, and how."""
    candidates_df = materialize(
        parse_embeds(
            with_cutoff_position(filter_by_channels(messages_df, channels))
        ).drop("description")
    )

    def simulate_ingest(rules: IngestRules, alias: str) -> DataFrame:
        trades_df = select_first_valid_trades(
            validate_embeds(
                filter_eligible_messages(candidates_df, channels, rules), rules
            )
        )
        embed = F.struct(*ARRIVAL_ORDER).alias("embed")
        return trades_df.select(
            "message_id", F.struct(embed, "market_cap").alias(alias)
        )

    backfill, live = F.col("backfill"), F.col("live")
    difference = (
        F.when(live.isNull(), "only_backfill")
        .when(backfill.isNull(), "only_live")
        .when(backfill["embed"] != live["embed"], "other_embed")
        .when(~backfill["market_cap"].eqNullSafe(live["market_cap"]), "market_cap")
    )
    return (
        simulate_ingest(BACKFILL_RULES, "backfill")
        .join(simulate_ingest(LIVE_RULES, "live"), "message_id", "full")
        .select(
            "message_id",
            difference.alias("difference"),
            F.col("backfill.embed.embed_pos").alias("backfill_embed_pos"),
            F.col("live.embed.embed_pos").alias("live_embed_pos"),
            backfill["market_cap"].alias("backfill_market_cap"),
            live["market_cap"].alias("live_market_cap"),
        )
        .filter(F.col("difference").isNotNull())
    )


def unread_pnl_recovery(
    history_df: DataFrame, channels: Sequence[Channel]
) -> DataFrame:
    """Return each wallet's ingested PnL and the additional PnL recovered by the extended pattern.

    Losses usually have a chart-down emoji, which ingestion misses, so the ledger overstates PnL.
    """
    is_pnl_missing = is_sell() & F.col("trade.pnl").isNull()
    recovered_pnl = F.when(is_pnl_missing, extract_pnl(F.col("description"))).alias(
        "recovered"
    )
    return (
        extract_history_trades(history_df, channels, recovered_pnl)
        .filter(is_sell())
        .groupBy("wallet_address")
        .agg(
            F.count("*").alias("sells"),
            F.count("pnl").alias("read_sells"),
            sum_sol(F.col("pnl")).alias("read_pnl"),
            F.count("recovered").alias("recovered_sells"),
            sum_sol(F.col("recovered")).alias("recovered_pnl"),
            sum_sol(F.coalesce("pnl", "recovered")).alias("corrected_pnl"),
        )
    )


def misread_sells(history_df: DataFrame, channels: Sequence[Channel]) -> DataFrame:
    """Return wallets with sells misclassified as buys, with stored and corrected net SOL flow.

    Ingestion treats BUY anywhere in the text as the action, even inside a ticker or an alias.
    """
    is_misread = F.col("is_misread")
    misread_flag = (is_buy() & has_sell_headline(F.col("description"))).alias(
        "is_misread"
    )
    return (
        extract_history_trades(history_df, channels, misread_flag)
        .groupBy("wallet_address")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(is_misread).alias("misread_sells"),
            sum_sol_if(is_misread).alias("misread_sol"),
            net_sol().alias("stored_net_sol"),
        )
        .filter(F.col("misread_sells") > 0)
        .withColumn("true_net_sol", F.col("stored_net_sol") + 2 * F.col("misread_sol"))
    )


def lost_embed_trades(history_df: DataFrame, channels: Sequence[Channel]) -> DataFrame:
    """Return distinct trades dropped because another trade from the same delivery is stored."""
    dedup_keys = ["wallet_address", "contract_address", "action", "amount_sol"]
    message_window = Window.partitionBy("message_id")
    validated_df = validate_messages(
        filter_eligible_messages(history_df, channels, BACKFILL_RULES), BACKFILL_RULES
    )
    # The rank filter is also applied before the shuffle, limiting skew from frequent redeliveries.
    first_delivery_df = (
        select_valid_trades(validated_df, *ARRIVAL_ORDER)
        .select(*EMBED_KEY, "timestamp", *dedup_keys)
        .distinct()
        .withColumn("delivery", F.rank().over(message_window.orderBy("ingest_seq")))
        .filter(F.col("delivery") == 1)
        .withColumn("kept_embed_pos", F.min("embed_pos").over(message_window))
    )
    return (
        first_row_per_group(
            first_delivery_df, ["message_id", *dedup_keys], ["embed_pos"]
        )
        .filter(F.col("embed_pos") != F.col("kept_embed_pos"))
        .select("message_id", "embed_pos", "kept_embed_pos", "timestamp", *dedup_keys)
    )
