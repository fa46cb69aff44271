"""Run individual ingest and wallet report steps against a data directory.

Use these to inspect a step's output when a metric looks wrong or the alert format changes. They
call the same functions as the jobs do.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetape.functions import alerts
from tradetape.functions.numbers import plain_number, round_two_places
from tradetape.functions.times import (
    from_epoch_micros,
    micros_between,
    to_utc_ntz,
    round_to_seconds,
)
from tradetape.functions.trades import POSITION_KEY, net_cash_flow, roi
from tradetape.ingest import extract, rules, validate
from tradetape.ingest.extract import DELIVERY_KEY, EMBED_KEY
from tradetape.reports import holds, wallets
from tradetape.schemas import NUMBER_TYPES
from tradetape.sources import ledger, messages, tables
from tradetape.sources.replay import replay_in_order
from tradetape.sources.scratch import copy_ledger
from tradetape.sources.tables import AS_OF, wallet_transactions
from tradetape.sources.versioned import VersionedTable
from tradetape.streaming.batches import write_stream_to_table
from tradetape.workspace import materialize, new_scratch_path

_HEADER_COLUMNS = [*DELIVERY_KEY, "channel_id", "author_id"]


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live feed as a stream and return the extracted candidate trades."""
    table = VersionedTable(spark, new_scratch_path(spark, "candidates"))
    checkpoint = new_scratch_path(spark, "checkpoint")
    for stream in replay_in_order(tables.live_messages(spark, data_dir), "ingest_seq"):
        candidates = extract.extract_trades(stream)
        write_stream_to_table(
            candidates, table, checkpoint, until_idle=True
        ).awaitTermination()
    return table.read()


def channel_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the message history to the watched channels, as a backfill does."""
    history = tables.message_history(spark, data_dir)
    return messages.filter_by_channels(
        history, tables.get_watched_channels(spark, data_dir)
    ).select(_HEADER_COLUMNS)


def self_author_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter live messages to the watched channels, excluding the listener's own messages."""
    live = tables.live_messages(spark, data_dir)
    channels = tables.get_watched_channels(spark, data_dir)
    return rules.filter_eligible_messages(live, channels, rules.LIVE_RULES).select(
        _HEADER_COLUMNS
    )


def utc_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each history row's creation time to the UTC timestamp used for its trade."""
    history = tables.message_history(spark, data_dir)
    return history.select(
        *DELIVERY_KEY, to_utc_ntz(F.col("created_at")).alias("timestamp")
    )


def explode_embeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the message history into one row per embed with a non-empty description."""
    return _select_per_embed(
        _load_embeds(spark, data_dir).filter(F.col("description") != ""), "description"
    )


def exclude_non_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out transfers and other non-trade embeds."""
    return _select_per_embed(_load_alerts(spark, data_dir), "description")


def extract_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alert as a buy or a sell."""
    action = alerts.action(F.col("description")).alias("action")
    return _select_per_embed(_load_alerts(spark, data_dir), action)


def extract_wallet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each alert's wallet address (the first address in backticks)."""
    return _extract_text_field(spark, data_dir, "wallet_address")


def extract_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each alert's wallet alias (the first bold span)."""
    return _extract_text_field(spark, data_dir, "wallet_alias")


def extract_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each alert's contract address (the address just above the transaction link)."""
    return _extract_text_field(spark, data_dir, "contract_address")


def extract_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each alert's ticker (the bold hashtag after the link emoji), with no fallback."""
    return _extract_text_field(spark, data_dir, "ticker")


def ticker_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each alert's ticker, falling back to the contract address if it is missing."""
    return _select_per_embed(
        extract.with_alert_fields(_load_alerts(spark, data_dir)), "ticker"
    )


def extract_amount_sol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SOL amount paid or received from each alert."""
    return _extract_numeric_field(spark, data_dir, "amount_sol")


def extract_amount_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each alert's USD amount (the value in parentheses)."""
    return _extract_numeric_field(spark, data_dir, "amount_usd")


def extract_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each alert's market cap as raw text, including any K or M suffix."""
    return _extract_text_field(spark, data_dir, "market_cap")


def extract_sold_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the percentage of the holding sold from each alert."""
    return _extract_numeric_field(spark, data_dir, "sold_percent")


def extract_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each alert's PnL (the value after the rising chart emoji)."""
    return _extract_numeric_field(spark, data_dir, "pnl")


def live_embed_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embeds skipped because an earlier embed in their delivery stops the listener."""
    channels = tables.get_watched_channels(spark, data_dir)
    live = rules.filter_eligible_messages(
        tables.live_messages(spark, data_dir), channels, rules.LIVE_RULES
    )
    validated = rules.validate_messages(live, rules.LIVE_RULES)
    return _select_per_embed(validated.filter(F.col("verdict") == rules.CUT_OFF))


def first_trade_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first trade of each history message in a watched channel, and its source embed."""
    history = tables.message_history(spark, data_dir)
    return rules.extract_history_trades(
        history, tables.get_watched_channels(spark, data_dir)
    )


def lenient_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged numeric fields to the ledger's decimal types; failed casts become null."""
    numeric_cols = [
        _cast_to_ledger_type(plain_number(F.col(name)), name)
        for name in validate.STRICT_NUMERIC_COLUMNS
    ]
    return tables.staged_trades(spark, data_dir).select("stage_id", *numeric_cols)


def market_cap_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged market cap with the backfill, live and correctly scaled parsers."""
    parsers = {
        "backfill_cap": validate.padded_market_cap,
        "live_cap": validate.unsuffixed_market_cap,
        "scaled_cap": validate.scaled_market_cap,
    }
    text = F.col("market_cap")
    parsed_cols = [
        _cast_to_ledger_type(parse(text), "market_cap").alias(name)
        for name, parse in parsers.items()
    ]
    return tables.staged_trades(spark, data_dir).select("stage_id", text, *parsed_cols)


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing required fields of each incomplete staged trade."""
    incomplete = _staged_trades_by_verdict(spark, data_dir, validate.MISSING_FIELDS)
    return incomplete.select("stage_id", "missing_fields")


def ledger_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values of staged trades whose action or numbers violate ledger constraints."""
    rejected = _staged_trades_by_verdict(spark, data_dir, validate.OUT_OF_RANGE)
    return rejected.select("stage_id", "action", *NUMBER_TYPES)


def ticker_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and stored (truncated) ticker of each valid staged trade."""
    valid = _staged_trades_by_verdict(spark, data_dir, validate.VALID)
    return valid.select(
        "stage_id", "ticker", F.col("trade.ticker").alias("stored_ticker")
    )


def ledger_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid staged trades onto the ledger schema, omitting the randomly generated IDs."""
    return _staged_ledger_rows(spark, data_dir).drop("id")


def trade_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid staged trades and their distinct, well-formed UUIDs per day."""
    is_uuid = F.col("id").rlike(r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z")
    return (
        _staged_ledger_rows(spark, data_dir)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("trades"),
            F.count_distinct(F.when(is_uuid, F.col("id"))).alias("distinct_uuids"),
        )
    )


def new_messages_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid staged trades whose message is not yet in the ledger."""
    valid = _staged_trades_by_verdict(spark, data_dir, validate.VALID).select(
        "message_id", "stage_id"
    )
    existing = wallet_transactions(spark, data_dir)
    return ledger.filter_new_messages(materialize(valid), existing, may_repeat=True)


def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a date-partitioned copy of the full ledger and read it back."""
    return copy_ledger(spark, data_dir).read()


def side_filter(spark: SparkSession, data_dir: str, side: str = "SELL") -> DataFrame:
    """Filter the ledger to one trade side. Sells determine which wallets the scorecard lists."""
    return wallet_transactions(spark, data_dir).filter(F.col("action") == side)


def trailing_filter(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Filter the ledger to a trailing time window."""
    return wallet_transactions(spark, data_dir).filter(wallets.in_horizon(days, as_of))


def latest_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's latest alias, as shown in the reports."""
    return wallets.latest_aliases(wallet_transactions(spark, data_dir))


def attach_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per position and attach the wallet's latest alias."""
    trades = wallet_transactions(spark, data_dir)
    return wallets.attach_alias(
        trades.groupBy(POSITION_KEY).agg(F.count("*").alias("trades")), trades
    )


def side_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's unrounded buy and sell totals."""
    return wallets.side_totals(wallet_transactions(spark, data_dir)).drop(
        "wallet_alias"
    )


def wallet_side_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded scorecard inputs for each wallet with at least one sell."""
    return wallets.scorecard_totals(wallet_transactions(spark, data_dir))


def distinct_sell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sell messages and distinct tokens sold for each wallet with sells."""
    return wallets.wallet_sell_stats(wallet_transactions(spark, data_dir)).drop(
        "successful_sells"
    )


def winning_sells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sell messages that reported a profit for each wallet with sells."""
    sell_stats = wallets.wallet_sell_stats(wallet_transactions(spark, data_dir))
    return sell_stats.select("wallet_address", "successful_sells")


def trailing_flows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each wallet's unrounded buy and sell totals in SOL for the last 1, 7 and 30 days."""
    return wallets.trailing_flows(wallet_transactions(spark, data_dir), as_of).drop(
        "wallet_alias"
    )


def net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's exact net cash flow in SOL (sells minus buys)."""
    return side_totals(spark, data_dir).select(
        "wallet_address", net_cash_flow().alias("net_sol")
    )


def round_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's net cash flow, both exact and rounded as in the reports."""
    return net_flow(spark, data_dir).withColumn(
        "shown", round_two_places(F.col("net_sol"))
    )


def safe_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's all-time ROI percentage; null for wallets with no buys."""
    return side_totals(spark, data_dir).select(
        "wallet_address", roi().alias("roi_percentage")
    )


def rank_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all wallets by all-time ROI, nulls first."""
    return wallets.rank_wallets(safe_percentage(spark, data_dir), "roi_percentage")


def buy_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and time range of the earlier buys paired with each sell for hold times."""
    return holds.summarize_pairs_per_sell(wallet_transactions(spark, data_dir)).select(
        *POSITION_KEY,
        from_epoch_micros(F.col("micros")).alias("sold_at"),
        F.col("buys").alias("pairs"),
        from_epoch_micros(F.col("first_buy")).alias("first_bought_at"),
        from_epoch_micros(F.col("last_buy")).alias("last_bought_at"),
    )


def elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds between each position's first and last trade, rounded like hold times."""
    duration = round_to_seconds(micros_between(F.min("timestamp"), F.max("timestamp")))
    return (
        wallet_transactions(spark, data_dir)
        .groupBy(POSITION_KEY)
        .agg(duration.alias("seconds"))
    )


def _load_embeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.explode_embeds(tables.message_history(spark, data_dir))


def _select_per_embed(embeds: DataFrame, *cols: str | Column) -> DataFrame:
    """Select the embed key and ``cols``, deduplicating rows that were ingested more than once."""
    return embeds.select(*EMBED_KEY, *cols).distinct()


def _load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.with_skip_reason(_load_embeds(spark, data_dir)).filter(
        F.col("skip_reason").isNull()
    )


def _extract_text_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    text = alerts.extract_field(F.col("description"), field)
    return _select_per_embed(
        _load_alerts(spark, data_dir), F.nullif(text, F.lit("")).alias(field)
    )


def _extract_numeric_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    number = _cast_to_ledger_type(plain_number(F.col(field)), field)
    return _extract_text_field(spark, data_dir, field).select(*EMBED_KEY, number)


def _cast_to_ledger_type(numeric_text: Column, field: str) -> Column:
    return numeric_text.try_cast(NUMBER_TYPES[field]).alias(field)


def _staged_trades_by_verdict(
    spark: SparkSession, data_dir: str, verdict: str
) -> DataFrame:
    validated = validate.validate_trades(tables.staged_trades(spark, data_dir))
    return validated.filter(F.col("verdict") == verdict)


def _staged_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.to_ledger_rows(
        _staged_trades_by_verdict(spark, data_dir, validate.VALID).select("trade.*")
    )
