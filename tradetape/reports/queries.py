"""Entry points that load input tables from a data directory and run each report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradetape.reports import (
    dollars,
    estimates,
    holdings,
    holds,
    lots,
    names,
    positions,
    price_moves,
    rankings,
    timelines,
    tokens,
    wallets,
)
from tradetape.sources.tables import (
    AS_OF,
    message_history,
    trade_quantities,
    wallet_transactions,
    get_watched_channels,
)


def wallet_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time win rate, volumes, gain and ROI of each wallet with at least one sell."""
    return wallets.wallet_scorecard(wallet_transactions(spark, data_dir))


def trailing_pnl(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each wallet's trailing 1-, 7- and 30-day net SOL flow."""
    return wallets.trailing_pnl(wallet_transactions(spark, data_dir), as_of)


def trailing_roi(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each wallet's trailing 1-, 7- and 30-day net SOL flow as a percentage of its buys."""
    return wallets.trailing_roi(wallet_transactions(spark, data_dir), as_of)


def hold_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time from each buy to each later sell of the same token by the same wallet."""
    return holds.hold_times(wallet_transactions(spark, data_dir))


def wallet_hold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each wallet's hold times across all its buy-sell pairs."""
    return holds.wallet_hold_summary(wallet_transactions(spark, data_dir))


def last_buy_hold_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sell to the most recent preceding buy of the same token."""
    return holds.last_buy_hold_times(wallet_transactions(spark, data_dir))


def wallet_token_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gain and ROI per wallet and token."""
    return positions.wallet_token_pnl(wallet_transactions(spark, data_dir))


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each wallet's trades in a token into round trips that end with a full sell."""
    return positions.round_trips(wallet_transactions(spark, data_dir))


def cost_basis_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sell's realized PnL against the cost basis of the portion sold."""
    return positions.cost_basis_pnl(wallet_transactions(spark, data_dir))


def fifo_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the buys in the message history into lots matched to later sells in FIFO order."""
    return lots.fifo_lots(_load_priced_trades(spark, data_dir))


def unrealized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's realized PnL on sold lots and unrealized PnL on open lots."""
    return lots.unrealized_pnl(_load_priced_trades(spark, data_dir))


def price_after_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token price movements 5 minutes, 1 hour and 1 day after each wallet's buys."""
    ledger = wallet_transactions(spark, data_dir)
    return price_moves.price_after_buys(ledger, trade_quantities(spark, data_dir))


def wallet_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of tokens each wallet held concurrently."""
    return holdings.wallet_exposure(wallet_transactions(spark, data_dir))


def token_holders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily number of wallets holding each token."""
    return holdings.token_holders_daily(wallet_transactions(spark, data_dir))


def trailing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing PnL and ROI reports as of each historical date."""
    return timelines.trailing_history(wallet_transactions(spark, data_dir))


def wallet_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's maximum drawdown in cumulative net SOL flow."""
    return timelines.wallet_drawdown(wallet_transactions(spark, data_dir))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's longest and current streaks of winning and non-winning sells."""
    return timelines.win_streaks(wallet_transactions(spark, data_dir))


def outsized_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buys that far exceed the wallet's trailing mean buy size."""
    return timelines.outsized_buys(wallet_transactions(spark, data_dir))


def alias_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's alias history with effective dates."""
    return names.alias_history(wallet_transactions(spark, data_dir))


def ambiguous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aliases and tickers shared by multiple addresses."""
    return names.ambiguous_names(wallet_transactions(spark, data_dir))


def weekly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten wallets by net SOL flow."""
    return rankings.weekly_leaderboard(wallet_transactions(spark, data_dir))


def pnl_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-month wallet transitions between PnL quintiles."""
    return rankings.pnl_persistence(wallet_transactions(spark, data_dir))


def wallet_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and net SOL flow for wallet cohorts defined by first trade week."""
    return rankings.wallet_cohorts(wallet_transactions(spark, data_dir))


def early_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each wallet is among the first buyers of popular tokens."""
    return rankings.early_buyers(wallet_transactions(spark, data_dir))


def token_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's volumes, ROI and number of profitable wallets."""
    return tokens.token_scorecard(wallet_transactions(spark, data_dir))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trade counts and volumes by day, month and all time, per side and overall."""
    return tokens.volume_rollup(wallet_transactions(spark, data_dir))


def market_cap_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly market cap candles per token from the buy alerts in the message history."""
    return tokens.market_cap_candles(_load_trades_with_scaled_cap(spark, data_dir))


def entry_cap_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ROI bucketed by the market cap at each position's first buy."""
    return tokens.entry_cap_performance(_load_trades_with_scaled_cap(spark, data_dir))


def sol_usd_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly SOL/USD exchange rate."""
    return dollars.sol_usd_rate(wallet_transactions(spark, data_dir))


def wallet_usd_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's buy and sell volumes in USD."""
    return dollars.wallet_usd_flows(wallet_transactions(spark, data_dir))


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct wallet and token counts over the trailing 1, 7 and 30 days."""
    return estimates.approx_active_wallets(wallet_transactions(spark, data_dir))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles per week and side."""
    return estimates.approx_trade_size_quantiles(wallet_transactions(spark, data_dir))


def approx_trending_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's most traded tokens with approximate counts."""
    return estimates.approx_trending_tokens(wallet_transactions(spark, data_dir))


def approx_hold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each token's hold time quantiles across all its buy-sell pairs."""
    return estimates.approx_hold_quantiles(wallet_transactions(spark, data_dir))


def _load_trades_with_scaled_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    history = message_history(spark, data_dir)
    return tokens.trades_with_scaled_cap(history, get_watched_channels(spark, data_dir))


def _load_priced_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return lots.priced_trades(
        message_history(spark, data_dir), get_watched_channels(spark, data_dir)
    )
