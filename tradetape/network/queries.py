"""Run the network analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tradetape.network import affinity, copying, rotation
from tradetape.sources.tables import wallet_transactions


def copy_trade_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets that repeatedly buy seconds after another wallet, with each side's net SOL."""
    return copying.copy_trade_pairs(wallet_transactions(spark, data_dir))


def copy_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of wallets connected directly or indirectly by copy trading."""
    ledger = wallet_transactions(spark, data_dir)
    return copying.copy_rings(copying.build_follow_edges(ledger), ledger)


def wallet_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each wallet's copy trading influence with PageRank."""
    return copying.wallet_influence(
        copying.build_follow_edges(wallet_transactions(spark, data_dir))
    )


def copy_chain_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each copy trader back to the nearest wallet that copies no other wallet."""
    return copying.copy_chain_origins(
        copying.build_follow_edges(wallet_transactions(spark, data_dir))
    )


def token_co_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find token pairs that are frequently bought by the same wallets."""
    return affinity.token_co_buys(wallet_transactions(spark, data_dir))


def token_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the SOL that wallets moved directly from one token into another."""
    return rotation.token_rotation(wallet_transactions(spark, data_dir))


def approx_similar_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallet pairs that bought similar sets of tokens, which may indicate a common owner."""
    return affinity.similar_wallets(wallet_transactions(spark, data_dir))


def wallet_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of wallets that trade the same tokens at about the same times."""
    return affinity.wallet_communities(wallet_transactions(spark, data_dir))
