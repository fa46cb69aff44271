"""Run the models on a data directory. Trained models are saved in the shared scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradetape.models import (
    backtest,
    dormancy,
    position_profit,
    pumps,
    recommendations,
    segments,
    skill,
)
from tradetape.sources.tables import wallet_transactions
from tradetape.workspace import new_scratch_path

PROFIT_CUTOFF = datetime(2024, 1, 1)
DORMANCY_CUTOFF = datetime(2024, 1, 17)


def wallet_skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each wallet's skill, controlling for the tokens it traded."""
    return skill.wallet_skill_ratings(wallet_transactions(spark, data_dir))


def position_profit_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = PROFIT_CUTOFF
) -> DataFrame:
    """Predict the probability of profit, at first buy, of each position opened since ``cutoff``."""
    ledger = wallet_transactions(spark, data_dir)
    return position_profit.position_profit_model(
        ledger, cutoff, new_scratch_path(spark, "model")
    )


def wallet_dormancy_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DORMANCY_CUTOFF
) -> DataFrame:
    """Predict the probability that each wallet active at ``cutoff`` becomes dormant."""
    ledger = wallet_transactions(spark, data_dir)
    return dormancy.wallet_dormancy_model(
        ledger, cutoff, new_scratch_path(spark, "model")
    )


def wallet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wallets into six segments by trading style."""
    return segments.wallet_segments(wallet_transactions(spark, data_dir))


def token_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten tokens per wallet and flag the held-out token if it is among them."""
    return recommendations.backtest_recommendations(
        wallet_transactions(spark, data_dir)
    )


def pump_scheme_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each token for coordinated buying followed by selling to later buyers."""
    return pumps.pump_scheme_scores(wallet_transactions(spark, data_dir))


def follow_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly returns of wallets with a strong point-in-time scorecard against the rest."""
    return backtest.follow_backtest(wallet_transactions(spark, data_dir))
