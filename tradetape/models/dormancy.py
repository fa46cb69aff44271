"""Predict which active wallets will become dormant, so the watch list can be pruned."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.functions.times import DAY, micros_between, time_literal
from tradetape.functions.trades import is_sell
from tradetape.models import classifier
from tradetape.workspace import materialize

ACTIVE_DAYS = 30
INACTIVE_DAYS = 14
TRAINING_SNAPSHOTS = 3


def wallet_dormancy_model(
    ledger: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Predict the probability that each wallet active at ``cutoff`` makes no trade for two weeks.

    The model is trained on earlier snapshots whose two-week label windows end by ``cutoff``.
    ``went_dormant`` is the ground-truth label for evaluating ``probability``.
    """
    cutoffs = [
        cutoff - timedelta(days=INACTIVE_DAYS * n)
        for n in range(TRAINING_SNAPSHOTS + 1)
    ]
    snapshots = materialize(_build_snapshots(ledger, cutoffs))
    is_current = F.col("cutoff") == time_literal(cutoff)
    classifier.train(
        snapshots.filter(~is_current), _feature_columns(), "went_dormant", model_path
    )
    return classifier.predict(
        snapshots.filter(is_current), _feature_columns(), model_path
    ).select("wallet_address", "recent_trades", "went_dormant", "probability")


def _build_snapshots(ledger: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Compute recent activity features and the dormancy label per cutoff and active wallet."""
    age = F.col("age")
    days_before_cutoff = F.when(age > 0, age / DAY)
    return (
        ledger.withColumn("cutoff", F.explode(F.array(*map(time_literal, cutoffs))))
        .withColumn("age", micros_between(F.col("timestamp"), F.col("cutoff")))
        .filter((age > -INACTIVE_DAYS * DAY) & (age <= ACTIVE_DAYS * DAY))
        .groupBy("cutoff", "wallet_address")
        .agg(
            F.count(days_before_cutoff).alias("recent_trades"),
            F.count_if(days_before_cutoff <= 7).alias("last_week_trades"),
            F.count_if((age > 0) & is_sell()).alias("recent_sells"),
            F.bit_count(
                F.bit_or(F.pow(2, F.floor(days_before_cutoff)).cast("long"))
            ).alias("active_days"),
            F.min(days_before_cutoff).alias("idle_days"),
            F.max(days_before_cutoff).alias("known_days"),
            (F.min(age) > 0).alias("went_dormant"),
        )
        .filter(F.col("recent_trades") > 0)
    )


def _feature_columns() -> list[Column]:
    avg_gap_days = F.col("known_days") / F.col("active_days")
    return [
        F.log1p("recent_trades"),
        F.log1p("last_week_trades"),
        F.log1p("active_days"),
        F.col("idle_days"),
        F.col("known_days"),
        F.log1p(F.col("idle_days") / avg_gap_days),
        classifier.smoothed_log_odds("recent_sells", "recent_trades"),
    ]
