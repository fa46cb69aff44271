"""Predict whether a position will be profitable from point-in-time features at its first buy."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.functions.times import time_literal
from tradetape.functions.trades import (
    POSITION_KEY,
    TRADE_SORT_KEY,
    is_buy,
    is_sell,
    is_win,
    signed_sol_amount,
)
from tradetape.models import classifier
from tradetape.operators.ordered import asof_join_running_totals
from tradetape.workspace import materialize

TRACK_RECORD_KEYS = {"wallet": "wallet_address", "token": "contract_address"}


def position_profit_model(
    ledger: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on the ledger as of ``cutoff`` and score positions opened at or after it.

    ``profitable`` is the observed outcome to date, for evaluating ``probability``.
    """
    cutoff_ts = time_literal(cutoff)
    entries = materialize(
        _with_track_records(_label_position_entries(ledger, cutoff_ts), ledger)
    )
    is_holdout = F.col("timestamp") >= cutoff_ts
    classifier.train(
        entries.filter(~is_holdout),
        _feature_columns(),
        "profitable_at_cutoff",
        model_path,
    )
    return classifier.predict(
        entries.filter(is_holdout), _feature_columns(), model_path
    ).select(
        *POSITION_KEY,
        F.col("timestamp").alias("opened_at"),
        "profitable",
        "probability",
    )


def _label_position_entries(ledger: DataFrame, cutoff: Column) -> DataFrame:
    """Return each position's first buy, labeled with profitability to date and as of the cutoff."""
    cash_flow_before_cutoff = F.when(F.col("timestamp") < cutoff, signed_sol_amount())
    return (
        ledger.groupBy(POSITION_KEY)
        .agg(
            F.min(F.when(is_buy(), F.struct(*TRADE_SORT_KEY, "amount_sol"))).alias(
                "buy"
            ),
            (F.sum(signed_sol_amount()) > 0).alias("profitable"),
            (F.sum(cash_flow_before_cutoff) > 0).alias("profitable_at_cutoff"),
        )
        .filter(F.col("buy").isNotNull())
        .select("*", "buy.timestamp", "buy.id", "buy.amount_sol")
        .drop("buy")
    )


def _with_track_records(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add per-wallet and per-token running totals of trades strictly before each position entry."""
    # Sum log-scaled amounts so that a single misparsed amount does not dominate the total.
    log_amount = F.log1p(F.abs("amount_sol"))
    metrics = {
        "buys": is_buy().cast("int"),
        "sells": is_sell().cast("int"),
        "wins": is_win().cast("int"),
        "paid": F.when(is_buy(), log_amount),
        "received": F.when(is_sell(), log_amount),
    }
    for entity, join_key in TRACK_RECORD_KEYS.items():
        entity_metrics = {f"{entity}_{name}": expr for name, expr in metrics.items()}
        entries = asof_join_running_totals(
            materialize(entries), ledger, join_key, entity_metrics
        )
        entries = entries.fillna(0, list(entity_metrics))
    return entries


def _feature_columns() -> list[Column]:
    features = [F.log1p(F.abs("amount_sol"))]
    for entity in TRACK_RECORD_KEYS:
        features += [
            classifier.smoothed_log_odds(f"{entity}_wins", f"{entity}_sells"),
            F.log1p(f"{entity}_received") - F.log1p(f"{entity}_paid"),
            F.log1p(f"{entity}_sells") - F.log1p(f"{entity}_buys"),
        ]
    return features
