"""Wallet segmentation by activity, trade size, buy share and win share."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.errors import ConvergenceError
from tradetape.functions.trades import is_buy, is_sell, is_win
from tradetape.workspace import get_observed_metrics, write_step

FEATURES = ("log_trades", "log_size", "buy_share", "win_share")
MAX_UNEXPLAINED_VARIANCE = 0.5
MAX_STARTS = 10


def wallet_segments(ledger: DataFrame, segments: int = 6) -> DataFrame:
    """Return each wallet's four features and its ``segment`` from k-means on standardised values.

    K-means can converge to a poor local optimum, so it is restarted with a new seed until the
    segments explain at least half of the variance. Raises ``ConvergenceError`` if no run does.
    """
    win_share = F.try_divide(F.count_if(is_win()), F.count_if(is_sell()))
    wallet_features = write_step(
        ledger.groupBy("wallet_address").agg(
            F.log(F.count("*")).alias("log_trades"),
            F.log1p(F.sum(F.abs("amount_sol")).cast("double") / F.count("*")).alias(
                "log_size"
            ),
            (F.count_if(is_buy()) / F.count("*")).alias("buy_share"),
            F.coalesce(win_share, F.lit(0.0)).alias("win_share"),
        ),
        **{f"mean_{name}": F.avg(name) for name in FEATURES},
        **{f"spread_{name}": F.stddev_pop(name) for name in FEATURES},
    )
    stats = get_observed_metrics(wallet_features)
    standardised = [
        (F.col(name) - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
        for name in FEATURES
        if (stats[f"spread_{name}"] or 0.0) > 1e-12
    ]
    if not standardised:
        return wallet_features.withColumn("segment", F.lit(0))

    feature_vectors = wallet_features.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    max_training_cost = MAX_UNEXPLAINED_VARIANCE * stats["rows"] * len(standardised)
    for seed in range(MAX_STARTS):
        model = KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment").fit(
            feature_vectors
        )
        if model.summary.trainingCost <= max_training_cost:
            return model.transform(feature_vectors).drop("features")
    raise ConvergenceError(
        f"In {MAX_STARTS} starts, {segments} segments never explained half of the variance"
    )
