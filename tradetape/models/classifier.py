"""Train, save and apply the binary logistic regression shared by the prediction models."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REG_PARAM = 0.02


def train(
    train_df: DataFrame, features: list[Column], label_col: str, model_path: str
) -> None:
    """Fit the model and save it to ``model_path``, which must not already exist.

    One low-weight synthetic example per class acts as a prior, so the model is still defined when
    a new ledger has only one class or no training examples.
    """
    observed = train_df.select(
        _assemble_features(features), F.col(label_col).cast("double"), F.lit(1.0)
    )
    prior = train_df.sparkSession.range(0, 2, 1, 1).select(
        _assemble_features([F.lit(0)] * len(features)),
        F.col("id").cast("double"),
        F.lit(0.01),
    )
    estimator = LogisticRegression(regParam=REG_PARAM, weightCol="weight")
    estimator.fit(observed.union(prior).toDF("features", "label", "weight")).save(
        model_path
    )


def predict(df: DataFrame, features: list[Column], model_path: str) -> DataFrame:
    """Add the positive-class ``probability`` using the model saved at ``model_path``."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(df.withColumn("features", _assemble_features(features)))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def smoothed_log_odds(
    successes_col: str, trials_col: str, prior_trials: float = 4.0
) -> Column:
    """Return the log odds of a success rate, smoothed towards 50% when there are few trials."""
    pseudocount = prior_trials / 2
    return F.log(
        (F.col(successes_col) + pseudocount)
        / (F.col(trials_col) - F.col(successes_col) + pseudocount)
    )


def _assemble_features(features: list[Column]) -> Column:
    return array_to_vector(F.array(*[feature.cast("double") for feature in features]))
