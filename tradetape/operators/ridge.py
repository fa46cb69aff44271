"""Distributed ridge regression on two categorical factors with too many levels for one machine."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.errors import ConvergenceError
from tradetape.operators.skew import (
    lookup_join_by_row_count,
    force_shuffle_join,
    repeated_lookup,
)
from tradetape.workspace import get_observed_metrics, row_count, write_step

MAX_ITERATIONS = 500


def fit_two_way_effects(
    observations: DataFrame, penalty: float, tolerance: float = 1e-8
) -> DataFrame:
    """Fit ``y = mean + a[row] + b[column]`` with an L2 ``penalty`` on all effects.

    Given the row effects, the optimal column effects are shrunken means. Substituting them leaves a
    positive definite system in the row effects alone. It is solved with the conjugate gradient
    variant of Chronopoulos and Gear (1989), which needs one pass over the data per iteration.

    :param observations: DataFrame with columns ``row``, ``column`` and ``y``.
    :param tolerance: maximum absolute error of any effect compared with the exact solution.
    :return: each ``row`` with its ``count`` of observations, their ``mean`` and its ``effect``.
    """
    observations = write_step(observations, mean=F.avg("y"))
    row_levels = write_step(_index_factor_levels(observations, "row"))
    column_levels = write_step(_index_factor_levels(observations, "column"))
    # Encode levels as compact ids so that iterations do not shuffle the level names.
    encoded = observations
    for factor, levels in (("row", row_levels), ("column", column_levels)):
        ids = levels.select(factor, f"{factor}_id")
        encoded = write_step(
            lookup_join_by_row_count(encoded, ids, factor, row_count(levels)).drop(
                factor, "y"
            )
        )

    with (
        repeated_lookup(encoded, "row_id", row_count(row_levels)) as join_on_row,
        repeated_lookup(
            encoded, "column_id", row_count(column_levels)
        ) as join_on_column,
    ):

        def sum_effects_by_row(column_effects: DataFrame) -> DataFrame:
            joined = join_on_column(column_effects)
            return force_shuffle_join(
                joined.groupBy("row_id").agg(F.sum("b").alias("coupled"))
            )

        def compute_coupling(steps: DataFrame) -> DataFrame:
            shrunken_mean = (F.sum("step") / (F.count("*") + penalty)).alias("b")
            return sum_effects_by_row(
                join_on_row(steps).groupBy("column_id").agg(shrunken_mean)
            )

        penalized_count = F.col("count") + penalty
        centered_sum = F.col("count") * (
            F.col("mean") - (get_observed_metrics(observations)["mean"] or 0.0)
        )
        initial_effects = column_levels.select(
            "column_id", (centered_sum / penalized_count).alias("b")
        )
        equations = row_levels.join(
            sum_effects_by_row(initial_effects), "row_id"
        ).select(
            "row_id",
            penalized_count.alias("size"),
            (centered_sum - F.col("coupled")).alias("residual"),
        )
        # The system is diagonally dominant by at least the penalty, which bounds the error.
        effects = _solve_conjugate_gradient(
            equations, compute_coupling, tolerance * penalty
        )
    return row_levels.join(force_shuffle_join(effects), "row_id").drop("row_id")


def _solve_conjugate_gradient(
    equations: DataFrame,
    compute_coupling: Callable[[DataFrame], DataFrame],
    max_residual: float,
) -> DataFrame:
    """Solve ``size * effect - coupled = residual`` for each row's ``effect``.

    :param compute_coupling: returns each row's ``coupled`` term, given a ``step`` per row effect.
    """
    zeros = dict.fromkeys(["effect", "direction", "direction_image"], F.lit(0.0))
    state = write_step(equations.withColumns(zeros))
    step = F.col("residual") / F.col("size")
    alpha = gamma = None
    for _ in range(MAX_ITERATIONS):
        state = write_step(
            state.join(
                compute_coupling(state.select("row_id", step.alias("step"))), "row_id"
            )
            .withColumn("step_image", F.col("residual") - F.col("coupled"))
            .drop("coupled"),
            gamma=F.sum(F.col("residual") * step),
            delta=F.sum(F.col("step_image") * step),
            worst=F.max(F.abs("residual")),
        )
        metrics = get_observed_metrics(state)
        if (metrics["worst"] or 0.0) <= max_residual:
            return state.select("row_id", "effect")
        beta = 0.0 if gamma is None else metrics["gamma"] / gamma
        gamma = metrics["gamma"]
        alpha = gamma / (metrics["delta"] - (beta * gamma / alpha if beta else 0.0))
        state = _conjugate_gradient_step(state, step, alpha, beta)
    raise ConvergenceError(
        f"The effects did not settle within {MAX_ITERATIONS} iterations"
    )


def _index_factor_levels(observations: DataFrame, factor: str) -> DataFrame:
    levels = observations.groupBy(factor).agg(
        F.count("*").alias("count"), F.avg("y").alias("mean")
    )
    return levels.withColumn(f"{factor}_id", F.monotonically_increasing_id())


def _conjugate_gradient_step(
    state: DataFrame, step: Column, alpha: float, beta: float
) -> DataFrame:
    with_new_direction = state.withColumns(
        {
            "direction": step + beta * F.col("direction"),
            "direction_image": F.col("step_image") + beta * F.col("direction_image"),
        }
    )
    return with_new_direction.withColumns(
        {
            "effect": F.col("effect") + alpha * F.col("direction"),
            "residual": F.col("residual") - alpha * F.col("direction_image"),
        }
    )
