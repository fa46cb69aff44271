"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradetape.errors import SettingsError
from tradetape.session import is_local
from tradetape.sources.files import FileSystemClient

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Metrics observed while materializing each DataFrame.
_OBSERVATIONS: WeakKeyDictionary[DataFrame, Observation] = WeakKeyDictionary()
# Output directory of each step.
_STEP_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Step directories created by the current job, if it uses @clears_its_steps.
_OWNED_STEP_DIRS: ContextVar[list[str]] = ContextVar("own_steps")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise SettingsError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tradetape-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **metrics: Column) -> DataFrame:
    """Checkpoint ``rows`` to avoid recomputation and truncate lineage.

    :param metrics: aggregates to compute in the same pass, for :func:`get_observed_metrics`.
    """
    get_checkpoint_dir(rows.sparkSession)
    return _store(rows, lambda observed_df: observed_df.checkpoint(), metrics)


def write_step(rows: DataFrame, **metrics: Column) -> DataFrame:
    """Like :func:`materialize`, but write to Parquet. Intended for the state of an iterative job.

    A checkpoint inherits its plan's size estimate, which compounds across iterations. A Parquet
    table reports its actual size, so each iteration's joins are planned with accurate statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(path)
        _OWNED_STEP_DIRS.get([]).append(path)
        return spark.read.schema(rows.schema).parquet(path)

    step_df = _store(rows, write_and_reload, metrics)
    _STEP_DIRS[step_df] = path
    return step_df


def delete_step_dir(step_df: DataFrame) -> None:
    """Delete the directory created by :func:`write_step`. ``step_df`` must not be read again."""
    step_dir = _STEP_DIRS.pop(step_df)
    FileSystemClient(step_df.sparkSession, step_dir).remove(step_dir)


def clears_its_steps(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result, then delete the step directories it created."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        step_dirs: list[str] = []
        token = _OWNED_STEP_DIRS.set(step_dirs)
        try:
            result_df = job(*args, **kwargs)
        finally:
            _OWNED_STEP_DIRS.reset(token)
        materialized_df = write_step(result_df)
        for step_dir in step_dirs:
            FileSystemClient(materialized_df.sparkSession, step_dir).remove(step_dir)
        return materialized_df

    return wrapper


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each step, unless the session disables it.

    By default, Spark retains shuffle files until garbage collection runs.
    """
    is_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def get_observed_metrics(materialized_df: DataFrame) -> dict:
    """Return the metrics observed during materialization, keyed by name."""
    return _OBSERVATIONS[materialized_df].get


def row_count(rows: DataFrame) -> int:
    """Return the row count, without running a Spark job if this module materialized ``rows``."""
    return get_observed_metrics(rows)["rows"] if rows in _OBSERVATIONS else rows.count()


def _store(
    rows: DataFrame, save: Callable[[DataFrame], DataFrame], metrics: dict
) -> DataFrame:
    observation = Observation()
    aggregates = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    materialized_df = save(rows.observe(observation, *aggregates))
    _OBSERVATIONS[materialized_df] = observation
    return materialized_df
