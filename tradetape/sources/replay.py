"""Replay a stored table as a stream, to backfill or test a streaming job."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.sources.files import FileSystemClient
from tradetape.workspace import new_scratch_path

DEFAULT_BATCHES = 3


def replay_in_order(
    df: DataFrame, order_by: str, num_batches: int = DEFAULT_BATCHES
) -> Iterator[DataFrame]:
    """Replay rows in batches of roughly equal size, split into ascending ranges of ``order_by``."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = df.agg(F.percentile_approx(order_by, quantiles)).first()[0] or []
    batch_col = sum(
        ((F.col(order_by) > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    return _replay_batches(df, batch_col, num_batches)


def replay_by_hash(
    df: DataFrame, key: str, num_batches: int = DEFAULT_BATCHES
) -> Iterator[DataFrame]:
    """Replay rows in batches assigned by a hash of ``key``, so that data arrives out of order."""
    return _replay_batches(df, F.pmod(F.xxhash64(key), F.lit(num_batches)), num_batches)


def _replay_batches(
    df: DataFrame, batch_col: Column, num_batches: int
) -> Iterator[DataFrame]:
    """Move one batch at a time into the source folder, yielding the same file stream after each."""
    spark = df.sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    fs = FileSystemClient(spark, replay_dir)
    df.withColumn("batch", batch_col).write.partitionBy("batch").parquet(
        f"{replay_dir}/waiting"
    )
    # An empty file triggers a first micro-batch, so the job creates its tables even with no input.
    df.limit(0).write.parquet(f"{replay_dir}/landed/start")
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    stream_df = reader.parquet(f"{replay_dir}/landed")
    for batch_number in range(num_batches):
        if fs.exists(f"{replay_dir}/waiting/batch={batch_number}"):
            fs.publish(
                f"{replay_dir}/waiting/batch={batch_number}",
                f"{replay_dir}/landed/{batch_number}",
            )
        yield stream_df
