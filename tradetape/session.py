"""SparkSession setup for the CLI, and tuning settings that the library reads from any session."""

from typing import NamedTuple

from pyspark.sql import SparkSession

# Static configuration that must be set before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming jobs checkpoint in every micro-batch, so clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression dominates micro-batch planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied unless already set by the cluster or the caller.
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a few hundred date partitions is faster on the driver than with one task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Late rows are never dropped, so state is unbounded: keep it on disk and checkpoint changelogs.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local file system, the default checkpoint file manager spawns several processes per file.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


class Threshold(NamedTuple):
    """A configurable row count threshold that selects between two equivalent query plans."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Minimum rows per slice when splitting a hot key.
MIN_SLICE_ROWS = Threshold("spark.tradetape.minSliceRows", 20_000)
# Maximum rows to broadcast, assuming narrow rows of addresses and metrics.
MAX_BROADCAST_ROWS = Threshold("spark.tradetape.maxBroadcastRows", 100_000)
# Target rows sorted per task when joining two large tables.
ROWS_PER_TASK = Threshold("spark.tradetape.taskRows", 250_000)
# Rows per side of a tile in a many-to-many join.
TILE_ROWS = Threshold("spark.tradetape.tileRows", 1_000)
# Group size at which a group is treated as dense and excluded from direct pair generation.
DENSE_GROUP_ROWS = Threshold("spark.tradetape.crowdRows", 150)


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tradetape")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    defaults = dict(PREFERRED_SETTINGS)
    if is_local(spark):
        defaults |= LOCAL_SETTINGS
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of shuffle tasks for the session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
