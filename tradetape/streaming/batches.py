"""Shared streaming utilities: idempotent micro-batch sinks and exact distinct counts."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradetape.errors import require_settings
from tradetape.operators.rows import deduplicate_stream
from tradetape.sources.keyed import KeyedTable
from tradetape.sources.versioned import BatchId, VersionedTable


class LiveTable(ABC):
    """A stored table that is updated incrementally from a stream of ledger rows."""

    @abstractmethod
    def follow(
        self, trades: DataFrame, checkpoint: str, until_idle=False
    ) -> StreamingQuery:
        """Start the streaming query that updates the table. Trades may arrive out of order."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""


class MergedTable(LiveTable):
    """A live table that merges each batch into the stored rows, so it needs no streaming state."""

    def follow(
        self, trades: DataFrame, checkpoint: str, until_idle=False
    ) -> StreamingQuery:
        return for_each_batch(trades, self.update, checkpoint, until_idle)

    @abstractmethod
    def update(self, trades: DataFrame, batch: BatchId) -> None:
        """Merge ledger rows into the table, unless ``batch`` is already committed."""


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, BatchId], object],
    checkpoint: str,
    until_idle: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler`` with an id for replay detection.

    The batch id includes the query id, which is tied to the checkpoint, so batches from a query
    started with a new checkpoint are not mistaken for replays.
    """
    require_settings(stream=stream_df, checkpoint=checkpoint)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, BatchId(query_id, batch_number))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if until_idle:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", str(checkpoint)).start()


def write_stream_to_table(
    stream_df: DataFrame,
    table: KeyedTable | VersionedTable,
    checkpoint: str,
    until_idle: bool,
) -> StreamingQuery:
    """Write a stateful query's output to ``table``: upsert if it is keyed, otherwise append."""
    is_keyed = isinstance(table, KeyedTable)

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if table.current().stored_in(batch):
            # Spark only commits state when the batch is evaluated, so run replays into a no-op sink.
            batch_df.write.format("noop").mode("append").save()
        elif is_keyed:
            table.upsert(batch_df, batch)
        else:
            table.append(batch_df, batch)
            table.fold_appends()

    output_mode = "update" if is_keyed else "append"
    return for_each_batch(stream_df, write_batch, checkpoint, until_idle, output_mode)


def first_sightings(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns except ``id``, emitting each row when it first occurs."""
    return deduplicate_stream(
        stream_df, stream_df.drop("id").columns, F.xxhash64("id")
    ).drop("id")


def with_first_occurrences(
    trades: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Union the trades with a ``first_sighting`` marker row for each new ``column`` value per key.

    Counting the markers gives an exact distinct count, which streaming aggregations do not support.
    Unlike collecting a set per key, this distributes the seen values across all state partitions.
    """
    first_occurrences = first_sightings(trades.select(*keys, column, "id"))
    markers = first_occurrences.select(*keys, F.lit(True).alias("first_sighting"))
    return trades.unionByName(markers, allowMissingColumns=True)
