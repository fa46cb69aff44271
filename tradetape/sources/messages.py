"""Read chat messages from files landed by a collector, and filter them by channel."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tradetape.errors import SettingsError
from tradetape.schemas import MESSAGES_SCHEMA
from tradetape.sources.json_export import parse_lines

# Extra column for JSON sources. It holds the raw text of a corrupt line, in a row whose message
# fields are null, so that the load can quarantine it.
CORRUPT_LINE = "corrupt_line"


class Channel(NamedTuple):
    """A channel to load, and the listener's own account id in that channel."""

    channel_id: int
    listener_id: int | None = None


def read_messages(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all messages under ``path``.

    A null ``ingest_seq`` is filled with a negative content hash, so duplicates stay identical, an
    edit counts as a separate delivery, and ordering is deterministic across runs.
    """
    return _load_messages(spark.read, path, file_format)


def stream_messages(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like :func:`read_messages`, as a stream that picks up new files as they land."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_messages(reader, path, file_format)


def _load_messages(
    reader: DataFrameReader | DataStreamReader, path: str, file_format: str
) -> DataFrame:
    if file_format == "json":
        lines = reader.text(path).filter(F.col("value").rlike(r"\S"))
        unnumbered_lines = lines.selectExpr("NULL AS line_id", "value AS payload")
        parsed_df = parse_lines(unnumbered_lines, collected=True)
        messages = parsed_df.select("message.*", F.col("payload").alias(CORRUPT_LINE))
    else:
        messages = reader.schema(MESSAGES_SCHEMA).format(file_format).load(path)
    content_hash = F.xxhash64(
        "channel_id", "author_id", "created_at", F.to_json("embeds")
    )
    return messages.withColumn(
        "ingest_seq", F.coalesce("ingest_seq", content_hash.bitwiseOR(-(2**63)))
    )


def select_channels(
    channels: DataFrame, requested_ids: Sequence[int] | None = None
) -> list[Channel]:
    """Look up ``requested_ids`` in the channel settings table, defaulting to watched channels."""
    is_selected = (
        F.col("watched")
        if requested_ids is None
        else F.col("channel_id").isin(list(requested_ids))
    )
    selected = [
        Channel(*row)
        for row in channels.filter(is_selected).select(*Channel._fields).collect()
    ]
    unknown_ids = set(requested_ids or ()) - {
        channel.channel_id for channel in selected
    }
    if unknown_ids:
        raise SettingsError(
            f"Unknown channel: {', '.join(map(str, sorted(unknown_ids)))}"
        )
    return sorted(selected)


def filter_by_channels(messages: DataFrame, channels: Sequence[Channel]) -> DataFrame:
    """Keep messages from ``channels``, plus corrupt lines, whose channel is unknown."""
    is_selected = F.col("channel_id").isin([channel.channel_id for channel in channels])
    if CORRUPT_LINE in messages.columns:
        is_selected |= F.col(CORRUPT_LINE).isNotNull()
    return messages.filter(is_selected)


def exclude_listener_messages(
    messages: DataFrame, channels: Sequence[Channel]
) -> DataFrame:
    """Drop messages posted by the listener's own account in ``channels``."""
    listener_conditions = [
        F.col("channel_id").eqNullSafe(channel_id)
        & F.col("author_id").eqNullSafe(listener_id)
        for channel_id, listener_id in channels
    ]
    return messages.filter(~reduce(or_, listener_conditions, F.lit(False)))
