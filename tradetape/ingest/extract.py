"""Extract candidate trades from chat messages. All functions accept batch or streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.functions import alerts
from tradetape.functions.times import to_utc_ntz
from tradetape.operators.rows import deduplicate_stream, with_columns_evaluated_once
from tradetape.schemas import ALERT_FIELDS

# A delivery is one arrival of a message; a redelivered message may have been edited.
DELIVERY_KEY = ["message_id", "ingest_seq"]
EMBED_KEY = [*DELIVERY_KEY, "embed_pos"]
ARRIVAL_ORDER = ["ingest_seq", "embed_pos"]

NO_EMBEDS = "no_embeds"
EMPTY_DESCRIPTION = "empty_description"
EXCLUDED = "excluded"


def explode_embeds(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per embed, with its ``embed_pos`` and ``description``.

    A message without embeds yields a single row with an ``embed_pos`` of -1.
    """
    exploded = messages.select(
        "*", F.posexplode_outer("embeds.description").alias("embed_pos", "description")
    )
    return exploded.withColumns(
        {
            "embed_pos": F.coalesce("embed_pos", F.lit(-1)),
            "timestamp": to_utc_ntz(F.col("created_at")),
        }
    ).drop("embeds", "created_at")


def with_skip_reason(embeds: DataFrame) -> DataFrame:
    """Add ``skip_reason``: why an embed cannot be a trade, or null if it is a candidate."""
    description = F.col("description")
    reason = (
        F.when(F.col("embed_pos") < 0, NO_EMBEDS)
        .when(description.isNull() | (description == ""), EMPTY_DESCRIPTION)
        .when(alerts.is_non_trade(F.col("capitals")), EXCLUDED)
    )
    upper_cased = embeds.withColumn("capitals", F.upper(description))
    return with_columns_evaluated_once(upper_cased, {"skip_reason": reason}).drop(
        "capitals"
    )


def with_alert_fields(embeds: DataFrame) -> DataFrame:
    """Add each alert field as a string column, null if it is absent or the embed is skipped."""
    text = F.when(F.col("skip_reason").isNull(), F.col("description"))
    field_exprs = {
        field: alerts.extract_field(text, field) for field in alerts.FIELD_PATTERNS
    }
    return (
        with_columns_evaluated_once(
            embeds, {**field_exprs, "action": alerts.action(text)}
        )
        .replace("", None, list(field_exprs))
        .withColumn("ticker", F.coalesce("ticker", "contract_address"))
    )


def parse_embeds(messages: DataFrame) -> DataFrame:
    """Parse each embed into a candidate trade, keeping its description and the message columns."""
    return with_alert_fields(with_skip_reason(explode_embeds(messages)))


def extract_trades(messages: DataFrame) -> DataFrame:
    """Return one candidate trade per embed of each delivery, with numeric fields as raw strings.

    Parsing happens before the shuffle. Only the parsed candidates are shuffled, to deduplicate
    rows that were ingested more than once.
    """
    candidates = parse_embeds(messages).select(
        *EMBED_KEY, "timestamp", *ALERT_FIELDS, "skip_reason"
    )
    if messages.isStreaming:
        # Streaming deduplication keeps its keys in state, so store a hash instead of the fields.
        hashed = candidates.withColumn(
            "content", F.xxhash64(F.struct("*").cast("string"))
        )
        return deduplicate_stream(
            hashed, [*EMBED_KEY, "content"], F.spark_partition_id()
        ).drop("content")
    return candidates.distinct()
