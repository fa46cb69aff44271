"""Strict parser for raw JSON Lines chat exports: each line is a valid message or a corrupt record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetape.functions.times import MINUTE, to_epoch_micros
from tradetape.operators.ordered import with_row_number
from tradetape.operators.rows import with_columns_evaluated_once
from tradetape.schemas import MESSAGES_SCHEMA
from tradetape.sources.versioned import publish
from tradetape.workspace import materialize

ID_FIELDS = ("message_id", "channel_id", "author_id")

# Values are read as variants, because a string column would accept a number or an object as text.
LINE_SCHEMA = """struct<
    message_id: variant, channel_id: variant, author_id: variant, created_at: variant,
    embeds: variant, ingest_seq: variant
>"""
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# ISO 8601. Capture groups: the local time, then the sign, hours and minutes of the UTC offset.
ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
    r"(?:Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))\z"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path``, numbering lines by file name and position in the file."""
    lines = spark.read.text(path).select(
        F.col("value").alias("payload"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    order_by = [F.col("file"), F.col("block"), F.col("place")]
    return with_row_number(lines, "line_id", order_by).select("line_id", "payload")


def parse_lines(lines: DataFrame, collected: bool = False) -> DataFrame:
    """Return each ``line_id`` with its parsed ``message``, or its raw ``payload`` if corrupt.

    :param collected: whether the lines come from a collector rather than an export. If so, ids may
        also be JSON numbers, and ``ingest_seq`` is read from the line when present.
    """
    # Spark ignores anything after the first JSON value. Wrap the line in an array that must end with
    # a sentinel holding the line's hash, so trailing content is detected rather than dropped.
    checksum = F.xxhash64("payload").cast("string")
    wrapped_json = F.concat(
        F.lit("["), "payload", F.lit(',{"message_id":"'), checksum, F.lit('"}]')
    )
    items = F.col("items")
    parsed_df = with_columns_evaluated_once(
        lines,
        {
            "items": F.from_json(
                wrapped_json, f"array<{LINE_SCHEMA}>", STRICT_JSON_OPTIONS
            )
        },
    )

    record = F.get(items, 0)
    embeds = F.try_variant_get(record["embeds"], "$", "array<variant>")
    typed_df = with_columns_evaluated_once(
        parsed_df,
        {
            **{name: _parse_id(record[name], collected) for name in ID_FIELDS},
            "ingest_seq": (
                _parse_id(record["ingest_seq"], True) if collected else F.col("line_id")
            ),
            "created_at": _parse_timestamp(_variant_to_string(record["created_at"])),
            "embeds": F.transform(
                embeds,
                lambda embed: F.struct(
                    _variant_to_string(_get_embed_description(embed)).alias(
                        "description"
                    )
                ),
            ),
            "is_whole": (F.size(items) == 2)
            & (_variant_to_string(F.get(items, 1)["message_id"]) == checksum),
            "has_proper_embeds": _is_null(record["embeds"])
            | F.forall(embeds, _is_valid_embed),
        },
    )
    is_valid = F.col("is_whole") & F.col("has_proper_embeds")
    for name in (*ID_FIELDS, "created_at"):
        is_valid &= F.col(name).isNotNull()
    message = F.when(is_valid, F.struct(*MESSAGES_SCHEMA.names))
    return typed_df.select("line_id", message.alias("message"), "payload").withColumn(
        "payload", F.when(F.col("message").isNull(), F.col("payload"))
    )


def import_export(
    lines: DataFrame, messages_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines to a message table and raw corrupt lines to a quarantine table.

    A message's ``ingest_seq`` is its line number. Returns both tables, read back from storage.
    """
    parsed_df = materialize(parse_lines(lines))
    is_corrupt = F.col("message").isNull()
    return (
        publish(parsed_df.filter(~is_corrupt).select("message.*"), messages_path),
        publish(
            parsed_df.filter(is_corrupt).select("line_id", "payload"), quarantine_path
        ),
    )


def _variant_to_string(value: Column) -> Column:
    """Cast a variant to string if it holds a JSON string; return null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _is_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def _parse_id(value: Column, allow_numeric: bool) -> Column:
    text = value.cast("string") if allow_numeric else _variant_to_string(value)
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def _parse_timestamp(text: Column) -> Column:
    local_time, sign, hours, minutes = (
        F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, group) for group in range(1, 5)
    )
    offset = (hours.try_cast("bigint") * 60 + minutes.try_cast("bigint")) * MINUTE
    signed_offset = F.when(sign == "+", offset).when(sign == "-", -offset).otherwise(0)
    return F.timestamp_micros(
        to_epoch_micros(local_time.try_cast("timestamp_ntz")) - signed_offset
    )


def _get_embed_description(embed: Column) -> Column:
    return F.try_variant_get(embed, "$.description", "variant")


def _is_valid_embed(embed: Column) -> Column:
    description = _get_embed_description(embed)
    is_object = F.schema_of_variant(embed).startswith("OBJECT")
    return is_object & (
        _is_null(description) | _variant_to_string(description).isNotNull()
    )
