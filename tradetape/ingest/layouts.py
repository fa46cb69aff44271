"""Group rejected alerts by layout template to identify missing extraction patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.functions.trades import trade_date
from tradetape.ingest.extract import explode_embeds, with_alert_fields, with_skip_reason
from tradetape.ingest.rules import BACKFILL_RULES, validate_embeds
from tradetape.ingest.validate import REJECTION_REASONS, VALID
from tradetape.operators.ordered import with_row_number
from tradetape.operators.skew import lookup_join
from tradetape.workspace import materialize

# (regex, placeholder) pairs for the variable parts of an alert, applied in order. Keywords that
# extraction relies on (the action, SOL, TX, MC, Sold, PnL), emoji and punctuation are preserved.
PLACEHOLDER_PATTERNS = (
    (r"https?://[^\s)]+", "<url>"),
    (r"`[A-Za-z0-9]{25,}+`", "`<address>`"),
    (r"`[^`<\n]++`", "`<code>`"),
    (r"\*\*\[(?!SOL\])[^\]\n]*+\]", "**[<token>]"),
    (r"\*\*#[^*\n]*+\*\*", "**#<token>**"),
    (r"(?m)^\*\*[^*\n]++\*\*(?=\r?$)", "**<name>**"),
    (r"(?m)(?<= )\S++ on \S++(?=\r?$)", "<token> on <venue>"),
    (r"[+-]?\p{Nd}[\p{Nd},]*+(?:\.\p{Nd}++)?(?:[KMB]\b)?", "<number>"),
    (r"(?<![\p{L}<])\p{L}++(?: \p{L}++){2,}+", "<words>"),
)


def to_layout_template(description: Column) -> Column:
    """Replace the variable parts of a description with named placeholders."""
    for pattern, placeholder in PLACEHOLDER_PATTERNS:
        description = F.regexp_replace(description, pattern, placeholder)
    return description


def summarize_alert_layouts(messages: DataFrame) -> DataFrame:
    """Return one row per layout and rejection reason, ranked in ``place`` by descending count.

    Embeds are deduplicated by message and description, so redeliveries count once.
    ``accepted_alerts`` counts the valid alerts with the same layout: if it is 0, the layout cannot
    be parsed and needs a new pattern; otherwise only the values were invalid. ``unknown_lines``
    holds the template lines that appear in no valid alert, which are the likely cause.
    """
    unique_embeds = (
        explode_embeds(messages)
        .groupBy("message_id", "description")
        .agg(
            F.min("timestamp").alias("timestamp"), F.min("embed_pos").alias("embed_pos")
        )
    )
    validated = validate_embeds(
        with_alert_fields(with_skip_reason(unique_embeds)), BACKFILL_RULES
    )
    layouts = materialize(
        validated.filter(F.col("verdict").isin(VALID, *REJECTION_REASONS))
        .groupBy(
            to_layout_template(F.col("description")).alias("layout"),
            "verdict",
            "missing_fields",
        )
        .agg(
            F.count("*").alias("alerts"),
            F.count_distinct(trade_date()).alias("days_seen"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.min(F.struct("message_id", "description")).alias("example"),
        )
    )
    rejected = layouts.filter(F.col("verdict") != VALID)
    accepted = layouts.filter(F.col("verdict") == VALID).select(
        "layout", F.col("alerts").alias("accepted_alerts")
    )
    enriched = (
        rejected.join(accepted, "layout", "left")
        .join(_find_unknown_lines(rejected, accepted), "layout", "left")
        .fillna(0, ["accepted_alerts"])
    )
    sort_keys = [
        -F.col("alerts"),
        F.col("layout"),
        F.col("verdict"),
        F.col("missing_fields"),
    ]
    return with_row_number(enriched, "place", sort_keys).select(
        "place",
        "layout",
        "verdict",
        "missing_fields",
        "alerts",
        "accepted_alerts",
        "unknown_lines",
        "days_seen",
        "first_seen",
        "last_seen",
        F.col("example.message_id").alias("example_message_id"),
        F.col("example.description").alias("example"),
    )


def _find_unknown_lines(rejected: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the lines of each rejected layout that occur in no accepted layout, in order."""
    lines = F.posexplode(F.split("layout", "\n")).alias("line_no", "line")
    known_lines = accepted.select(lines).select("line").distinct()
    # Each group collects lines from a single layout, so it is bounded by the size of its source row.
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    rejected_lines = materialize(
        rejected.select("layout").distinct().select("layout", lines)
    )
    return (
        lookup_join(rejected_lines, known_lines, "line", "anti")
        .groupBy("layout")
        .agg(F.array_join(sorted_lines, "\n").alias("unknown_lines"))
    )
