"""Message validation rules for the two ingest modes: backfill and live listener."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.functions import alerts
from tradetape.ingest.extract import ARRIVAL_ORDER, EMPTY_DESCRIPTION, parse_embeds
from tradetape.ingest.validate import (
    MISSING_FIELDS,
    STRICT_NUMERIC_COLUMNS,
    MarketCapParser,
    is_malformed,
    padded_market_cap,
    unsuffixed_market_cap,
    select_valid_trades,
    validate_trades,
)
from tradetape.operators.rows import with_columns_evaluated_once
from tradetape.sources.ledger import deduplicate_by_message
from tradetape.sources.messages import (
    Channel,
    filter_by_channels,
    exclude_listener_messages,
)

CUT_OFF = "cut_off"


@dataclass(frozen=True)
class IngestRules:
    """The settings that differ between ingest modes."""

    read_market_cap: MarketCapParser
    ignore_own_posts: bool
    stop_at_bad_embed: bool


BACKFILL_RULES = IngestRules(
    padded_market_cap, ignore_own_posts=False, stop_at_bad_embed=False
)
LIVE_RULES = IngestRules(
    unsuffixed_market_cap, ignore_own_posts=True, stop_at_bad_embed=True
)


def filter_eligible_messages(
    messages: DataFrame, channels: Sequence[Channel], rules: IngestRules
) -> DataFrame:
    """Filter messages to ``channels``, dropping the listener's own posts if the rules require."""
    filtered = filter_by_channels(messages, channels)
    return (
        exclude_listener_messages(filtered, channels)
        if rules.ignore_own_posts
        else filtered
    )


def with_cutoff_position(messages: DataFrame) -> DataFrame:
    """Add ``last_read``: the position of the first excluded or malformed embed, or null if none.

    Embeds after that position are cut off. It is computed per row, without a shuffle. The last
    embed has nothing after it and is not checked, so typical single-embed messages are not parsed.
    """

    def triggers_cutoff(description: Column) -> Column:
        malformed_checks = [
            is_malformed(alerts.extract_field(description, name))
            for name in STRICT_NUMERIC_COLUMNS
        ]
        return reduce(or_, malformed_checks, alerts.is_non_trade(F.upper(description)))

    all_but_last = F.slice(
        "embeds.description", 1, F.greatest(F.array_size("embeds") - 1, F.lit(0))
    )
    position = F.array_position(F.transform(all_but_last, triggers_cutoff), True)
    with_position = with_columns_evaluated_once(messages, {"last_read": position - 1})
    return with_position.withColumn("last_read", F.nullif("last_read", F.lit(-1)))


def validate_embeds(candidates: DataFrame, rules: IngestRules) -> DataFrame:
    """Add a ``verdict`` to each embed: ``valid``, or why it was skipped, cut off or rejected.

    Rules with ``stop_at_bad_embed`` require ``last_read`` from :func:`with_cutoff_position`.
    """
    verdict = F.col("verdict")
    validated = validate_trades(candidates, rules.read_market_cap).withColumn(
        "verdict", F.coalesce("skip_reason", "verdict")
    )
    if rules.stop_at_bad_embed:
        is_after_cutoff = F.col("embed_pos") > F.col("last_read")
        validated = validated.withColumn(
            "verdict",
            F.when(is_after_cutoff & (verdict != EMPTY_DESCRIPTION), CUT_OFF).otherwise(
                verdict
            ),
        )
    return validated.withColumn(
        "missing_fields", F.when(verdict == MISSING_FIELDS, F.col("missing_fields"))
    )


def validate_messages(messages: DataFrame, rules: IngestRules) -> DataFrame:
    """Parse and validate every embed without a shuffle. Duplicate input rows are not removed."""
    prepared = with_cutoff_position(messages) if rules.stop_at_bad_embed else messages
    return validate_embeds(parse_embeds(prepared), rules)


def select_first_valid_trades(
    validated: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Return one trade per message, taken from its earliest valid embed."""
    return deduplicate_by_message(
        select_valid_trades(validated, *ARRIVAL_ORDER, *extra_columns), ARRIVAL_ORDER
    )


def extract_history_trades(
    history: DataFrame, channels: Sequence[Channel], *extra_columns: Column
) -> DataFrame:
    """Return the trades that a backfill would insert into an empty ledger.

    ``extra_columns`` may reference each embed's ``description``.
    """
    return select_first_valid_trades(
        validate_messages(
            filter_eligible_messages(history, channels, BACKFILL_RULES), BACKFILL_RULES
        ),
        *extra_columns
    )
