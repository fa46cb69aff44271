"""Shared load steps: validate messages, insert new trades, and report each embed's outcome."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradetape.ingest.extract import ARRIVAL_ORDER, EMBED_KEY
from tradetape.ingest.rules import (
    IngestRules,
    select_first_valid_trades,
    validate_messages,
)
from tradetape.ingest.validate import VALID, select_valid_trades
from tradetape.sources.ledger import Ledger
from tradetape.sources.messages import CORRUPT_LINE
from tradetape.sources.versioned import BatchId, VersionedTable
from tradetape.workspace import materialize, get_observed_metrics, write_step

LOG = logging.getLogger(__name__)

SAVED = "saved"
DUPLICATE = "duplicate"
OUTCOME_COLUMNS = [*EMBED_KEY, "outcome", "missing_fields"]


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load: the number of deliveries read and the embed count per outcome."""

    messages_read: int
    outcomes: dict[str, int]

    def __str__(self) -> str:
        counts = ", ".join(
            f"{name} {count}" for name, count in sorted(self.outcomes.items())
        )
        return f"Read {self.messages_read} messages. Embeds: {counts or 'none'}."


@dataclass(frozen=True)
class LoadResult:
    """A completed load: the validated embeds and the ledger version that committed its trades."""

    judged: DataFrame
    ledger: Ledger
    version: int
    corrupt_lines: int = 0

    @cached_property
    def added(self) -> DataFrame:
        """The ledger rows inserted by this load."""
        return self.ledger.read_added(self.version)

    def arrivals(self) -> tuple[int | None, int | None]:
        """Return the min and max ``ingest_seq`` read; both are None if there were no messages."""
        return (
            get_observed_metrics(self.judged)["first"],
            get_observed_metrics(self.judged)["last"],
        )

    def outcomes(self) -> DataFrame:
        """Return each embed's outcome. Embeds without a valid trade keep their ``description``.

        The ``saved`` outcome is derived from the ledger itself, so the two are always consistent.
        """
        saved = select_first_valid_trades(self.judged).join(
            self.added, "message_id", "left_semi"
        )
        return build_outcome_log(self.judged, saved)

    def report(self) -> LoadReport:
        """Count the messages read and the embeds per outcome."""
        by_verdict = (
            self.judged.select(*EMBED_KEY, "verdict").distinct().groupBy("verdict")
        )
        verdict_counts = by_verdict.agg(
            F.count("*"), F.count_if(F.col("embed_pos") < 1)
        ).collect()
        outcomes = {verdict: embed_count for verdict, embed_count, _ in verdict_counts}
        outcomes[SAVED] = self.added.count()
        outcomes[DUPLICATE] = outcomes.pop(VALID, 0) - outcomes[SAVED]
        outcomes[CORRUPT_LINE] = self.corrupt_lines
        return LoadReport(
            messages_read=sum(
                delivery_count for _, _, delivery_count in verdict_counts
            ),
            outcomes={outcome: count for outcome, count in outcomes.items() if count},
        )


def validate_and_materialize(
    messages: DataFrame, rules: IngestRules, materialize_fn: Callable = write_step
) -> DataFrame:
    """Validate messages and materialize the result, so that descriptions are parsed only once."""
    description_if_invalid = F.when(
        F.col("verdict") != VALID, F.col("description")
    ).alias("description")
    validated = validate_messages(messages, rules)
    output_columns = [
        *EMBED_KEY,
        "timestamp",
        "verdict",
        "missing_fields",
        "trade",
        description_if_invalid,
    ]
    return materialize_fn(
        validated.select(output_columns),
        first=F.min("ingest_seq"),
        last=F.max("ingest_seq"),
    )


def build_outcome_log(validated: DataFrame, saved: DataFrame) -> DataFrame:
    """Map verdicts to outcomes. A valid embed that is not in ``saved`` is marked as a duplicate."""
    outcome = (
        F.when(F.col("verdict") != VALID, F.col("verdict"))
        .when(F.col("is_saved"), SAVED)
        .otherwise(DUPLICATE)
    )
    return (
        validated.dropDuplicates(EMBED_KEY)
        .join(
            saved.select(*EMBED_KEY, F.lit(True).alias("is_saved")), EMBED_KEY, "left"
        )
        .withColumn("outcome", outcome)
        .select(*OUTCOME_COLUMNS, "timestamp", "description")
    )


def load_messages(
    messages: DataFrame,
    ledger: Ledger,
    rules: IngestRules,
    batch_id: BatchId | None = None,
    notes: dict | None = None,
) -> LoadResult:
    """Insert the trades from messages that are not yet in the ledger.

    Corrupt JSON lines are written to the quarantine table; see :func:`get_quarantine_table`.
    """
    corrupt_count = 0
    if CORRUPT_LINE in messages.columns:
        parsed = materialize(messages, corrupt=F.count(CORRUPT_LINE))
        if corrupt_count := get_observed_metrics(parsed)["corrupt"]:
            _quarantine_lines(
                parsed.select(CORRUPT_LINE).dropna(), get_quarantine_table(ledger)
            )
        messages = parsed.filter(F.col(CORRUPT_LINE).isNull())
    # Batch loads use a table for column pruning; streams use checkpoints, which get cleaned up.
    validated = validate_and_materialize(
        messages, rules, materialize if batch_id else write_step
    )
    valid_trades = select_valid_trades(validated, *ARRIVAL_ORDER)
    return LoadResult(
        validated,
        ledger,
        ledger.insert(valid_trades, ARRIVAL_ORDER, batch_id, notes),
        corrupt_count,
    )


def get_quarantine_table(ledger: Ledger) -> VersionedTable:
    """Return the ledger's table of distinct input lines that failed to parse as JSON messages."""
    schema = StructType().add(CORRUPT_LINE, "string")
    return VersionedTable(ledger.spark, f"{ledger.path}/_corrupt_lines", schema)


def _quarantine_lines(lines: DataFrame, quarantine: VersionedTable) -> None:
    LOG.warning("Lines that are no messages go to %s", quarantine.path)
    base = quarantine.current()
    quarantine.append(lines.distinct().subtract(quarantine.read(base)), base=base)
    quarantine.fold_appends()
