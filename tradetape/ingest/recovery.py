"""Reprocess rejected alerts after normalizing known layout variations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.functions.alerts import normalize_layout
from tradetape.ingest.extract import (
    ARRIVAL_ORDER,
    EMBED_KEY,
    with_alert_fields,
    with_skip_reason,
)
from tradetape.ingest.rules import BACKFILL_RULES, CUT_OFF, validate_embeds
from tradetape.ingest.validate import REJECTION_REASONS, select_valid_trades
from tradetape.sources.ledger import Ledger
from tradetape.workspace import materialize


def replay_rejected(outcomes: DataFrame, ledger: Ledger) -> DataFrame:
    """Normalize an outcome log's rejected and cut-off embeds and insert their valid trades.

    The log retains the text of those embeds, so no message has to be refetched. The usual
    validation rules apply, and messages that already have a trade in the ledger are skipped.
    Returns the inserted ledger rows. The replay is idempotent: a second run inserts nothing.
    """
    embeds = outcomes.filter(F.col("outcome").isin(*REJECTION_REASONS, CUT_OFF)).select(
        *EMBED_KEY,
        "timestamp",
        normalize_layout(F.col("description")).alias("description")
    )
    validated = validate_embeds(
        with_alert_fields(with_skip_reason(embeds)), BACKFILL_RULES
    )
    valid_trades = materialize(select_valid_trades(validated, *ARRIVAL_ORDER))
    return ledger.read_added(ledger.insert(valid_trades, ARRIVAL_ORDER))
