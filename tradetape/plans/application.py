"""End-to-end pipeline: create the ledger, backfill, ingest live messages and publish reports."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tradetape.errors import require_settings
from tradetape.ingest.loading import load_messages
from tradetape.ingest.rules import BACKFILL_RULES, filter_eligible_messages
from tradetape.reports.wallets import wallet_reports
from tradetape.sources.ledger import Ledger
from tradetape.sources.messages import select_channels
from tradetape.sources.versioned import publish
from tradetape.streaming.listener import listen


@dataclass(frozen=True)
class Settings:
    """Application settings: storage paths, channels to ingest, and the reports' as-of time.

    ``channel_ids`` defaults to the watched channels, and ``as_of`` to the current time.
    """

    ledger_path: str
    checkpoint: str
    reports_path: str
    channel_ids: Sequence[int] | None = None
    as_of: datetime | None = None

    def __post_init__(self):
        require_settings(
            ledger_path=self.ledger_path,
            checkpoint=self.checkpoint,
            reports_path=self.reports_path,
        )


def publish_reports(
    ledger: Ledger, reports_path: str, as_of: datetime | None = None
) -> dict[str, DataFrame]:
    """Overwrite the three wallet reports and return the published tables.

    All three use the same ledger snapshot, regardless of concurrent appends. Each is stored in
    report order, by file name and then row position. A missing ledger raises an error before
    anything is overwritten; an empty ledger produces empty reports.
    """
    reports = wallet_reports(ledger.existing().read(), as_of)
    return {
        name: publish(report, f"{reports_path}/{name}")
        for name, report in reports.items()
    }


def run_application(
    history: DataFrame,
    live: DataFrame | Iterable[DataFrame],
    channels: DataFrame,
    settings: Settings,
) -> dict[str, DataFrame]:
    """Update the ledger and publish the reports. Idempotent: reruns add no duplicate trades.

    :param live: the stream of new messages, or a replay of one. The listener processes all
        available messages and then stops.
    :param channels: the table of known channels.
    """
    require_settings(history=history, live=live, channels=channels, settings=settings)
    selected = select_channels(channels, settings.channel_ids)
    ledger = Ledger(history.sparkSession, settings.ledger_path)
    ledger.upgrade()
    load_messages(
        filter_eligible_messages(history, selected, BACKFILL_RULES),
        ledger,
        BACKFILL_RULES,
    )
    for stream in [live] if isinstance(live, DataFrame) else live:
        listen(
            stream, selected, ledger.path, settings.checkpoint, until_idle=True
        ).awaitTermination()
    return publish_reports(ledger, settings.reports_path, settings.as_of)
