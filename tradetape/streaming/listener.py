"""The live listener: load new chat messages into the ledger as they arrive."""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from contextlib import suppress
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradetape.errors import ConcurrentWriteError, require_settings
from tradetape.functions.trades import is_buy
from tradetape.ingest.extract import EMBED_KEY
from tradetape.ingest.loading import LoadResult, load_messages
from tradetape.ingest.rules import LIVE_RULES, IngestRules, filter_eligible_messages
from tradetape.operators.skew import lookup_join
from tradetape.sources.ledger import Ledger
from tradetape.sources.messages import Channel
from tradetape.sources.versioned import BatchId, VersionedTable
from tradetape.streaming.batches import for_each_batch
from tradetape.upkeep.compaction import compact

PostLoadHook = Callable[[LoadResult, BatchId], object]

_LAST_INGEST_SEQ_KEY = "last ingest_seq"

ALERT_COLUMNS = (
    "message_id",
    "timestamp",
    "wallet_address",
    "wallet_alias",
    "contract_address",
    "ticker",
    "amount_sol",
    "total_sells",
    "win_rate",
)


def listen(
    messages: DataFrame,
    channels: Sequence[Channel],
    ledger_path: str,
    checkpoint: str,
    hooks: Sequence[PostLoadHook] = (),
    until_idle: bool = False,
    rules: IngestRules = LIVE_RULES,
) -> StreamingQuery:
    """Start loading a stream of messages into the ledger.

    Messages are deduplicated against the ledger itself, including backfilled rows, with no time
    limit. Late messages of any age are stored under their own event time.

    :param channels: the channels to load, each with the listener's own id in that channel.
    :param hooks: additional writes to run after each batch. A replayed batch adds nothing to the
        ledger and passes the same result to the hooks, so they recover from a stop between writes.
    """
    require_settings(
        messages=messages,
        channels=channels,
        ledger_path=ledger_path,
        checkpoint=checkpoint,
    )
    for channel in channels:
        require_settings(**channel._asdict())

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        result = load_messages(
            batch_df, Ledger(batch_df.sparkSession, ledger_path), rules, batch
        )
        for hook in hooks:
            hook(result, batch)

    return for_each_batch(
        filter_eligible_messages(messages, channels, rules),
        process_batch,
        checkpoint,
        until_idle,
    )


def make_outcome_log_hook(log: VersionedTable) -> PostLoadHook:
    """Return a hook that logs why each embed was saved or skipped.

    A duplicate delivery is not logged again, even if it arrives in a later batch. The log tracks
    an ``ingest_seq`` high-water mark, so it is read only where a batch overlaps the logged range.
    """

    def get_high_water_mark(version: int) -> float:
        return log.version(version).notes.get(_LAST_INGEST_SEQ_KEY, -inf)

    def log_outcomes(result: LoadResult, batch: BatchId) -> None:
        base, outcomes = log.current(), result.outcomes()
        min_seq, max_seq = result.arrivals()
        if min_seq is not None and min_seq <= get_high_water_mark(base.number):
            start_version = bisect_left(
                range(base.number), min_seq, key=get_high_water_mark
            )
            logged = log.read_since(start_version, base).filter(
                F.col("ingest_seq").between(min_seq, max_seq)
            )
            outcomes = outcomes.join(logged, EMBED_KEY, "left_anti")
        has_advanced = max_seq is not None and max_seq > get_high_water_mark(
            base.number
        )
        log.append(
            outcomes,
            batch,
            base,
            {_LAST_INGEST_SEQ_KEY: max_seq} if has_advanced else {},
        )
        log.fold_appends()

    return log_outcomes


def compact_every(num_batches: int) -> PostLoadHook:
    """Return a hook that periodically compacts the small files a long-running listener writes."""

    def compact_if_due(result: LoadResult, batch: BatchId) -> None:
        if (batch.number + 1) % num_batches == 0:
            # A write conflict with another job should not stop the listener.
            with suppress(ConcurrentWriteError):
                compact(result.ledger)

    return compact_if_due


def make_buy_alert_hook(wallets: DataFrame, alerts: VersionedTable) -> PostLoadHook:
    """Return a hook that appends an alert for each newly stored buy by one of ``wallets``.

    The watch list is persisted with the alerts on the first run and is unchanged across restarts.
    """
    watch_list = VersionedTable(alerts.spark, f"{alerts.path}/_watch_list")
    watch_list.replace(wallets, BatchId("first start"))
    watched_wallets = watch_list.read()
    wallet_count = watched_wallets.count()

    def append_alerts(result: LoadResult, batch: BatchId) -> None:
        buys = lookup_join(
            result.added.filter(is_buy()),
            watched_wallets,
            "wallet_address",
            table_rows=wallet_count,
        )
        alerts.append(buys.select(*ALERT_COLUMNS), batch)
        alerts.fold_appends()

    return append_alerts
