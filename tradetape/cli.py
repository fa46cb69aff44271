"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import json
import sys
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tradetape.catalog import discover_queries
from tradetape.errors import TradetapeError
from tradetape.ingest import backfill as loads
from tradetape.ingest.recovery import replay_rejected
from tradetape.plans.application import Settings, publish_reports, run_application
from tradetape.reports.tokens import trades_with_scaled_cap
from tradetape.reports.wallets import strong_wallets
from tradetape.schemas import CHANNELS_SCHEMA, LEDGER_SCHEMA, STAGED_TRADES_SCHEMA
from tradetape.session import build_session
from tradetape.sources.jdbc import JdbcLedger
from tradetape.sources.json_export import read_lines
from tradetape.sources.ledger import Ledger
from tradetape.sources.messages import (
    Channel,
    select_channels,
    read_messages,
    stream_messages,
)
from tradetape.sources.versioned import VersionedTable, publish
from tradetape.streaming import listener
from tradetape.streaming.flips import LiveQuickFlips
from tradetape.streaming.positions import LiveOpenPositions
from tradetape.streaming.sessions import LiveSessions
from tradetape.streaming.totals import LiveBuyClusters, LiveScorecard, LiveTokenVolume
from tradetape.streaming.trailing import LiveTrailingReport
from tradetape.upkeep.audit import find_rule_violations, summarize_findings
from tradetape.upkeep.compaction import compact
from tradetape.upkeep.directory import WalletDirectory
from tradetape.upkeep.repairs import repair_market_caps

LIVE_TABLES = {
    "scorecard": LiveScorecard,
    "trailing": LiveTrailingReport,
    "positions": LiveOpenPositions,
    "volume": LiveTokenVolume,
    "clusters": LiveBuyClusters,
    "flips": LiveQuickFlips,
    "sessions": LiveSessions,
    "directory": WalletDirectory,
}

OPTIONS = {
    "ledger": {"required": True, "help": "folder of the stored ledger"},
    "history": {"required": True, "help": "folder or file of fetched messages"},
    "feed": {"required": True, "help": "folder in which new messages land"},
    "format": {
        "default": "parquet",
        "choices": ["parquet", "json"],
        "help": "of message files",
    },
    "channels": {"required": True, "help": "Parquet table of the known channels"},
    "channel": {
        "type": int,
        "action": "append",
        "help": "an id to load; default: the watched",
    },
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "until-idle": {"action": "store_true", "help": "stop once nothing new is waiting"},
    "outcomes": {"help": "folder for the log of why each embed was saved or skipped"},
    "alerts": {
        "help": "folder for an alert on each buy by a wallet with a strong scorecard"
    },
    "compact-every": {
        "type": int,
        "metavar": "BATCHES",
        "help": "compact the ledger this often",
    },
    "down-to": {
        "type": int,
        "default": loads.MIN_MESSAGE_ID,
        "help": "the oldest message id to load",
    },
    "input": {"required": True, "help": "folder or file to read"},
    "output": {"required": True, "help": "folder to write to"},
    "quarantine": {"required": True, "help": "folder for the input that is set aside"},
    "as-of": {
        "type": datetime.fromisoformat,
        "help": "ISO time to look back from; default: now",
    },
    "table": {
        "required": True,
        "choices": list(LIVE_TABLES),
        "help": "the live table to keep",
    },
    "url": {"required": True, "help": "JDBC URL of the database"},
    "properties": {
        "type": Path,
        "help": "JSON file of connection properties, such as the user",
    },
    "name": {"required": True, "choices": list(discover_queries()), "metavar": "NAME"},
    "data": {"required": True, "help": "folder of input tables"},
    "save": {"help": "new folder for the whole result; default: print its first rows"},
}


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the full history of the selected channels into the ledger."""
    history_df = read_messages(spark, args.history, args.format)
    print(
        loads.backfill(
            history_df,
            _read_channels(spark, args),
            args.ledger,
            args.channel,
            args.outcomes,
        )
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume a backfill from the saved cursor down to a given message id."""
    history_df = read_messages(spark, args.history, args.format)
    ledger = Ledger(spark, args.ledger)
    print(
        loads.backfill_older(
            history_df, _resolve_channels(spark, args), ledger, args.down_to
        ).report()
    )


def _listen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new messages into the ledger as they arrive."""
    feed_df = stream_messages(spark, args.feed, args.format)
    channels = _resolve_channels(spark, args)
    hooks = [listener.compact_every(args.compact_every)] if args.compact_every else []
    if args.outcomes:
        hooks.append(
            listener.make_outcome_log_hook(VersionedTable(spark, args.outcomes))
        )
    if args.alerts:
        strong_wallets_df = strong_wallets(_open_existing_ledger(spark, args).read())
        hooks.append(
            listener.make_buy_alert_hook(
                strong_wallets_df, VersionedTable(spark, args.alerts)
            )
        )
    query = listener.listen(
        feed_df, channels, args.ledger, args.checkpoint, hooks, args.until_idle
    )
    query.awaitTermination()


def _replay_rejected(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover trades from an outcome log's rejected alerts by normalizing their layout."""
    recovered_df = replay_rejected(
        VersionedTable(spark, args.input).read(), _open_existing_ledger(spark, args)
    )
    print(f"Recovered {recovered_df.count()} trades.")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the scorecard, trailing PnL and trailing ROI reports from the ledger."""
    _show_reports(publish_reports(Ledger(spark, args.ledger), args.output, args.as_of))


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill history, ingest pending live messages, and publish the reports."""
    settings = Settings(
        args.ledger, args.checkpoint, args.output, args.channel, args.as_of
    )
    history_df = read_messages(spark, args.history, args.format)
    feed_df = stream_messages(spark, args.feed, args.format)
    _show_reports(
        run_application(history_df, feed_df, _read_channels(spark, args), settings)
    )


def _maintain_live_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a live table as trades are added to the ledger."""
    table = LIVE_TABLES[args.table](spark, args.output)
    trades_df = _open_existing_ledger(spark, args).stream_for(args.checkpoint)
    table.follow(trades_df, args.checkpoint, args.until_idle).awaitTermination()


def _load_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a raw JSON Lines export into the ledger and save its messages as a typed table."""
    lines_df = read_lines(spark, args.input)
    ledger = Ledger(spark, args.ledger)
    print(
        loads.backfill_export(lines_df, ledger, args.output, args.quarantine).report()
    )


def _load_staged(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate staged trades from other collectors and insert them into the ledger."""
    input_columns = spark.read.parquet(args.input).columns
    staged_df = spark.read.schema(STAGED_TRADES_SCHEMA).parquet(args.input)
    staged_df = (
        staged_df if "timestamp" in input_columns else staged_df.drop("timestamp")
    )
    loads.append_staged(staged_df, Ledger(spark, args.ledger), args.quarantine)


def _load_parquet_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet dump of ledger rows into the ledger."""
    print(
        Ledger(spark, args.ledger).import_rows(
            spark.read.schema(LEDGER_SCHEMA).parquet(args.input)
        )
    )


def _import_from_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a ledger table from a relational database into the ledger."""
    print(Ledger(spark, args.ledger).import_rows(_open_jdbc_ledger(spark, args).read()))


def _export_to_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert the ledger's new rows into a relational database."""
    ledger = _open_existing_ledger(spark, args)
    jdbc_ledger = _open_jdbc_ledger(spark, args)
    jdbc_ledger.create()
    jdbc_ledger.insert_new(ledger.read())


def _upgrade_schema(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the ledger, or migrate an older schema by adding the missing columns."""
    Ledger(spark, args.ledger).upgrade()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the ledger's small files into fewer, larger ones."""
    print(f"Rewrote {len(compact(_open_existing_ledger(spark, args)))} days.")


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories referenced only by older versions of a table."""
    print(*VersionedTable(spark, args.input).superseded_folders(), sep="\n")


def _repair_market_caps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert correctly scaled market caps from the message history into the ledger."""
    history_df = read_messages(spark, args.history, args.format)
    trades_df = trades_with_scaled_cap(history_df, _resolve_channels(spark, args))
    print(
        f"Updated {repair_market_caps(_open_existing_ledger(spark, args), trades_df).count()} rows."
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the ledger rows that violate a data quality rule and print their counts."""
    summarize_findings(
        publish(
            find_rule_violations(_open_existing_ledger(spark, args).read()), args.output
        )
    ).show()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a data directory."""
    _save_or_show(discover_queries()[args.name](spark, args.data), args)


def _show_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print or export the current version of a ledger, report, log or quarantine table."""
    df = VersionedTable(spark, args.input).read()
    # Spark orders input files by size, so even a report that was written sorted must be re-sorted.
    _save_or_show(
        df.orderBy("sort_position") if "sort_position" in df.columns else df, args
    )


def _show_live_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print or export the current contents of a live table."""
    _save_or_show(LIVE_TABLES[args.table](spark, args.input).read(), args)


_SOURCE_OPTIONS = ("format", "channels", "channel")
_POST_LOAD_OPTIONS = ("outcomes", "alerts", "compact-every")
COMMANDS = {
    "backfill": (_backfill, ("history", *_SOURCE_OPTIONS, "ledger", "outcomes")),
    "resume": (_resume, ("history", *_SOURCE_OPTIONS, "ledger", "down-to")),
    "listen": (
        _listen,
        (
            "feed",
            *_SOURCE_OPTIONS,
            "ledger",
            "checkpoint",
            *_POST_LOAD_OPTIONS,
            "until-idle",
        ),
    ),
    "replay": (_replay_rejected, ("input", "ledger")),
    "report": (_report, ("ledger", "output", "as-of")),
    "run": (
        _run_pipeline,
        (
            "history",
            "feed",
            *_SOURCE_OPTIONS,
            "ledger",
            "checkpoint",
            "output",
            "as-of",
        ),
    ),
    "follow": (
        _maintain_live_table,
        ("table", "ledger", "output", "checkpoint", "until-idle"),
    ),
    "load-export": (_load_export, ("input", "ledger", "output", "quarantine")),
    "load-staged": (_load_staged, ("input", "ledger", "quarantine")),
    "load-rows": (_load_parquet_dump, ("input", "ledger")),
    "from-database": (_import_from_database, ("url", "properties", "ledger")),
    "to-database": (_export_to_database, ("ledger", "url", "properties")),
    "upgrade": (_upgrade_schema, ("ledger",)),
    "compact": (_compact, ("ledger",)),
    "superseded": (_list_superseded, ("input",)),
    "repair-caps": (_repair_market_caps, ("history", *_SOURCE_OPTIONS, "ledger")),
    "audit": (_audit, ("ledger", "output")),
    "query": (_run_query, ("name", "data", "save")),
    "show": (_show_table, ("input", "save")),
    "show-live": (_show_live_table, ("table", "input", "save")),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tradetape", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:28} {query.__doc__}")
        return 0
    handler, _ = COMMANDS[args.command]
    try:
        handler(spark or build_session(), args)
    except (TradetapeError, AnalysisException) as error:
        print(f"tradetape {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _open_existing_ledger(spark: SparkSession, args: argparse.Namespace) -> Ledger:
    return Ledger(spark, args.ledger).existing()


def _read_channels(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(CHANNELS_SCHEMA).parquet(args.channels)


def _resolve_channels(spark: SparkSession, args: argparse.Namespace) -> list[Channel]:
    return select_channels(_read_channels(spark, args), args.channel)


def _open_jdbc_ledger(spark: SparkSession, args: argparse.Namespace) -> JdbcLedger:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return JdbcLedger(spark, args.url, properties=properties)


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show()


def _show_reports(reports: dict[str, DataFrame]) -> None:
    for name, report_df in reports.items():
        print(name)
        report_df.orderBy("sort_position").show()
