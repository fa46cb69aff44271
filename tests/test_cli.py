"""End-to-end tests for the CLI commands, using synthetic alerts."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    DEFAULT_ALERT,
    CHANNEL_ROWS,
    make_alert,
    write_landing_file,
    message,
    staged,
)
from tests.compare import assert_dataframes_equal
from tradetape.catalog import discover_queries
from tradetape.cli import main
from tradetape.ingest.loading import get_quarantine_table
from tradetape.reports.wallets import rank_wallets
from tradetape.schemas import CHANNELS_SCHEMA, MESSAGES_SCHEMA, STAGED_TRADES_SCHEMA
from tradetape.sources.ledger import Ledger
from tradetape.sources.versioned import VersionedTable, publish
from tradetape.upkeep.directory import WalletDirectory

SOURCE_ARGS = "--history @history --channels @channels"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @ to ``tmp_path`` and returns the captured output."""
    write_landing_file(tmp_path / "channels", CHANNEL_ROWS, CHANNELS_SCHEMA)
    write_landing_file(
        tmp_path / "history",
        [message(1, make_alert("950.25", "1.5M")), message(2, DEFAULT_ALERT)],
        MESSAGES_SCHEMA,
    )
    write_landing_file(
        tmp_path / "feed",
        [message(2, DEFAULT_ALERT), message(3, DEFAULT_ALERT)],
        MESSAGES_SCHEMA,
    )

    def run_command(command: str, status: int = 0) -> str:
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_rerun_overwrites_reports_without_duplicating_trades(spark, run, tmp_path):
    for _ in range(2):
        run(
            f"run {SOURCE_ARGS} --feed @feed --ledger @ledger --checkpoint @progress --output @reports"
        )
    scorecard_df = VersionedTable(spark, tmp_path / "reports/wallet_scorecard").read()
    assert scorecard_df.select("wallet_alias", "total_sells").collect() == [
        ("alice", 3)
    ]
    assert Ledger(spark, tmp_path / "ledger").read().count() == 3


def test_ledger_lifecycle(spark, run, tmp_path):
    run("upgrade --ledger @ledger")
    assert "saved 1" in run(f"resume {SOURCE_ARGS} --ledger @ledger --down-to 2")
    assert "duplicate 1, saved 1" in run(f"backfill {SOURCE_ARGS} --ledger @ledger")
    run(
        "listen --feed @feed --channels @channels --ledger @ledger --checkpoint @listening "
        "--outcomes @outcomes --until-idle"
    )
    write_landing_file(tmp_path / "staged", [staged(4)], STAGED_TRADES_SCHEMA)
    run("load-staged --input @staged --ledger @ledger --quarantine @rejects")
    ids = dict.fromkeys(["message_id", "channel_id", "author_id"], "5")
    record = {
        **ids,
        "created_at": "2024-01-10T00:00:00Z",
        "embeds": [{"description": DEFAULT_ALERT}],
    }
    (tmp_path / "export").write_text(f"{json.dumps(record)}\ncut off\n")
    run(
        "load-export --input @export --ledger @ledger --output @messages --quarantine @corrupt"
    )

    assert "Rewrote 1 days" in run("compact --ledger @ledger")
    assert len(run("superseded --input @ledger").split()) == 5
    assert "Updated 1 rows" in run(f"repair-caps {SOURCE_ARGS} --ledger @ledger")
    assert "sell_with_market_cap" in run("audit --ledger @ledger --output @findings")
    assert "4936.50" in run(
        "report --ledger @ledger --output @reports --as-of 2024-01-11"
    )
    run(
        "follow --table directory --ledger @ledger --output @who --checkpoint @seen --until-idle"
    )
    assert "alice" in run("show-live --table directory --input @who")
    assert "4938.00" in run("query --name wallet_scorecard --data @")
    assert WalletDirectory(spark, tmp_path / "who").read().first().trades == 5

    run("to-database --ledger @ledger --url jdbc:derby:memory:life;create=true")
    run("from-database --ledger @copy --url jdbc:derby:memory:life")
    original_df, copy_df = (
        Ledger(spark, tmp_path / name).read() for name in ("ledger", "copy")
    )
    assert_dataframes_equal(copy_df, original_df)


def test_listener_writes_alerts_compacts_and_logs_replayable_outcomes(
    spark, run, tmp_path
):
    write_landing_file(
        tmp_path / "history",
        [message(message_id, DEFAULT_ALERT) for message_id in range(10, 20)],
        MESSAGES_SCHEMA,
    )
    new_messages = [
        message(20, make_alert("SELL", "BUY")),
        message(21, make_alert("SELL", "sell")),
    ]
    write_landing_file(tmp_path / "feed", new_messages, MESSAGES_SCHEMA)
    run(f"backfill {SOURCE_ARGS} --ledger @ledger")
    run(
        "listen --feed @feed --channels @channels --ledger @ledger --checkpoint @listening "
        "--outcomes @outcomes --alerts @alerts --compact-every 1 --until-idle"
    )
    assert len(Ledger(spark, tmp_path / "ledger").read().inputFiles()) == 1
    run("show --input @alerts --save @exported")
    assert [
        row.message_id for row in spark.read.parquet(f"{tmp_path}/exported").collect()
    ] == [20]
    assert "Recovered 1 trades" in run("replay --input @outcomes --ledger @ledger")


def test_lists_and_runs_builtin_queries(spark, run, small_dir, tmp_path):
    assert "wallet_scorecard" in run("queries")
    run(f"query --name wallet_scorecard --data {small_dir} --save @scorecard")
    run(f"load-rows --input {small_dir}/wallet_transactions.parquet --ledger @ledger")
    run("report --ledger @ledger --output @reports")
    published_df = VersionedTable(spark, tmp_path / "reports/wallet_scorecard").read()
    assert_dataframes_equal(spark.read.parquet(f"{tmp_path}/scorecard"), published_df)


def test_documented_queries_match_builtin_queries():
    docs_text = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"(?m)^\| `(\w+)` \|", docs_text)) == sorted(
        discover_queries()
    )


def test_invalid_setting_prints_one_line_error_and_exits_nonzero(run):
    output = run(f"backfill {SOURCE_ARGS} --ledger @ledger --channel 404", status=1)
    assert output == "tradetape backfill: Unknown channel: 404\n"
    assert "does not exist" in run(
        "load-rows --input @absent --ledger @ledger", status=1
    )


def test_edits_without_ingest_seq_deduplicate_consistently_across_file_layouts(
    spark, run, tmp_path
):
    texts = [
        "loading...",
        "loading...",
        DEFAULT_ALERT,
        make_alert("alice", "edited"),
        DEFAULT_ALERT,
    ]
    rows = [message(1, text, ingest_seq=None) for text in texts]
    stored_trades = []
    for num_files in (1, 4, 64):
        rows.reverse()
        for file_index in range(num_files):
            write_landing_file(
                tmp_path / f"history{num_files}",
                rows[file_index::num_files],
                MESSAGES_SCHEMA,
            )
        output = run(
            f"backfill --history @history{num_files} --channels @channels --ledger @{num_files}"
        )
        assert (
            "Read 3 messages. Embeds: duplicate 1, missing_fields 1, saved 1." in output
        )
        stored_trades += (
            Ledger(spark, tmp_path / str(num_files)).read().drop("id").collect()
        )
    assert stored_trades == stored_trades[:1] * 3


def test_every_json_line_is_loaded_or_quarantined(spark, run, tmp_path):
    fields = {
        "created_at": "2024-01-10T00:00:00.000Z",
        "embeds": [{"description": DEFAULT_ALERT}],
    }
    string_ids_line = json.dumps(
        {"message_id": "8", "channel_id": "1", "author_id": "7", **fields}
    )
    numeric_ids_line = json.dumps(
        {"message_id": 2**62 + 1, "channel_id": 1, "author_id": 7, **fields}
    )
    (tmp_path / "json").mkdir()
    # The last line is truncated on purpose.
    (tmp_path / "json/lines").write_text(
        f"{string_ids_line}\n\n{numeric_ids_line}\n{numeric_ids_line[:30]}\n"
    )
    common_args = "--format json --channels @channels --ledger"
    assert "corrupt_line 1, saved 2" in run(
        f"backfill --history @json {common_args} @loaded"
    )
    run(f"listen --feed @json {common_args} @heard --checkpoint @progress --until-idle")
    for ledger in (Ledger(spark, tmp_path / name) for name in ("loaded", "heard")):
        assert sorted(row.message_id for row in ledger.read().collect()) == [
            8,
            2**62 + 1,
        ]
        assert get_quarantine_table(ledger).read().collect() == [
            (numeric_ids_line[:30],)
        ]


def test_missing_ledger_fails_without_overwriting_reports(spark, run, tmp_path):
    run(f"backfill {SOURCE_ARGS} --ledger @ledger")
    run("report --ledger @ledger --output @reports")
    for command in ("report --output @reports", "audit --output @findings", "compact"):
        assert "There is no ledger at" in run(f"{command} --ledger @legder", status=1)
    scorecard_table = VersionedTable(spark, tmp_path / "reports/wallet_scorecard")
    assert scorecard_table.read().count() == 1
    run("upgrade --ledger @new")
    run("report --ledger @new --output @reports")
    assert scorecard_table.read().count() == 0


def test_large_report_is_returned_stored_and_shown_in_order(spark, run, tmp_path):
    wallets_df = spark.range(200_000).selectExpr(
        "string(id) AS wallet_address", "hash(id) AS metric"
    )
    report_df = rank_wallets(wallets_df, "metric")
    assert report_df.first().sort_position == 1
    files = sorted(publish(report_df, f"{tmp_path}/report").inputFiles())
    stored_positions = [
        pos
        for file in files
        for pos in pq.read_table(file)["sort_position"].to_pylist()
    ]
    assert len(files) > 1 and stored_positions == list(range(1, 200_001))
    assert re.findall(r"(?m)(\d+)\|$", run("show --input @report"))[:3] == [
        "1",
        "2",
        "3",
    ]
