"""Check reports against hand-computed results on small ledgers."""

from datetime import datetime, timedelta

import pytest

from tests.builders import make_ledger_df, trade
from tradetape.functions.times import to_naive_utc
from tradetape.reports import holds, positions, wallets

AS_OF = datetime(2024, 1, 31)

# (timestamp, wallet, alias, token, action, SOL amount, reported PnL)
TRADES = [
    ("2023-12-01 00:00:00", "D", "d_one", "X", "BUY", 1, None),
    ("2023-12-01 00:00:00", "D", "d_two", "X", "SELL", 2.005, 1),
    ("2024-01-01 00:00:00", "A", "a_old", "X", "BUY", 10, None),
    ("2024-01-24 00:00:00", "A", "a_old", "X", "BUY", 5, None),
    ("2024-01-29 23:59:58.6", "A", "a_old", "X", "SELL", 1, 0),
    ("2024-01-30 00:00:00", "A", "a_old", "X", "SELL", 12, 2),
    ("2024-01-30 06:00:00", "B", "b", "X", "BUY", 3, None),
    ("2024-01-30 12:00:00", "A", "a_new", "Y", "SELL", 6, None),
    ("2024-02-01 00:00:00", "C", "c", "Z", "SELL", 2, -1),
]


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        trade(
            wallet,
            token,
            action,
            sol,
            datetime.fromisoformat(ts),
            wallet_alias=alias,
            pnl=pnl,
        )
        for ts, wallet, alias, token, action, sol, pnl in TRADES
    ]
    return make_ledger_df(
        spark, [row | {"message_id": n} for n, row in enumerate(rows, 1)]
    )


def format_report_rows(report_df) -> list[str]:
    rows = report_df.orderBy("sort_position").drop("sort_position").collect()
    return [" ".join(map(str, row)) for row in rows]


def test_scorecard(ledger):
    assert format_report_rows(wallets.wallet_scorecard(ledger)) == [
        "C c 0 1 0.00 0.00 0.00 2.00 2.00 1 None",
        "D d_two 1 1 100.00 1.00 1.00 2.01 1.01 1 100.50",
        "A a_new 1 3 33.33 7.50 15.00 19.00 4.00 2 26.67",
    ]


def test_trailing_pnl(ledger):
    assert format_report_rows(wallets.trailing_pnl(ledger, AS_OF)) == [
        "A a_new 18.00 14.00 4.00",
        "C c 2.00 2.00 2.00",
        "D d_two 0.00 0.00 0.00",
        "B b -3.00 -3.00 -3.00",
    ]


def test_trailing_roi(ledger):
    assert format_report_rows(wallets.trailing_roi(ledger, AS_OF)) == [
        "C c None None None",
        "D d_two None None None",
        "A a_new None 280.00 26.67",
        "B b -100.00 -100.00 -100.00",
    ]


def test_trailing_pnl_defaults_to_current_time_and_accepts_custom_horizons(spark):
    rows = [
        trade("A", "X", "SELL", age, to_naive_utc() - timedelta(hours=age))
        for age in (47, 49)
    ]
    report_df = wallets.trailing_pnl(make_ledger_df(spark, rows), horizons=(2, 90))
    assert report_df.select("pnl_2d", "pnl_90d").collect() == [(47, 96)]


def test_hold_times(ledger):
    expected_seconds = (518399, 518400, 2505599, 2505600)
    assert sorted(holds.hold_times(ledger).collect()) == [
        ("A", "X", seconds) for seconds in expected_seconds
    ]


def test_cost_basis_stays_precise_over_thousands_of_partial_sells(
    spark, everything_is_hot
):
    rows, expected, cost_basis = [], {}, 0.0
    for step in range(3000):
        sold_percent = (99.99, 0.01, 50, 99.99, 33.33)[step % 5]
        buy_sol = 999999 if step % 40 < 3 else 0
        rows.append(trade("A", "X", "BUY", buy_sol, 2 * step))
        rows.append(
            trade(
                "A",
                "X",
                "SELL",
                1,
                2 * step + 1,
                sold_percent=sold_percent,
                id=str(step),
            )
        )
        expected[str(step)] = cost_basis = (
            (cost_basis + buy_sol) * (10000 - round(100 * sold_percent)) / 10000
        )
    result_df = positions.cost_basis_pnl(make_ledger_df(spark, rows)).select(
        "sell_id", "cost_left"
    )
    assert dict(result_df.collect()) == pytest.approx(expected, rel=1e-12, abs=1e-12)
