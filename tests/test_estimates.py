"""Check that approximate reports stay within their error bounds of the exact results."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_ledger_df, trade
from tests.compare import run_sql
from tradetape.reports import estimates, queries
from tradetape.sql_specs import load_sql_spec


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(data_dir) -> pd.DataFrame:
    select_clause = (
        "SELECT *, timestamp::DATE AS day, date_trunc('week', day)::DATE AS week"
    )
    return run_sql(data_dir, f"{select_clause} FROM wallet_transactions").to_pandas()


def assert_quantile(values, estimate, quantile: float, rank_error: float) -> None:
    values = np.asarray(values)
    assert (values < estimate).mean() <= quantile + rank_error
    assert (values <= estimate).mean() >= quantile - rank_error


def test_active_wallets(spark, data_dir, rows):
    reports = queries.approx_active_wallets(spark, data_dir).collect()
    assert {
        r.report_date: r.trades for r in reports
    } == rows.day.value_counts().to_dict()
    for report in reports:
        age_days = rows.day.map(lambda day, end=report.report_date: (end - day).days)
        for days in (1, 7, 30):
            for entity in ("wallet", "contract"):
                exact_count = rows[f"{entity}_address"][
                    age_days.between(0, days - 1)
                ].nunique()
                assert report[f"{entity}s_{days}d"] == pytest.approx(
                    exact_count, rel=0.05
                )


def test_trade_size_quantiles(spark, data_dir, rows):
    groups = rows.groupby(["week", "action"]).amount_sol
    reports = queries.approx_trade_size_quantiles(spark, data_dir).collect()
    assert len(reports) == groups.ngroups
    for report in reports:
        amounts = list(groups.get_group((report.week_start, report.action)))
        assert report[2:5] == (len(amounts), min(amounts), max(amounts))
        for percentile in (50, 90, 99):
            assert report[f"p{percentile}_sol"] in amounts
            assert_quantile(
                amounts, report[f"p{percentile}_sol"], percentile / 100, 0.002
            )


def test_trending_tokens(spark, data_dir, rows):
    trending = {
        row[:2]: row
        for row in queries.approx_trending_tokens(spark, data_dir).collect()
    }
    week_trades = rows.week.value_counts()
    for (week, token), exact_count in (
        rows.groupby(["week", "contract_address"]).size().items()
    ):
        total, row = week_trades[week], trending.pop((week, token), None)
        if row is None:
            assert exact_count < 0.005 * total
        else:
            assert exact_count >= 0.004 * total and row.week_trades == total
            assert abs(row.estimated_trades - exact_count) <= 0.001 * total
    assert not trending


def assert_report_quantiles(result_df, hold_seconds: dict) -> None:
    reports = result_df.collect()
    assert {r.contract_address: r.pairs for r in reports} == {
        k: len(v) for k, v in hold_seconds.items()
    }
    for report in reports:
        for percentile in (10, 50, 90):
            estimate = report[f"p{percentile}_seconds"]
            assert_quantile(
                hold_seconds[report.contract_address], estimate, percentile / 100, 0.008
            )


def test_hold_quantiles(spark, data_dir):
    hold_seconds = defaultdict(list)
    for pair in run_sql(data_dir, load_sql_spec("hold_times")).to_pylist():
        hold_seconds[pair["contract_address"]].append(pair["hold_time_seconds"])
    assert_report_quantiles(
        queries.approx_hold_quantiles(spark, data_dir), hold_seconds
    )


def test_hold_quantiles_for_high_volume_positions_including_low_match_rates(spark):
    rng = np.random.default_rng(0)
    rows, hold_seconds = [], {}
    sell_offsets = {"mixed": 0, "sold later": 10**6, "sold earlier": -99 * 10**4}
    for token, sell_offset in sell_offsets.items():
        buy_times = rng.integers(10**6, size=2500)
        sell_times = rng.integers(10**6, size=2000) + sell_offset
        rows += [trade("A", token, "BUY", 1, int(ts)) for ts in buy_times]
        rows += [trade("A", token, "SELL", 1, int(ts)) for ts in sell_times]
        durations = np.subtract.outer(sell_times, buy_times)
        hold_seconds[token] = durations[durations > 0]
    assert_report_quantiles(
        estimates.approx_hold_quantiles(make_ledger_df(spark, rows)), hold_seconds
    )
