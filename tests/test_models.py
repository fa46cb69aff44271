"""Test models for holdout accuracy, absence of data leakage and recovery of planted patterns."""

import random
from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DEFAULT_ALERT,
    make_alert,
    make_ledger_df,
    message,
    make_messages_df,
    trade,
)
from tests.compare import run_sql
from tradetape.errors import ConvergenceError
from tradetape.functions.times import time_literal
from tradetape.ingest.layouts import summarize_alert_layouts
from tradetape.models import dormancy, position_profit, queries, segments
from tradetape.models.pumps import pump_scheme_scores
from tradetape.models.segments import FEATURES, wallet_segments
from tradetape.network.affinity import wallet_communities
from tradetape.network.queries import wallet_influence
from tradetape.sources.tables import wallet_transactions
from tradetape.sql_specs import load_sql_spec

HOUR, DAY = 3600, 24 * 3600


def area_under_curve(predictions: pd.DataFrame, label_col: str) -> float:
    pos = predictions.probability[predictions[label_col]]
    neg = predictions.probability[~predictions[label_col]]
    return (np.sign(np.subtract.outer(pos.to_numpy(), neg.to_numpy())).mean() + 1) / 2


def until(ledger_df, cutoff: datetime):
    return ledger_df.where(F.col("timestamp") < time_literal(cutoff))


def test_profit_model_is_accurate_without_data_leakage(spark, medium_dir, tmp_path):
    predictions = queries.position_profit_model(spark, medium_dir).toArrow().to_pandas()
    expected = run_sql(medium_dir, load_sql_spec("position_totals")).to_pandas()
    expected = expected[expected.entered_at >= queries.PROFIT_CUTOFF]
    merged = predictions.merge(expected, validate="one_to_one")
    assert len(merged) == len(predictions) == len(expected)
    assert (
        (merged.opened_at == merged.entered_at)
        & (merged.profitable == (merged.net_sol > 0))
    ).all()
    assert area_under_curve(predictions, "profitable") > 0.68

    history_df = until(wallet_transactions(spark, medium_dir), datetime(2024, 1, 12))
    rescored_df = position_profit.position_profit_model(
        history_df, queries.PROFIT_CUTOFF, f"{tmp_path}/fit"
    )
    merged = (
        rescored_df.toArrow()
        .to_pandas()
        .merge(predictions, on=["wallet_address", "contract_address"])
    )
    assert len(merged) > 100
    assert merged.probability_x.tolist() == pytest.approx(
        merged.probability_y.tolist(), abs=1e-6
    )


def test_dormancy_model_is_accurate_without_data_leakage(spark, medium_dir, tmp_path):
    predictions = queries.wallet_dormancy_model(spark, medium_dir).toArrow().to_pandas()
    expected = run_sql(
        medium_dir,
        """
        SELECT wallet_address,
               count(*) FILTER (timestamp >= '2023-12-18' AND timestamp < '2024-01-17')
                   AS recent_trades,
               NOT bool_or(timestamp >= '2024-01-17' AND timestamp < '2024-01-31') AS went_dormant
        FROM wallet_transactions GROUP BY ALL HAVING recent_trades > 0
        """,
    ).to_pandas()
    assert len(predictions.merge(expected)) == len(predictions) == len(expected)
    assert area_under_curve(predictions, "went_dormant") > 0.75

    history_df = until(wallet_transactions(spark, medium_dir), queries.DORMANCY_CUTOFF)
    rescored_df = dormancy.wallet_dormancy_model(
        history_df, queries.DORMANCY_CUTOFF, f"{tmp_path}/model"
    )
    probabilities = dict(rescored_df.select("wallet_address", "probability").collect())
    assert probabilities == pytest.approx(
        predictions.set_index("wallet_address").probability.to_dict()
    )


@pytest.mark.parametrize(
    "model", [queries.position_profit_model, queries.wallet_dormancy_model]
)
def test_edge_case_rows_get_valid_probabilities(
    spark, awkward_dir, everything_is_hot, model
):
    probabilities = [row.probability for row in model(spark, awkward_dir).collect()]
    assert probabilities and all(0 <= probability <= 1 for probability in probabilities)


def test_skill_ratings_match_closed_form_ridge_solution(spark, awkward_dir):
    positions = run_sql(awkward_dir, load_sql_spec("position_totals")).to_pandas()
    positions = positions[(positions.sol_bought > 0) & (positions.sol_sold > 0)]
    y = np.log((positions.sol_sold / positions.sol_bought).astype(float))
    wallet_dummies = pd.get_dummies(positions.wallet_address, dtype=float)
    design = np.hstack(
        [wallet_dummies, pd.get_dummies(positions.contract_address, dtype=float)]
    )
    penalty = 5 * np.eye(design.shape[1])
    effects = np.linalg.solve(design.T @ design + penalty, design.T @ (y - y.mean()))

    rating_rows = queries.wallet_skill_ratings(spark, awkward_dir).collect()
    ratings = {row[0]: row[1:] for row in rating_rows}
    assert set(ratings) == set(wallet_dummies)
    for wallet, effect in zip(wallet_dummies, effects, strict=False):
        log_returns = y[positions.wallet_address == wallet]
        expected = (len(log_returns), np.exp(log_returns.mean()), np.exp(effect))
        assert ratings[wallet] == pytest.approx(expected, 1e-7)


def test_influence_sums_to_one_and_increases_along_a_chain(spark, awkward_dir):
    influence_df = wallet_influence(spark, awkward_dir)
    scores = dict(influence_df.select("wallet_address", "influence").collect())
    assert sum(scores.values()) == pytest.approx(1)
    assert scores["chain5"] > scores["chain6"] > scores["chain7"]


def test_segments_explain_at_least_half_of_the_variance(spark, medium_dir):
    wallets = queries.wallet_segments(spark, medium_dir).toArrow().to_pandas()
    expected = run_sql(medium_dir, load_sql_spec("wallet_style_features")).to_pandas()
    features = wallets.set_index("wallet_address").loc[
        expected.wallet_address, list(FEATURES)
    ]
    assert len(wallets) == len(expected)
    np.testing.assert_allclose(features, expected[list(FEATURES)])

    z_scores = wallets[list(FEATURES)].apply(
        lambda values: (values - values.mean()) / values.std()
    )
    residuals = z_scores - z_scores.groupby(wallets.segment).transform("mean")
    assert set(wallets.segment) == set(range(6))
    assert (residuals**2).sum().sum() <= (z_scores**2).sum().sum() / 2


def test_low_explained_variance_raises_convergence_error(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(segments, "MAX_STARTS", 1)
    with pytest.raises(ConvergenceError, match="half of the variance"):
        wallet_segments(wallet_transactions(spark, medium_dir), segments=2)


def test_fewer_distinct_feature_vectors_than_segments(spark):
    rows = [trade(wallet, "X", "BUY", 1 if wallet < "C" else 50) for wallet in "ABC"]
    segments_df = wallet_segments(make_ledger_df(spark, rows))
    segment_by_wallet = dict(segments_df.select("wallet_address", "segment").collect())
    assert segment_by_wallet["A"] == segment_by_wallet["B"] != segment_by_wallet["C"]


@pytest.mark.parametrize("folder, lift", [("medium_dir", 1.8), ("awkward_dir", 0)])
def test_recommendations_are_complete_and_beat_popularity_baseline(
    spark, request, folder, lift
):
    data_dir = request.getfixturevalue(folder)
    buys = run_sql(
        data_dir, "FROM wallet_transactions WHERE action = 'BUY' ORDER BY id"
    )
    owned_tokens = (
        buys.to_pandas().groupby("wallet_address").contract_address.unique().map(list)
    )
    holdout = {
        wallet: tokens.pop(0)
        for wallet, tokens in owned_tokens.items()
        if len(tokens) >= 5
    }
    buyer_counts = Counter(token for tokens in owned_tokens for token in tokens)
    tokens_by_popularity = sorted(
        buyer_counts, key=lambda token: (-buyer_counts[token], token)
    )

    result = queries.token_recommendations(spark, data_dir).toArrow().to_pandas()
    assert set(result.wallet_address) == set(holdout)
    baseline_hits = 0
    for wallet, recommended in result.groupby("wallet_address"):
        candidates = [
            token for token in tokens_by_popularity if token not in owned_tokens[wallet]
        ]
        baseline_hits += holdout[wallet] in candidates[:10]
        assert sorted(recommended.place) == list(range(1, len(candidates[:10]) + 1))
        assert recommended.contract_address.is_unique
        assert recommended.contract_address.isin(candidates).all()
        assert (
            recommended.is_hidden == (recommended.contract_address == holdout[wallet])
        ).all()
    assert result.is_hidden.sum() >= lift * baseline_hits


def test_communities_separate_buyers_of_same_tokens_by_time_despite_hub_wallet(spark):
    rows = [trade("loner", "own token", "BUY", 1)]
    for cohort, start_offset in (("early", 0), ("late", 10 * DAY)):
        for token in range(6):
            for member_index, wallet in enumerate(
                ["bot", *[f"{cohort} {n}" for n in range(5)]]
            ):
                ts = start_offset + token * DAY + member_index * 600
                rows.append(trade(wallet, f"T{token}", "BUY", 1, ts))
    wallets = wallet_communities(make_ledger_df(spark, rows)).collect()
    by_wallet = {row.wallet_address: row for row in wallets}
    early_ids = {by_wallet[f"early {n}"].community_id for n in range(5)}
    late_ids = {by_wallet[f"late {n}"].community_id for n in range(5)}
    assert (
        len(by_wallet) == 12
        and len(early_ids) == len(late_ids) == 1
        and early_ids != late_ids
    )
    assert by_wallet["early 0"].cohesion == 1
    assert by_wallet["loner"] == ("loner", "loner", 1, 2, 0)


def test_planted_communities_are_recovered_with_default_and_lower_min_gain(spark):
    rng = random.Random(0)
    rows = [
        trade(
            f"{community} {n:02}",
            f"{rng.choice([community] * 19 + ['shared'])} {token}",
            "BUY",
            1,
        )
        for community in "ABCD"
        for n in range(25)
        for token in rng.sample(range(30), 12)
    ]
    expected = {row["wallet_address"]: f"{row['wallet_address'][0]} 00" for row in rows}
    for kwargs in ({}, {"min_gain": 1e-9}):
        communities_df = wallet_communities(make_ledger_df(spark, rows), **kwargs)
        assert (
            dict(communities_df.select("wallet_address", "community_id").collect())
            == expected
        )


def test_communities_have_few_singletons_and_no_dominant_community(spark, medium_dir):
    wallets = (
        wallet_communities(wallet_transactions(spark, medium_dir)).toArrow().to_pandas()
    )
    assert (wallets.community_size == 1).mean() < 0.1
    assert wallets.community_size.max() < len(wallets) / 2
    assert wallets.cohesion.mean() > 0.5


def test_communities_are_unaffected_by_skew_handling(spark, awkward_dir, request):
    ledger_df = wallet_transactions(spark, awkward_dir)
    baseline = wallet_communities(ledger_df, min_gain=0.02).collect()
    request.getfixturevalue("everything_is_hot")
    assert sorted(wallet_communities(ledger_df, min_gain=0.02).collect()) == sorted(
        baseline
    )
    assert len(baseline) == ledger_df.select("wallet_address").distinct().count()


def test_pump_score_is_zero_unless_all_signals_are_present(spark):
    def make_token_trades(
        token: str, entry_gap: int, early_proceeds: int, late_proceeds: int
    ) -> list[dict]:
        rows = []
        for n in range(16):
            entry_time, proceeds = (
                (n * entry_gap, early_proceeds)
                if n < 4
                else (DAY + n * HOUR, late_proceeds)
            )
            rows.append(trade(f"W{n}", token, "BUY", 10, entry_time))
            rows.append(trade(f"W{n}", token, "SELL", proceeds, 2 * DAY + n * HOUR))
        return rows

    rows = [
        *make_token_trades("scheme", 5, 34, 2),
        *make_token_trades("not coordinated", HOUR, 34, 2),
        *make_token_trades("everybody wins", 5, 34, 15),
        *make_token_trades("everybody loses", 5, 2, 2),
        trade("W0", "one buyer", "BUY", 0),
    ]
    tokens = pump_scheme_scores(make_ledger_df(spark, rows)).collect()
    scores = {row.contract_address: row for row in tokens}
    scheme = scores.pop("scheme")
    assert (scheme.coordination, scheme.exit_share, scheme.transfer) == (1, 1, 0.8)
    assert scheme.pump_score > 0.7
    assert [row.pump_score for row in scores.values()] == [0] * 4


def test_alerts_with_same_new_layout_are_grouped_and_report_the_changed_line(spark):
    # The modified and malformed alerts are synthetic.
    modified_alerts = [
        make_alert(
            "[TX]", "🧾 [TX]", "alice", alias, "1,234.5", f"{n}.25", "#TOK", f"#T{n}"
        )
        for n, alias in enumerate(["bob", "Émile the 3rd", "🐋"])
    ]
    texts = [*modified_alerts, DEFAULT_ALERT, make_alert("50%", "1000%"), "a transfer"]
    messages = [message(n, text) for n, text in enumerate(texts, 1)]
    new_layout, overflow_layout = sorted(
        summarize_alert_layouts(make_messages_df(spark, messages * 2)).collect()
    )
    assert (
        new_layout.alerts,
        new_layout.accepted_alerts,
        new_layout.missing_fields,
    ) == (3, 0, "contract_address")
    assert (new_layout.unknown_lines, new_layout.example) == (
        "🧾 [TX](u)",
        modified_alerts[0],
    )
    assert (overflow_layout.alerts, overflow_layout.accepted_alerts) == (1, 1)
    assert overflow_layout.unknown_lines is None
