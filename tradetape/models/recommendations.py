"""Token recommendations based on the purchases of similar wallets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.functions.trades import POSITION_KEY, is_buy
from tradetape.operators.communities import bipartite_communities
from tradetape.operators.ordered import with_row_number
from tradetape.operators.rows import top_n_per_group
from tradetape.operators.skew import lookup_join_by_row_count, force_shuffle_join
from tradetape.workspace import materialize, row_count

# Candidates come from the wallet's community ranking first, then from the global ranking.
RANKING_KEYS = ["tier", "community"]
OWN_CHART, OVERALL_CHART = 1, 2


def recommend_tokens(
    purchases: DataFrame, wallets: DataFrame, top_k: int = 10
) -> DataFrame:
    """Recommend to each of ``wallets`` the ``top_k`` best tokens it has not bought yet.

    Wallets are clustered into small, dense communities. Tokens are ranked by buyer count within the
    wallet's community first, then globally. A wallet that has bought n tokens excludes at most n
    entries from either ranking, so reading the first ``top_k + n`` gives an exact result and keeps
    the cost linear in the number of purchases.

    :param purchases: materialized DataFrame with one row per wallet and purchased token.
    :param wallets: materialized DataFrame with one row per ``wallet_address``.
    """
    wallet_communities = _assign_communities(purchases)
    wallet_tiers = _union_ranking_tiers(
        wallet_communities, wallets.select("wallet_address")
    )
    ranks = materialize(_candidate_ranks(purchases, wallets, top_k))
    wallet_tier_count = row_count(wallet_communities) + row_count(wallets)
    candidate_keys = materialize(
        lookup_join_by_row_count(
            ranks, wallet_tiers, "wallet_address", wallet_tier_count
        )
    )
    candidates = (
        lookup_join_by_row_count(
            candidate_keys,
            _rank_tokens_by_popularity(purchases, wallet_communities),
            [*RANKING_KEYS, "rank"],
            2 * row_count(purchases),
        )
        .groupBy(POSITION_KEY)
        .agg(F.min(F.struct("tier", "rank")).alias("merit"))
        .join(force_shuffle_join(purchases), POSITION_KEY, "left_anti")
    )
    top_candidates = top_n_per_group(
        candidates, ["wallet_address"], ["merit"], top_k, "place"
    )
    return top_candidates.select("wallet_address", "place", "contract_address")


def backtest_recommendations(
    ledger: DataFrame, min_tokens: int = 5, top_k: int = 10
) -> DataFrame:
    """Run a leave-one-out backtest; ``is_hidden`` flags a recommendation of the held-out token.

    Only wallets with at least ``min_tokens`` tokens are evaluated. Each wallet's held-out token is
    the one with the lowest buy id, which is effectively a random choice.
    """
    purchases = materialize(
        ledger.filter(is_buy()).groupBy(POSITION_KEY).agg(F.min("id").alias("id"))
    )
    holdout_token = F.min_by("contract_address", "id").alias("contract_address")
    holdout = materialize(
        purchases.groupBy("wallet_address")
        .agg(holdout_token, F.count("*").alias("tokens"))
        .filter(F.col("tokens") >= min_tokens)
    )
    training_purchases = materialize(
        purchases.join(force_shuffle_join(holdout), POSITION_KEY, "left_anti").select(
            POSITION_KEY
        )
    )
    return (
        recommend_tokens(training_purchases, holdout, top_k)
        .join(force_shuffle_join(holdout), POSITION_KEY, "left")
        .select(
            "wallet_address",
            "place",
            "contract_address",
            F.isnotnull("tokens").alias("is_hidden"),
        )
    )


def _assign_communities(purchases: DataFrame) -> DataFrame:
    """Assign a ``community`` to each wallet that shares a token with another wallet."""
    wallet_hash, token_hash = (F.xxhash64(address_col) for address_col in POSITION_KEY)
    memberships = purchases.select(wallet_hash, token_hash).toDF("item", "group")
    communities = bipartite_communities(memberships, merge=False)
    wallets = (
        purchases.select("wallet_address").distinct().withColumn("item", wallet_hash)
    )
    return materialize(
        wallets.join(force_shuffle_join(communities), "item").drop("item")
    )


def _rank_tokens_by_popularity(
    purchases: DataFrame, wallet_communities: DataFrame
) -> DataFrame:
    """Assign each token a ``rank`` by buyer count, both per community and globally."""
    global_counts = materialize(
        purchases.groupBy("contract_address").agg(F.count("*").alias("buyers"))
    )
    community_counts = materialize(
        lookup_join_by_row_count(
            purchases,
            wallet_communities,
            "wallet_address",
            row_count(wallet_communities),
        )
        .groupBy("community", "contract_address")
        .agg(F.count("*").alias("local_buyers"))
    )
    community_counts = lookup_join_by_row_count(
        community_counts, global_counts, "contract_address", row_count(global_counts)
    )
    order_by = [-F.col("local_buyers"), -F.col("buyers"), F.col("contract_address")]
    return with_row_number(
        _union_ranking_tiers(community_counts, global_counts),
        "rank",
        order_by,
        RANKING_KEYS,
    )


def _union_ranking_tiers(community_df: DataFrame, global_df: DataFrame) -> DataFrame:
    return community_df.withColumn("tier", F.lit(OWN_CHART)).unionByName(
        global_df.withColumns({"tier": F.lit(OVERALL_CHART), "community": F.lit(0)}),
        allowMissingColumns=True,
    )


def _candidate_ranks(purchases: DataFrame, wallets: DataFrame, top_k: int) -> DataFrame:
    """Generate ranks 1 to ``top_k + n`` for each wallet, where n is its purchased token count."""
    addresses = wallets.select("wallet_address")
    wallet_purchases = lookup_join_by_row_count(
        purchases, addresses, "wallet_address", row_count(wallets), "semi"
    )
    extra_ranks = with_row_number(
        wallet_purchases, "rank", [F.col("contract_address")], ["wallet_address"]
    )
    return extra_ranks.select(
        "wallet_address", (F.col("rank") + top_k).alias("rank")
    ).union(addresses.withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(top_k)))))
