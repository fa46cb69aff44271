"""Copy trading detection: wallets that repeatedly buy tokens shortly after another wallet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.functions.times import SECOND, to_epoch_micros
from tradetape.functions.trades import net_sol
from tradetape.operators.graph import connected_components, nearest_sinks, page_rank
from tradetape.operators.pairs import overlapping_pairs
from tradetape.operators.skew import lookup_join
from tradetape.reports.positions import position_entries
from tradetape.workspace import materialize, row_count, write_step

COPY_WINDOW_SECONDS = 60
MIN_COPIES = 3


def copy_trade_pairs(
    ledger: DataFrame,
    within_seconds: int = COPY_WINDOW_SECONDS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Return leader-follower pairs with the mean delay and each side's net SOL on copied tokens.

    A token counts as copied if the follower's first buy comes after the leader's, by at most
    ``within_seconds``. A pair needs at least ``min_copies`` copied tokens.
    """
    entries = _entry_memberships(ledger, "net_sol")
    sum_exprs = {
        "delay": F.col("a.micros") - F.col("b.micros"),
        "leader_net_sol": F.col("b.net_sol"),
        "follower_net_sol": F.col("a.net_sol"),
    }
    token_counts = entries.groupBy(F.col("item").alias("item_a")).count()
    copy_pairs = materialize(
        _find_copy_pairs(entries, within_seconds, min_copies, sum_exprs)
    )
    return lookup_join(
        copy_pairs, token_counts, "item_a", table_rows=row_count(entries)
    ).select(
        F.col("item_b").alias("leader"),
        F.col("item_a").alias("follower"),
        F.col("shared").alias("copied_contracts"),
        F.col("count").alias("follower_contracts"),
        (F.col("delay") / F.col("shared") / SECOND).alias("mean_delay_seconds"),
        "leader_net_sol",
        "follower_net_sol",
    )


def build_follow_edges(
    ledger: DataFrame,
    within_seconds: int = COPY_WINDOW_SECONDS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Materialize the follow graph, where ``source`` copies ``target`` in ``weight`` tokens."""
    copy_pairs = _find_copy_pairs(
        _entry_memberships(ledger), within_seconds, min_copies
    )
    return write_step(copy_pairs.toDF("source", "target", "weight"))


def copy_rings(edges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Assign linked wallets to rings (connected components), with each ring's size and net SOL."""
    net_flows = ledger.groupBy("wallet_address").agg(net_sol().alias("net_sol"))
    components = connected_components(edges).withColumnRenamed("node", "wallet_address")
    members = materialize(components.join(net_flows, "wallet_address"))
    ring_stats = members.groupBy("component").agg(
        F.min("wallet_address").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("net_sol").alias("ring_net_sol"),
    )
    with_ring_stats = lookup_join(
        members, ring_stats, "component", table_rows=row_count(members) // 2
    )
    return with_ring_stats.drop("component", "net_sol")


def wallet_influence(edges: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each linked wallet's influence as its PageRank in the follow graph."""
    return page_rank(edges, iterations).toDF(
        "wallet_address", "followers", "leaders", "influence"
    )


def copy_chain_origins(edges: DataFrame) -> DataFrame:
    """Find each linked wallet's nearest origin, a wallet that has followers but no leaders."""
    return nearest_sinks(edges).toDF("wallet_address", "origin", "hops")


def _entry_memberships(ledger: DataFrame, *extra_cols: str) -> DataFrame:
    """Return position entries as memberships, with wallet as ``item`` and token as ``group``."""
    return materialize(
        position_entries(ledger).select(
            F.col("wallet_address").alias("item"),
            F.col("contract_address").alias("group"),
            to_epoch_micros(F.col("entered_at")).alias("micros"),
            *extra_cols,
        )
    )


def _find_copy_pairs(
    entries: DataFrame,
    within_seconds: int,
    min_copies: int,
    sum_exprs: dict | None = None,
) -> DataFrame:
    within_micros = within_seconds * SECOND
    return overlapping_pairs(
        entries, within=within_micros, needed=F.lit(min_copies), sums=sum_exprs
    )
