"""Token co-purchases, wallet similarity and wallet communities."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.functions.times import HOUR, period_index
from tradetape.functions.trades import POSITION_KEY, is_buy
from tradetape.operators.communities import MIN_MODULARITY_GAIN, bipartite_communities
from tradetape.operators.pairs import (
    overlapping_pairs,
    tiled_inequality_join,
    tiled_join,
)
from tradetape.operators.skew import broadcast_if_small, lookup_join
from tradetape.workspace import materialize, row_count

# Two sets of similarity s share no band with probability (1 - s ** HASHES_PER_BAND) ** LSH_BANDS.
LSH_BANDS = 80
HASHES_PER_BAND = 4


def distinct_purchases(ledger: DataFrame) -> DataFrame:
    """Return the distinct (wallet, token) pairs with at least one buy."""
    return ledger.filter(is_buy()).select(POSITION_KEY).distinct()


def token_co_buys(ledger: DataFrame, min_common_buyers: int = 5) -> DataFrame:
    """Return token pairs that share at least ``min_common_buyers`` buyers, with their lift."""
    purchases = materialize(distinct_purchases(ledger))
    total_buyers = purchases.agg(
        F.count_distinct("wallet_address").cast("double")
    ).scalar()
    buyer_counts = (
        purchases.groupBy("contract_address")
        .count()
        .filter(F.col("count") >= min_common_buyers)
    )
    # Use compact numeric token IDs because the search shuffles far more pairs than it returns.
    tokens = materialize(
        buyer_counts.select(
            "contract_address",
            F.monotonically_increasing_id().alias("item"),
            F.expr("struct(count AS size, contract_address AS address) AS token"),
        )
    )
    token_ids = tokens.drop("token")
    indexed_purchases = lookup_join(
        purchases, token_ids, "contract_address", table_rows=row_count(tokens)
    )
    memberships = materialize(
        indexed_purchases.selectExpr("item", "wallet_address AS group")
    )
    pairs = overlapping_pairs(memberships, needed=F.lit(min_common_buyers))
    for item_col in ("item_a", "item_b"):
        token_lookup = tokens.select(F.col("item").alias(item_col), "token")
        joined = lookup_join(
            materialize(pairs), token_lookup, item_col, table_rows=row_count(tokens)
        )
        pairs = joined.drop(item_col).withColumnRenamed("token", item_col)
    token_a, token_b = _order_pair_by_address()
    return pairs.select(
        token_a["address"].alias("contract_a"),
        token_b["address"].alias("contract_b"),
        token_a["size"].alias("buyers_a"),
        token_b["size"].alias("buyers_b"),
        F.col("shared").alias("common_buyers"),
        (F.col("shared") * total_buyers / token_a["size"] / token_b["size"]).alias(
            "lift"
        ),
    )


def similar_wallets(
    ledger: DataFrame, min_similarity: Fraction = Fraction(1, 2), min_tokens: int = 5
) -> DataFrame:
    """Find wallet pairs whose purchased tokens have a Jaccard index of at least ``min_similarity``.

    Similar sets must overlap in their rarer tokens, so prefix filtering on those misses no pairs.
    Buyers of a popular token are never self-joined. Wallets with almost only popular tokens use
    MinHash LSH instead, which misses 1 in 175 pairs at a similarity of 0.5 and never misses
    identical sets. The exact similarity is then computed for every candidate pair.
    """
    numerator, denominator = min_similarity.as_integer_ratio()
    smaller_size = F.col("a.item.size")
    larger_size = F.col("b.item.size")

    def required_overlap(size_sum: Column) -> Column:
        return F.ceil(size_sum * numerator / (numerator + denominator))

    token_sets = _token_sets(materialize(distinct_purchases(ledger)), min_tokens)
    pairs = overlapping_pairs(
        token_sets,
        matches=(F.col("a.item") < F.col("b.item"))
        & (larger_size * numerator <= smaller_size * denominator),
        needed=required_overlap(smaller_size + larger_size),
        least_needed=required_overlap(2 * smaller_size),
        propose=lambda wallets: _lsh_candidate_pairs(token_sets, wallets),
    )
    wallet_a, wallet_b = _order_pair_by_address()
    union_size = F.col("item_a.size") + F.col("item_b.size") - F.col("shared")
    return pairs.select(
        wallet_a["address"].alias("wallet_a"),
        wallet_b["address"].alias("wallet_b"),
        F.col("shared").alias("common_contracts"),
        (F.col("shared") / union_size).alias("similarity"),
    )


def wallet_communities(
    ledger: DataFrame, window_hours: int = 24, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Cluster all wallets into communities that trade the same tokens at about the same times.

    ``occasions`` counts a wallet's distinct (token, time window) pairs. Windows overlap by half, so
    two trades less than half a window apart always share one. A community's ID is its lowest
    address, and an unassigned wallet forms a singleton community. ``cohesion`` is the share of a
    wallet's token windows in which another member of its community also traded. Wallets and token
    windows are keyed by 64-bit hashes; a collision would only put two wallets in one community.
    """
    half_window_index = period_index(F.col("timestamp"), window_hours * HOUR // 2)
    wallet_hash = F.xxhash64("wallet_address").alias("item")
    wallets = materialize(
        ledger.select("wallet_address").distinct().select("*", wallet_hash)
    )
    memberships = materialize(
        ledger.withColumn(
            "window", F.explode(F.array(half_window_index - 1, half_window_index))
        )
        .select(wallet_hash, F.xxhash64("contract_address", "window").alias("group"))
        .distinct()
    )
    labels = bipartite_communities(memberships, min_gain=min_gain)
    labelled = lookup_join(memberships, labels, "item", "left", row_count(wallets))
    labelled = materialize(
        labelled.withColumn("community", F.coalesce("community", "item"))
    )

    shared_windows = labelled.groupBy("community", "group").count().filter("count > 1")
    members = materialize(
        lookup_join(
            labelled,
            shared_windows,
            ["community", "group"],
            "left",
            row_count(labelled) // 2,
        )
        .groupBy("item", "community")
        .agg(
            F.count("*").alias("occasions"),
            (F.count("count") / F.count("*")).alias("cohesion"),
        )
        .join(wallets, "item")
    )
    communities = members.groupBy("community").agg(
        F.min("wallet_address").alias("community_id"),
        F.count("*").alias("community_size"),
    )
    return lookup_join(
        members, communities, "community", table_rows=row_count(members)
    ).select(
        "wallet_address", "community_id", "community_size", "occasions", "cohesion"
    )


def _token_sets(purchases: DataFrame, min_size: int) -> DataFrame:
    """Return each wallet's tokens as (item, group) memberships. Items sort by set size."""
    set_sizes = purchases.groupBy("wallet_address").agg(F.count("*").alias("size"))
    eligible_wallets = set_sizes.filter(F.col("size") >= min_size)
    max_wallets = row_count(purchases) // max(min_size, 1)
    with_size = lookup_join(
        purchases, eligible_wallets, "wallet_address", table_rows=max_wallets
    )
    item = F.struct("size", F.col("wallet_address").alias("address"))
    return materialize(
        with_size.select(item.alias("item"), F.col("contract_address").alias("group"))
    )


def _lsh_candidate_pairs(token_sets: DataFrame, wallets: DataFrame) -> DataFrame:
    """Pair each ``item_a`` in ``wallets`` with every greater ``item_b`` that shares an LSH bucket.

    Identical sets are deduplicated by fingerprint (``kind``) and bucketed as a single set.
    """
    fingerprints = materialize(
        token_sets.groupBy("item").agg(F.bit_xor(F.xxhash64("group")).alias("kind"))
    )
    min_hashes = [
        F.min(F.xxhash64("group", "band", F.lit(hash_index)))
        for hash_index in range(HASHES_PER_BAND)
    ]
    buckets = materialize(
        lookup_join(
            token_sets, fingerprints, "item", table_rows=row_count(fingerprints)
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(LSH_BANDS))))
        .groupBy("kind", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
    query_items = fingerprints.toDF("item_a", "kind").join(
        broadcast_if_small(wallets), "item_a", "semi"
    )
    query_buckets = materialize(
        buckets.join(query_items.select("kind").distinct(), "kind", "semi")
    )
    bucket_matches = tiled_join(
        query_buckets, buckets.toDF("other", "bucket"), ["bucket"]
    )
    candidates = tiled_join(
        query_items,
        materialize(bucket_matches.select("kind", "other").distinct()),
        ["kind"],
    )
    pairs = tiled_inequality_join(
        candidates, fingerprints.toDF("item_b", "other"), ["other"], "item_a", "item_b"
    )
    return pairs.select("item_a", "item_b")


def _order_pair_by_address() -> tuple[Column, Column]:
    a, b = F.col("item_a"), F.col("item_b")
    in_order = a["address"] < b["address"]
    return F.when(in_order, a).otherwise(b), F.when(in_order, b).otherwise(a)
