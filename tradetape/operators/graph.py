"""Graph algorithms as iterative joins and aggregations over materialized (source, target) edges.

No step collects a node's neighbours: each is either an aggregation with map-side partial results,
or a join against one row per node with high-degree nodes salted. Every iteration is checkpointed,
so losing an executor only costs part of one iteration.
"""

from collections.abc import Sequence
from itertools import count, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.operators.skew import lookup_join, repeated_lookup
from tradetape.workspace import get_observed_metrics, row_count, write_step

# A search that has not converged after this many iterations starts shortcutting chains.
SHALLOW_SEARCH_DEPTH = 6
# Graphs of overlapping stars rarely need more contraction levels than this.
PLAIN_CONTRACTION_LEVELS = 3


def degrees(edges: DataFrame) -> DataFrame:
    """Return the in-degree (``incoming``) and out-degree (``outgoing``) of each ``node``."""
    endpoints = edges.selectExpr(
        "stack(2, source, 0, 1, target, 1, 0) AS (node, incoming, outgoing)"
    )
    return endpoints.groupBy("node").agg(
        *[F.sum(direction).alias(direction) for direction in ("incoming", "outgoing")]
    )


def contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using a ``node``-to-``component`` mapping."""
    for endpoint in ("source", "target"):
        joined = lookup_join(
            edges,
            mapping.toDF(endpoint, "component"),
            endpoint,
            table_rows=row_count(mapping),
        )
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges


def compose_merges(merges: Sequence[DataFrame]) -> DataFrame:
    """Map each ``node`` of the first merge to its final ``component`` after all merges."""
    components = merges[-1]
    for next_mapping, mapping in pairwise(reversed(merges)):
        final_components = components.toDF("component", "final")
        joined = lookup_join(
            mapping, final_components, "component", "left", row_count(next_mapping)
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def connected_components(edges: DataFrame, unhashed_levels: int = 0) -> DataFrame:
    """Label each ``node`` with its connected ``component``, ignoring edge direction.

    Each node is contracted into the neighbour with the lowest hash until no edges remain. The hash
    is reseeded at every level, so even a chain shrinks by a constant factor. (Bögeholz, Brand
    and Todor, "In-database connected component analysis", ICDE 2020.)

    :param unhashed_levels: number of initial levels that use the lowest node ID instead, which
        collapses a star centred on its lowest node in one step.
    """
    merges = []
    for level in count():
        symmetric_edges = edges.select("source", "target").union(
            edges.select("target", "source")
        )
        if level < unhashed_levels:
            representative = F.min(F.least("source", "target"))
        else:
            hashed_source, hashed_target = (
                F.struct(
                    F.xxhash64(F.lit(level), endpoint).alias("hash"),
                    F.col(endpoint).alias("node"),
                )
                for endpoint in ("source", "target")
            )
            representative = F.min(F.least(hashed_source, hashed_target))["node"]
        mapping = write_step(
            symmetric_edges.groupBy(F.col("source").alias("node")).agg(
                representative.alias("component")
            )
        )
        merges.append(mapping)
        edges = write_step(
            contract_edges(edges, mapping)
            .filter("source <> target")
            .selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            .distinct()
        )
        if not row_count(edges):
            break
    return compose_merges(merges)


def min_reachable_node(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``lowest`` node in its component. Fastest on star-shaped graphs."""
    components = write_step(connected_components(edges, PLAIN_CONTRACTION_LEVELS))
    min_nodes = components.groupBy("component").agg(F.min("node").alias("lowest"))
    joined = lookup_join(
        components, min_nodes, "component", table_rows=row_count(components)
    )
    return joined.select("node", "lowest")


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each node's :func:`degrees` and PageRank ``score``, weighting edges by ``weight``.

    Dangling nodes distribute their score evenly over all nodes. Each score is therefore a shared
    base score plus the inflow along edges, and only the inflow has to be materialized.
    """
    nodes = write_step(degrees(edges))
    num_nodes = row_count(nodes)
    if not num_nodes:
        return nodes.withColumn("score", F.lit(0.0))
    outflows = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = write_step(
        lookup_join(edges, outflows, "source", table_rows=num_nodes).selectExpr(
            "source AS node", "target", "weight / outflow AS share"
        )
    )

    base_score = 1 / num_nodes
    inflow = F.coalesce("inflow", F.lit(0.0))
    inflows = nodes.select("node", F.lit(0.0).alias("inflow")).limit(0)
    with repeated_lookup(transitions, "node", num_nodes) as join_transitions:
        for _ in range(iterations):
            inflows = write_step(
                join_transitions(inflows, "left")
                .groupBy(F.col("target").alias("node"))
                .agg(
                    F.sum(F.col("share") * (inflow + base_score) * damping).alias(
                        "inflow"
                    )
                ),
                inflow=F.sum("inflow"),
            )
            base_score = (1 - get_observed_metrics(inflows)["inflow"]) / num_nodes
    return (
        nodes.join(inflows, "node", "left")
        .withColumn("score", inflow + base_score)
        .drop("inflow")
    )


def nearest_sinks(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its nearest ``sink`` (out-degree 0) and the distance in ``hops``.

    Ties go to the lowest sink; both columns are null if no sink is reachable. The search runs
    backwards from all sinks at once until no path improves. Deep searches switch to pointer
    jumping, so a chain takes a logarithmic number of iterations.
    """
    nodes = write_step(degrees(edges))
    num_nodes = frontier_size = row_count(nodes)
    weighted_edges = edges.selectExpr("source", "target", "1L AS length")
    sinks = nodes.filter("outgoing = 0")
    distances = frontier = sinks.selectExpr("node", "0L AS hops", "node AS sink")
    for iteration in count(1):
        targets = frontier.withColumnRenamed("node", "target")
        candidate_paths = lookup_join(
            weighted_edges, targets, "target", table_rows=frontier_size
        )
        distances = write_step(
            distances.withColumn("is_new", F.lit(False))
            .union(
                candidate_paths.selectExpr("source", "hops + length", "sink", "true")
            )
            .groupBy("node")
            .agg(F.min(F.struct("hops", "sink", "is_new")).alias("best"))
            .select("node", "best.*"),
            improved=F.count_if("is_new"),
        )
        num_improved = get_observed_metrics(distances)["improved"]
        if not num_improved:
            break
        if iteration < SHALLOW_SEARCH_DEPTH:
            frontier = distances.filter("is_new")
            frontier_size = num_improved
        else:
            # The shortcut edges have not been relaxed yet, so revisit every reached node.
            weighted_edges = write_step(_shortcut_chains(weighted_edges, num_nodes))
            frontier, frontier_size = distances, num_nodes
    return nodes.join(distances, "node", "left").selectExpr(
        "node", "sink", "int(hops) AS hops"
    )


def _shortcut_chains(edges: DataFrame, num_nodes: int) -> DataFrame:
    """Extend each edge to its target's successor if the target has exactly one outgoing edge."""
    single_successors = (
        edges.groupBy("source")
        .agg(
            F.count("*").alias("ways"),
            F.min(F.struct("target", "length")).alias("onward"),
        )
        .filter("ways = 1")
        .withColumnRenamed("source", "target")
    )
    return (
        lookup_join(edges, single_successors, "target", "left", num_nodes)
        .groupBy("source", F.coalesce("onward.target", "target").alias("target"))
        .agg(F.min(F.expr("length + coalesce(onward.length, 0)")).alias("length"))
        .filter(f"source <> target AND length < {num_nodes}")
    )
