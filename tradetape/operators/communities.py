"""Community detection on a bipartite item-group graph, without generating item pairs."""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.operators.graph import compose_merges, contract_edges
from tradetape.operators.skew import lookup_join_by_row_count, repeated_lookup
from tradetape.workspace import get_observed_metrics, row_count, write_step

# A phase stops when an iteration gains less modularity than this. Modularity is at most 1.
MIN_MODULARITY_GAIN = 0.002


def bipartite_communities(
    memberships: DataFrame, merge: bool = True, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Assign a ``community`` to each ``item`` that shares a group with another item.

    In each label propagation iteration, groups and then items adopt the label whose count among
    their neighbours most exceeds its expected count, which keeps a popular label from dominating
    (Barber and Clark, "Detecting network communities by propagating labels under constraints",
    2009). This finds dense cores but leaves many singletons, because an item's own label propagates
    back from its groups. If ``merge`` is set, a second phase merges whole communities, as proposed
    by Liu and Murata (2010). Each phase runs until an iteration raises modularity by less than
    ``min_gain``. Every iteration is linear in the number of memberships.

    :param memberships: materialized DataFrame, unique on ``item`` and ``group``. Both should be
        hashes, which are compact and break ties at random.
    """
    edges, node_counts = memberships, {}
    for side, min_degree in (("group", 2), ("item", 1)):
        degrees = edges.groupBy(side).count().filter(F.col("count") >= min_degree)
        degrees = write_step(degrees.toDF(side, f"{side}_degree"))
        node_counts[side] = row_count(degrees)
        edges = write_step(
            lookup_join_by_row_count(edges, degrees, side, node_counts[side])
        )

    messages = edges.withColumns(
        {"label": F.col("item"), "volume": F.col("item_degree")}
    )
    with (
        repeated_lookup(edges, "group", node_counts["group"]) as join_group_labels,
        repeated_lookup(edges, "item", node_counts["item"]) as join_item_labels,
    ):
        modularity = -inf
        while True:
            group_labels = _select_best_labels(messages, "group", row_count(edges))
            messages = join_group_labels(_with_label_volume(group_labels, "group"))
            item_labels = _select_best_labels(messages, "item", row_count(edges))
            prev_modularity, modularity = (
                modularity,
                get_observed_metrics(item_labels)["modularity"] or 0,
            )
            if modularity - prev_modularity < min_gain:
                break
            messages = join_item_labels(_with_label_volume(item_labels, "item"))

    merges = [item_labels.select("item", "label").toDF("node", "component")]
    if merge:
        for side, labels, endpoint in (
            ("item", item_labels, "source"),
            ("group", group_labels, "target"),
        ):
            endpoint_labels = labels.select(side, F.col("label").alias(endpoint))
            edges = lookup_join_by_row_count(
                edges, endpoint_labels, side, node_counts[side]
            )
        symmetric_edges_expr = (
            "stack(2, source, target, target, source) AS (source, target)"
        )
        merges += _merge_communities(
            edges.selectExpr(symmetric_edges_expr, "1 AS weight"), min_gain
        )
    return compose_merges(merges).toDF("item", "community")


def _select_best_labels(messages: DataFrame, side: str, num_edges: int) -> DataFrame:
    """Select each node's best label from per-edge messages, recording the ``modularity`` metric."""
    node_cols = [side, f"{side}_degree"]
    expected_count = F.col(f"{side}_degree") * (F.col("volume") / max(num_edges, 1))
    best_label = F.min(
        F.struct((expected_count - F.col("count")).alias("shortfall"), "label")
    )
    label_counts = messages.groupBy(*node_cols, "label", "volume").count()
    labels = (
        label_counts.groupBy(node_cols)
        .agg(best_label.alias("choice"))
        .select(*node_cols, "choice.*")
    )
    return write_step(labels, modularity=-F.sum("shortfall") / max(num_edges, 1))


def _with_label_volume(labels: DataFrame, side: str) -> DataFrame:
    """Add each label's ``volume``, the total degree of the nodes with that label."""
    volumes = labels.groupBy("label").agg(F.sum(f"{side}_degree").alias("volume"))
    with_volumes = lookup_join_by_row_count(labels, volumes, "label", row_count(labels))
    return with_volumes.drop(f"{side}_degree", "shortfall")


def _merge_communities(edges: DataFrame, min_gain: float) -> list[DataFrame]:
    """Merge each community into the neighbour with the best modularity gain, if that one is larger.

    :param edges: weighted edges between communities, in both directions and including self-loops.
    """
    source, target = (
        F.struct(
            F.col(f"{endpoint}_volume").alias("volume"), F.col(endpoint).alias("node")
        )
        for endpoint in ("source", "target")
    )
    merges, modularity = [], -inf
    while True:
        edges = contract_edges(edges, merges[-1]) if merges else edges
        edges = edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
        internal_weight = F.sum(
            F.when(F.col("source") == F.col("target"), F.col("weight"))
        )
        with_volumes = edges = write_step(
            edges, weight=F.sum("weight"), inside=internal_weight
        )
        total_weight = get_observed_metrics(edges)["weight"] or 1
        volumes = write_step(
            edges.groupBy("source").agg(F.sum("weight").alias("volume")),
            by_chance=F.sum((F.col("volume") / total_weight) ** 2),
        )
        prev_modularity = modularity
        expected_share = get_observed_metrics(volumes)["by_chance"] or 0
        modularity = (
            get_observed_metrics(edges)["inside"] or 0
        ) / total_weight - expected_share
        if modularity - prev_modularity < min_gain:
            # Merges that each improve modularity can reduce it when applied together.
            return merges if modularity > prev_modularity else merges[:-1]
        for endpoint in ("source", "target"):
            endpoint_volumes = volumes.toDF(endpoint, f"{endpoint}_volume")
            with_volumes = lookup_join_by_row_count(
                with_volumes, endpoint_volumes, endpoint, row_count(volumes)
            )

        expected_weight = source["volume"] * (target["volume"] / total_weight)
        gain = F.col("weight") - expected_weight
        best_merge = F.max(
            F.when(
                (source != target) & (gain > 0), F.struct(gain, target.alias("other"))
            )
        )
        component = F.greatest(F.max(source), best_merge["other"])["node"].alias(
            "component"
        )
        merges.append(
            write_step(
                with_volumes.groupBy(F.col("source").alias("node")).agg(component)
            )
        )
