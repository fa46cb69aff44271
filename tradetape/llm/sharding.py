"""Balance shards by byte size with Karmarkar-Karp differencing, keeping each group in one shard.

No single task processes all groups. Groups are hashed into blocks, each block is partitioned into
one bundle per shard, and the bundles become the items of the next level, until a single block
remains. One block per level is reserved for the final pass, so that it has items of all sizes to
balance the shards with.
"""

import heapq
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.errors import SettingsError
from tradetape.llm.columns import clean_text_column, temp_column_name
from tradetape.operators.ordered import OrderedGroups, row_number
from tradetape.operators.skew import lookup_join
from tradetape.workspace import row_count, write_step

# Approximate items per shard in a block. Each level reduces the item count by this factor.
ITEMS_PER_SHARD = 50


def difference(sizes: Sequence[int], num_parts: int) -> np.ndarray:
    """Assign each item to a part using the largest differencing method. Part 0 is the largest.

    Each item starts as a partial partition with one non-empty part. The two partial partitions
    with the largest spread are merged, pairing the largest part of one with the smallest of the
    other, until one remains. Ties go to the earlier item.
    """
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        # Only non-empty parts are stored, so the largest of ``right`` pair with the empty ones.
        num_empty = num_parts - len(left)
        for offset, (size, items) in enumerate(right[num_empty:], 1):
            total, members = left[-offset]
            members += items
            left[-offset] = (total + size, members)
        merged = sorted(left + right[:num_empty], key=lambda part: -part[0])
        min_size = merged[-1][0] if len(merged) == num_parts else 0
        heapq.heappush(heap, (min_size - merged[0][0], tiebreaker, merged))
    assignments = np.zeros(len(sizes), np.int32)
    for _, _, partition in heap:
        for part, (_, members) in enumerate(partition):
            assignments[members] = part
    return assignments


def assign_groups_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    """Assign a ``shard`` to each ``item`` (a unique 64-bit key), balancing by ``size``."""
    items_per_block = ITEMS_PER_SHARD * num_shards
    items = write_step(groups.select("item", "size"))
    bundle_maps = []
    final_inputs = []
    while (num_blocks := math.ceil(row_count(items) / items_per_block)) > 2:
        blocked = items.withColumns(
            {
                "level": F.lit(len(bundle_maps)),
                "block": F.pmod(F.xxhash64("item"), F.lit(num_blocks)),
            }
        )
        final_inputs.append(blocked.filter("block = 0"))
        bundle_map = write_step(
            _partition_blocks_by_differencing(
                blocked.filter("block > 0"), num_shards
            ).select(
                "item",
                "size",
                (F.col("block") * num_shards + F.col("part")).alias("bundle"),
            )
        )
        bundle_maps.append(bundle_map)
        bundles = bundle_map.groupBy(F.col("bundle").alias("item"))
        items = write_step(bundles.agg(F.sum("size").alias("size")))
    final_inputs.append(
        items.withColumns({"level": F.lit(len(bundle_maps)), "block": F.lit(0)})
    )
    final = write_step(
        _partition_blocks_by_differencing(
            reduce(DataFrame.unionByName, final_inputs), num_shards
        )
    )

    def get_final_assignments(level: int) -> DataFrame:
        return final.filter(F.col("level") == level).select(
            "item", F.col("part").alias("shard")
        )

    assignments = get_final_assignments(len(bundle_maps))
    for level, bundle_map in reversed(list(enumerate(bundle_maps))):
        joined = bundle_map.join(
            assignments.withColumnRenamed("item", "bundle"), "bundle"
        )
        assignments = joined.select("item", "shard").union(get_final_assignments(level))
    return assignments


def _partition_blocks_by_differencing(items: DataFrame, num_shards: int) -> DataFrame:
    def partition_block(block: pa.Table) -> pa.Table:
        ordered = block.sort_by([("level", "ascending"), ("item", "ascending")])
        return ordered.append_column(
            "part", [difference(ordered["size"].to_pylist(), num_shards)]
        )

    typed = items.select("item", "size", "level", F.col("block").cast("long"))
    schema = "item long, size long, level int, block long, part int"
    return typed.groupBy("block").applyInArrow(partition_block, schema)


def record_size(overhead: int = 16) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus the record framing overhead."""
    return F.octet_length(clean_text_column()).cast("long") + overhead


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group_key: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    The result is independent of row order and partitioning. Slots are ordered by ``doc_id``, nulls
    first, and duplicate rows each get their own. A group is never split, even if it exceeds the
    average shard size. With fewer groups than shards, the last shards are empty.

    :param size: row size in bytes; defaults to :func:`record_size`. Null is treated as 0.
    :param group_key: rows with the same key share a shard; defaults to the text, with null treated
        as empty.
    """
    if num_shards < 1:
        raise SettingsError("There must be at least one shard")
    size = record_size() if size is None else F.coalesce(size.cast("long"), F.lit(0))
    # Hash collisions are harmless: the colliding groups just share a shard.
    group_hash = F.xxhash64(clean_text_column() if group_key is None else group_key)
    groups = documents.groupBy(group_hash.alias("item")).agg(F.sum(size).alias("size"))
    assignments = write_step(assign_groups_to_shards(groups, num_shards))

    struct_col = temp_column_name()
    rows = documents.select(
        "doc_id", group_hash.alias("item"), F.struct("*").alias(struct_col)
    )
    sharded = write_step(
        lookup_join(rows, assignments, "item", table_rows=row_count(assignments))
    )
    numbered = (
        OrderedGroups.of(sharded, ["shard"], ["doc_id", "item"])
        .scan(slot=row_number())
        .rows
    )
    document = (
        F.col(struct_col)
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot") - 1)
    )
    return numbered.select(document.alias(struct_col)).select(f"{struct_col}.*")
