"""Test Karmarkar-Karp differencing and that shards are complete, balanced and deterministic."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_sample_rows,
    with_conflicting_columns,
    make_documents_df,
)
from tradetape.llm import queries
from tradetape.llm.sharding import assign_shards, difference


def reference_partition_sums(sizes: list[int], num_partitions: int) -> list[int]:
    partitions = [[size] + [0] * (num_partitions - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[0] - sums[-1])
        first, second = partitions.pop(), partitions.pop()
        partitions.append(sorted(map(sum, zip(first, reversed(second))), reverse=True))
    return partitions[0]


def group_by_shard(rows: list, column: str) -> dict[int, list]:
    values = defaultdict(list)
    for row in rows:
        values[row.shard].append(row[column])
    return values


def assert_contiguous_slots(rows: list) -> None:
    for slots in group_by_shard(rows, "slot").values():
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("parts", [1, 2, 3, 7, 40])
def test_differencing_matches_reference(parts):
    rng = random.Random(parts)
    for count in (1, 2, 5, 41, 300):
        sizes = [rng.getrandbits(40) for _ in range(count)]
        sums = np.bincount(difference(sizes, parts), sizes, parts)
        assert sums.tolist() == reference_partition_sums(sizes, parts)


def test_differencing_outperforms_greedy_largest_first():
    sizes = [8, 7, 6, 5, 4]
    assert np.bincount(difference(sizes, 2), sizes).tolist() == [16, 14]


def test_multilevel_sharding_balances_skewed_group_regardless_of_partitioning(
    spark, request
):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "IF(id % 5 = 0, -1, id) AS kind",
        "100 + pmod(xxhash64(id), 900) AS bytes",
    )
    sharded_rows = assign_shards(df, 4, F.col("bytes"), F.col("kind")).collect()
    totals = [sum(sizes) for sizes in group_by_shard(sharded_rows, "bytes").values()]
    assert len(totals) == 4 and max(totals) - min(totals) <= 100
    assert len({row.shard for row in sharded_rows if row.kind == -1}) == 1
    assert_contiguous_slots(sharded_rows)

    request.getfixturevalue("nothing_is_small")
    resharded_df = assign_shards(df.repartition(5), 4, F.col("bytes"), F.col("kind"))
    assert sorted(resharded_df.collect()) == sorted(sharded_rows)


def test_edge_case_rows(spark):
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "shard",
        "slot",
    )
    sharded_rows = assign_shards(df, 40).collect()
    assert len(sharded_rows) == 2 * len(EDGE_CASE_TEXTS) and {
        row["item"] for row in sharded_rows
    } == {"mine"}
    texts_by_shard = group_by_shard(sharded_rows, "text")
    assert sorted(texts_by_shard) == list(range(len(EDGE_CASE_TEXTS) - 1))
    assert all(
        len({text or "" for text in shard_texts}) == 1
        for shard_texts in texts_by_shard.values()
    )
    assert_contiguous_slots(sharded_rows)
    assert assign_shards(df.limit(0), 40).collect() == []


def test_on_sample_data(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(medium_dir, "documents")
    }
    sharded_rows = queries.balanced_shards(spark, medium_dir).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in sharded_rows) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in sharded_rows}) == len(
        set(texts.values())
    )
    totals = [sum(sizes) for sizes in group_by_shard(sharded_rows, "size").values()]
    assert len(totals) == 40 and max(totals) < 1.005 * min(totals)
    assert_contiguous_slots(sharded_rows)
