"""Near-duplicate detection using min-max hash LSH with exact Jaccard verification.

The connected components match those from comparing every pair in every bucket, but no bucket is
expanded into all pairs or collected in a single task:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's representative (its lowest id). This resolves
   duplicate clusters of any size in linear time.
3. In buckets that still span several components, a document is pruned if too few of its shingles
   occur in other components. This eliminates documents that only share boilerplate.
4. The remaining documents are partitioned into blocks of bounded size. Blocks with documents
   outside a bucket's largest component are compared, as bitsets, with the blocks in that bucket.
   Each task emits only a spanning forest of the edges it finds.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.llm.batches import chunked_udf, make_list_array, lengths_to_offsets
from tradetape.llm.columns import (
    broadcast_if_light,
    clean_text_column,
    prefilter_by_key,
    temp_column_name,
    with_struct_fields,
)
from tradetape.llm.minmax_hash import SimilarityConfig
from tradetape.operators.graph import min_reachable_node
from tradetape.operators.rows import first_row_per_group
from tradetape.operators.skew import broadcast_if_small, lookup_join
from tradetape.session import shuffle_parallelism
from tradetape.workspace import (
    clears_its_steps,
    get_observed_metrics,
    row_count,
    write_step,
)

# Approximate block size limits, in shingles and in documents; whichever is reached first applies.
SHINGLES_PER_BLOCK = 500_000
BLOCK_DOCUMENTS = 1_000


@clears_its_steps
def near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are ASCII-lowercased and split on ASCII whitespace. Every match is verified on the full
    sets of 64-bit shingle hashes. A component is identified by its lowest id, which is kept.

    Rows with a null id, a null text or no words match nothing. Rows that share an id count as one
    document that can match through any of their texts; each still gets an output row.
    Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), clean_text_column().alias("text")
    )
    sketches = write_step(_compute_sketches(texts, config))
    components = _find_components(texts, sketches, config)
    shingle_counts = sketches.select("doc_id", "n_shingles")
    component_id = F.coalesce("component_id", "doc_id")
    return lookup_join(
        shingle_counts, components, "doc_id", "left", row_count(components)
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows, unchanged, that :func:`near_duplicate_groups` marks as kept.

    If several rows share a kept id, only the one with the longest text is returned.
    """
    duplicates = write_step(
        near_duplicate_groups(documents, config)
        .groupBy("doc_id")
        .agg((~F.bool_and("kept")).alias("goes"), F.count("*").alias("copies"))
        .filter("doc_id IS NOT NULL AND (goes OR copies > 1)"),
        repeated=F.count_if(~F.col("goes")),
    )
    join_key = temp_column_name()
    duplicate_ids = broadcast_if_small(duplicates).withColumnRenamed("doc_id", join_key)
    join_condition = F.col("doc_id") == F.col(join_key)
    unique_rows = documents.join(duplicate_ids.select(join_key), join_condition, "anti")
    if not get_observed_metrics(duplicates)["repeated"]:
        return unique_rows
    repeated_rows = documents.join(
        duplicate_ids.filter(~F.col("goes")).select(join_key), join_condition, "semi"
    )
    wrapped = repeated_rows.select(
        "doc_id", clean_text_column().alias("text"), F.struct("*").alias("document")
    )
    order_by = [F.desc(F.length("text")), F.to_json("document")]
    return unique_rows.union(
        first_row_per_group(wrapped, ["doc_id"], order_by).select("document.*")
    )


def _find_components(
    texts: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component_id`` of each ``doc_id`` that has at least one match."""
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")

    shared_digests = write_step(_find_shared_keys(valid_sketches, "set_digest"))
    annotated = lookup_join(
        valid_sketches, shared_digests, "set_digest", "left", row_count(shared_digests)
    )
    is_exact_duplicate = F.col("doc_id") != F.coalesce("first", "doc_id")
    exact_edges = annotated.filter(is_exact_duplicate).selectExpr(
        "doc_id AS source", "first AS target"
    )

    doc_buckets = annotated.filter(~is_exact_duplicate).select(
        "doc_id", F.explode("buckets").alias("bucket")
    )
    shared_buckets = write_step(_find_shared_keys(doc_buckets, "bucket"))
    members = write_step(
        lookup_join(
            doc_buckets, shared_buckets, "bucket", table_rows=row_count(shared_buckets)
        )
    )
    shingle_sets = write_step(_build_shingle_sets(texts, members, config))

    edges = write_step(
        _link_to_representatives(members, shingle_sets, config).union(exact_edges)
    )
    components = _compute_components(edges)
    remaining_edges = _find_remaining_edges(members, shingle_sets, components, config)
    if remaining_edges is not None and row_count(remaining_edges):
        components = _compute_components(
            write_step(components.toDF("source", "target").union(remaining_edges))
        )
    return components


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> tuple:
        shingle_sets = config.shingle_sets(chunk)
        band_keys = config.band_keys(shingle_sets)
        buckets = make_list_array(
            np.arange(len(shingle_sets) + 1) * config.bands, band_keys.ravel()
        )
        return (
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            buckets,
        )

    sketch_udf = chunked_udf(
        "n_shingles long, set_digest binary, buckets array<long>", sketch_chunk
    )
    return with_struct_fields(texts, sketch_udf("text")).drop("text")


def _find_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` shared by several documents, with their lowest id as ``first``."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return id_ranges.filter("first < last").drop("last")


def _build_shingle_sets(
    texts: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` only for documents that share a bucket, so no other sets are stored."""

    def shingle_chunk(chunk: pa.Array) -> tuple:
        shingle_sets = config.shingle_sets(chunk)
        return (
            make_list_array(
                lengths_to_offsets(list(map(len, shingle_sets))),
                np.concatenate(shingle_sets),
            ),
        )

    candidate_ids = write_step(
        members.select("doc_id").distinct(), bytes=16 * F.count("*")
    )
    prefiltered = prefilter_by_key(texts, candidate_ids, "doc_id")
    candidates = prefiltered.join(
        broadcast_if_light(candidate_ids), "doc_id"
    ).distinct()
    return with_struct_fields(
        candidates, chunked_udf("shingles array<long>", shingle_chunk)("text")
    ).drop("text")


def _link_to_representatives(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pairs = write_step(
        members.filter("doc_id <> first").select("doc_id", "first").distinct()
    )
    paired_sets = lookup_join(
        pairs, shingle_sets.toDF("first", "others"), "first"
    ).join(shingle_sets, "doc_id")
    intersection_size = F.size(F.array_intersect("shingles", "others")).cast("long")
    return (
        with_struct_fields(paired_sets, F.struct(intersection_size.alias("shared")))
        .filter(
            config.is_reached(F.col("shared"), F.size("shingles"), F.size("others"))
        )
        .selectExpr("doc_id AS source", "first AS target")
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return write_step(min_reachable_node(edges).toDF("doc_id", "component_id"))


def _find_remaining_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
) -> DataFrame | None:
    """Return edges between components with a similar pair in a bucket, or None if no candidates."""
    with_components = lookup_join(
        members, components, "doc_id", "left", row_count(components)
    )
    # Each bucket's representative has already been compared with all other members.
    unresolved = _multi_component_buckets(
        with_components.filter("doc_id <> first").select(
            "bucket", "doc_id", F.coalesce("component_id", "doc_id").alias("group")
        )
    )
    if not row_count(unresolved):
        return None
    candidate_ids = write_step(
        _filter_cross_component_candidates(unresolved, shingle_sets, config)
    )
    candidates = unresolved.join(broadcast_if_small(candidate_ids), "doc_id", "semi")
    unresolved = _multi_component_buckets(
        candidates.select("bucket", "doc_id", "group")
    )
    if not row_count(unresolved):
        return None
    return write_step(_compare_blocks(unresolved, shingle_sets, config))


def _multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, with the largest component as ``leader``."""
    mixed_buckets = write_step(
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.min(F.struct(-F.col("count"), "group"))["group"].alias("leader"),
            F.min("group").alias("lowest"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
        .drop("groups")
    )
    return write_step(
        lookup_join(
            members, mixed_buckets, "bucket", table_rows=row_count(mixed_buckets)
        )
    )


def _filter_cross_component_candidates(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ids of documents that share enough shingles with other components to allow a match."""
    doc_components = write_step(members.select("doc_id", "group").distinct())
    shingles = shingle_sets.join(broadcast_if_small(doc_components), "doc_id").select(
        "doc_id",
        "group",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("crosses")
    )
    shared_shingles = write_step(shingle_flags.filter("crosses").select("shingle"))
    return (
        lookup_join(
            shingles, shared_shingles, "shingle", "semi", row_count(shared_shingles)
        )
        .groupBy("doc_id", "size")
        .count()
        .filter(config.is_reached(F.col("count"), F.col("size"), F.col("count")))
        .select("doc_id")
    )


def _compare_blocks(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare blocks that share a bucket when either has members outside its largest component."""
    sizes = shingle_sets.groupBy("doc_id").agg(F.sum(F.size("shingles")).alias("size"))
    # Documents whose buckets have the same lowest component are similar, so blocking them
    # together reduces the number of block pairs.
    doc_block_keys = write_step(
        members.groupBy("doc_id", "group")
        .agg(
            F.min("lowest").alias("family"),
            F.bool_or(F.expr("group <> leader")).alias("strays"),
        )
        .join(sizes, "doc_id")
    )
    key_cols = ["family", "strays"]
    blocks_needed = F.greatest(
        F.sum("size") / SHINGLES_PER_BLOCK, F.count("*") / BLOCK_DOCUMENTS
    )
    block_counts = doc_block_keys.groupBy(key_cols).agg(
        F.ceil(blocks_needed).alias("cuts")
    )
    block_id = F.xxhash64(*key_cols, F.pmod(F.xxhash64("doc_id"), "cuts"))
    doc_blocks = write_step(
        lookup_join(
            doc_block_keys, block_counts, key_cols, table_rows=row_count(doc_block_keys)
        ).select("doc_id", "group", block_id.alias("block"))
    )
    bucket_blocks = write_step(
        members.drop("group")
        .join(broadcast_if_small(doc_blocks), "doc_id")
        .groupBy("bucket", "block")
        .agg(F.bool_or(F.expr("group <> leader")).alias("strays"))
    )
    block_pairs = (
        bucket_blocks.filter("strays")
        .select("bucket", F.col("block").alias("other"))
        .join(bucket_blocks, "bucket")
        .select(
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
        .distinct()
        .withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
    )

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        return _find_spanning_edges(block_pair, config)

    return (
        shingle_sets.join(doc_blocks.join(block_pairs, "block"), "doc_id")
        .repartition(shuffle_parallelism(shingle_sets.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(compare_block_pair, "source long, target long")
    )


def _find_spanning_edges(block_pair: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the matching components within one block or across two."""
    component_ids = block_pair["group"].to_numpy().copy()
    block_ids = block_pair["block"].to_numpy()
    shingle_sets = block_pair["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    bitsets = _build_bitsets(shingle_sets.flatten().to_numpy(), sizes)
    is_single_block = block_ids.min() == block_ids.max()
    edges = []
    for row in np.flatnonzero(block_ids == block_ids.min()):
        should_compare = (
            np.arange(len(component_ids)) > row
            if is_single_block
            else block_ids != block_ids[row]
        )
        candidates = np.flatnonzero(
            should_compare & (component_ids != component_ids[row])
        )
        nonzero_cols = np.flatnonzero(bitsets[row])
        intersections = (
            bitsets[np.ix_(candidates, nonzero_cols)] & bitsets[row, nonzero_cols]
        )
        n_shared = np.bitwise_count(intersections).sum(axis=1, dtype=np.int64)
        matched_ids = np.unique(
            component_ids[
                candidates[config.is_reached(n_shared, sizes[row], sizes[candidates])]
            ]
        )
        edges += [(component_ids[row], component_id) for component_id in matched_ids]
        component_ids[np.isin(component_ids, matched_ids)] = component_ids[row]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
    )


def _build_bitsets(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in more than one set."""
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    row_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared[codes]]
    bit_indices = lengths_to_offsets(is_shared)[codes[is_shared[codes]]].astype(
        np.uint64
    )
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (row_indices, bit_indices // 64), np.uint64(1) << bit_indices % 64
    )
    return bitsets
