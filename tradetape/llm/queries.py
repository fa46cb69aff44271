"""Predefined queries that apply each corpus operator to a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text). Vocabularies are read from ``tokenizer_dir``, falling back to ``TOKENIZER_DIR``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetape.llm import byte_bpe, capture_index, url_filter
from tradetape.llm.columns import clean_text_column
from tradetape.llm.decontamination import mark_contamination
from tradetape.llm.language_id import fit_language_model, identify_languages
from tradetape.llm.minmax_hash import SimilarityConfig
from tradetape.llm.near_duplicates import near_duplicate_groups
from tradetape.llm.quality import evaluate_quality
from tradetape.llm.sharding import assign_shards, record_size
from tradetape.llm.token_counts import count_tokens, with_zipf_scores
from tradetape.llm.vocabularies import (
    SENTENCEPIECE_FILE,
    TIKTOKEN_FILE,
    read_sentencepiece_vocab,
    read_ranks,
    resolve_tokenizer_path,
)
from tradetape.llm.warc import write_archives
from tradetape.workspace import new_scratch_path, write_step

# The pages table has no crawl timestamp; a fixed value keeps the archives reproducible.
CRAWLED_AT = datetime(2024, 1, 31)

# Default URL rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents", "doc_id", "text")


def archived_captures(
    spark: SparkSession, data_dir: str, crawled_at: datetime = CRAWLED_AT
) -> DataFrame:
    """Write the pages to WARC archives and return each page's entry in the merged index."""
    archive_dir = new_scratch_path(spark, "warc")
    pages = _table(spark, data_dir, "pages", "page_id", "url", "html")
    index = capture_index.build_index(
        write_archives(pages, archive_dir, crawled_at), f"{archive_dir}/index"
    )
    return capture_index.resolve_revisits(index).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
    )


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Return each document's near-duplicate component and whether the document is kept."""
    return near_duplicate_groups(
        _load_documents(spark, data_dir), SimilarityConfig(percent)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using unigram tokenization with a public vocabulary."""
    vocabulary = with_zipf_scores(
        read_sentencepiece_vocab(
            resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
        )
    )
    return count_tokens(_load_documents(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    vocabulary = byte_bpe.BytePairVocabulary(
        read_ranks(resolve_tokenizer_path(TIKTOKEN_FILE, tokenizer_dir))
    )
    encoded = byte_bpe.encode(
        _load_documents(spark, data_dir), vocabulary, packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and removed line and word counts."""
    return evaluate_quality(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "n_navigation_lines",
        "n_unpunctuated_lines",
        "n_lost_words",
        F.sha2("clean_text", 256).alias("clean_sha256"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard requires a
    full reassignment.
    """
    doc_stats = write_step(
        _load_documents(spark, data_dir).select(
            "doc_id",
            record_size().alias("size"),
            F.crc32(clean_text_column()).alias("text_crc32"),
            F.xxhash64(clean_text_column()).alias("text_hash"),
        )
    )
    return assign_shards(doc_stats, n_shards, F.col("size"), F.col("text_hash")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: tuple = URL_RULES
) -> DataFrame:
    """Return each page's allow/block verdict and matching URL rule. The default is to allow."""
    rules_df = spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )
    pages = _table(spark, data_dir, "pages", "page_id", "url")
    return url_filter.apply_url_rules(pages, url_filter.build_index(rules_df)).drop(
        "url"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    benchmark = _table(spark, data_dir, "benchmark", "item_id", "text")
    item_ids_csv = F.concat_ws(
        ",", F.sort_array(F.col("item_ids").cast("array<string>"))
    )
    return mark_contamination(_load_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` of training for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = _table(
        spark, data_dir, "documents", "doc_id", "text", "lang"
    ).withColumn("held_out", F.coalesce(is_held_out, F.lit(False)))
    vocabulary = read_sentencepiece_vocab(
        resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    )
    model = fit_language_model(documents.filter(~F.col("held_out")), vocabulary.scores)
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
