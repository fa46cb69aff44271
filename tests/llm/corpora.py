"""Builders for small test corpora. All words, texts and pages are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\u00a0WORDS\u2028 ÉÈ\x1c\x85 \n\n",
    "it's 12,345.6%  they'll\r\n'VE <|endoftext|>",
    "🐋👩‍👩‍👧 漢字かな e\u0301 \x00 ٣ ß İ",
    "1234 !!! 5678",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "all",
        "words",
        "document",
        "count",
        "first",
        "item",
        "size",
        "seed",
        "spans",
    ),
    *(
        "digest",
        "goes",
        "content",
        "original",
        "payload",
        "date",
        "with.dot",
        "_slice",
        "_salt",
    ),
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unique with high probability."""
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def edited(rng: random.Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``original`` with ``num_edits`` words replaced at random."""
    result = list(original)
    for index in rng.sample(range(len(original)), num_edits):
        (result[index],) = words(rng, 1)
    return result


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions from tuples and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    return make_df(
        spark, [dict(zip(struct_type.names, row)) for row in rows], struct_type
    ).coalesce(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (ID, text) pairs. A text may also be a list of words."""
    text_rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return table(spark, text_rows, "doc_id long, text string")


def documents(spark: SparkSession, texts: Iterable) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with those the operators use, each set to ``"mine"``."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, *extra_names], F.lit("mine"))
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from a sample dataset as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
