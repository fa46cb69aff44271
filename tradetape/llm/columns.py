"""Column expressions and joins shared by the corpus operators. All of them run in the JVM."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.operators.bloom import MAX_BROADCAST_BYTES, bloom_prefilter
from tradetape.operators.skew import lookup_join
from tradetape.workspace import get_observed_metrics


def clean_text_column(name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating the value once even if the body uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name.

    The struct passes through a generator, so downstream filters and projections don't recompute it.
    """
    temp_col = temp_column_name()
    struct_df = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def _is_broadcastable(materialized_df: DataFrame) -> bool:
    """Check whether the observed ``bytes`` metric is within the broadcast threshold."""
    return (
        get_observed_metrics(materialized_df)["bytes"] or 0
    ) <= MAX_BROADCAST_BYTES.get(materialized_df.sparkSession)


def broadcast_if_light(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the observed size allows it; otherwise leave it to be shuffled."""
    return (
        F.broadcast(materialized_df)
        if _is_broadcastable(materialized_df)
        else materialized_df
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table, broadcasting it if small and salting hot keys if not."""
    if _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    return lookup_join(df, lookup_df, key, how)


def prefilter_by_key(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Before an exact join, prune as many rows with no matching key as possible during the scan.

    A small lookup table is broadcast. A larger one is reduced to a Bloom filter within the same
    size limit, unless it has so many keys that the filter would not be selective enough.
    """
    if _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "semi").select(df.columns)
    return bloom_prefilter(df, lookup_df, key)
