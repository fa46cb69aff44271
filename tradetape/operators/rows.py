"""Small row-level operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEDUPLICATION_SALTS = 64


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each input partition emits at most ``n``
    rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    """Deduplicate a stream, emitting each key's first row in the micro-batch in which it arrives.

    Streams are not deduplicated before the shuffle, so a salted first pass keeps a hot key's
    duplicates from all going to one task. ``salt`` can be any number that varies among duplicates.
    """
    salted = stream.withColumn("_salt", F.pmod(salt, F.lit(DEDUPLICATION_SALTS)))
    return (
        salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(list(keys))
    )


def with_columns_evaluated_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add new columns that are evaluated once per row, regardless of downstream use.

    When filtering on a column added by ``withColumns``, Spark inlines its expression at every
    reference. Generator output is never inlined that way.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))
