"""Helpers that count the rows a job actually reads from a table or from its checkpoints."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@contextmanager
def rows_read(
    spark: SparkSession, table_cls: type, method_name: str
) -> Iterator[Accumulator]:
    """Count rows read from the DataFrames a ``table_cls`` method returns, including rescans."""
    row_count = spark.sparkContext.accumulator(0)
    original_method = getattr(table_cls, method_name)
    count_row_udf = F.udf(
        lambda: row_count.add(1) or True, "boolean"
    ).asNondeterministic()

    def read_with_count(*args, **kwargs) -> DataFrame:
        return original_method(*args, **kwargs).filter(count_row_udf())

    with patch.object(table_cls, method_name, read_with_count):
        yield row_count


def track_checkpoint_reads(spark: SparkSession) -> AbstractContextManager[Accumulator]:
    """Count rows read from checkpoints created within the context, including rescans."""
    return rows_read(spark, type(spark.range(0)), "checkpoint")
