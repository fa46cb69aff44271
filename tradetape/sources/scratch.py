"""Ledgers in the shared scratch folder, for running a job without changing a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetape.sources import tables
from tradetape.sources.ledger import Ledger
from tradetape.sources.versioned import VERSION
from tradetape.workspace import new_scratch_path


def create_empty_ledger(spark: SparkSession) -> Ledger:
    """Return an empty ledger at a new scratch path."""
    return Ledger(spark, new_scratch_path(spark, "ledger"))


def copy_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Copy the ledger in ``data_dir`` to a new scratch path."""
    trades = tables.wallet_transactions(spark, data_dir)
    return Ledger.from_rows(trades, new_scratch_path(spark, "ledger"))


def with_added_flag(ledger_copy: Ledger) -> DataFrame:
    """Read a copied ledger, with an ``added`` flag on rows written after the initial copy."""
    return ledger_copy.read_versioned().withColumn("added", F.col(VERSION) > 1)
