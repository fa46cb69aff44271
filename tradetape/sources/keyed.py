"""Keyed tables that support row-level upserts and deletes from streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradetape.operators.rows import first_row_per_group
from tradetape.operators.skew import broadcast_if_small
from tradetape.sources.versioned import VERSION, BatchId, Version, VersionedTable


class KeyedTable:
    """A merge-on-read table at ``path`` with ``keys`` as its primary key.

    An upsert appends only the changed rows, and reads return the latest row per key. After
    ``MAX_CHANGES`` writes accumulate, the next upsert compacts the table. Set ``sorted_by`` to sort
    the compacted data by a column that readers use for file and page skipping.
    """

    MAX_CHANGES = 16
    REMOVED = "removed"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        sorted_by: str | None = None,
    ):
        self._sorted_by = sorted_by
        self.keys = list(keys)
        changelog_schema = StructType.fromDDL(f"{schema}, {self.REMOVED} boolean")
        self._columns = changelog_schema.names[:-1]
        self._changes = VersionedTable(spark, path, changelog_schema)

    def current(self) -> Version:
        """Return the latest version."""
        return self._changes.current()

    def read(
        self, version: Version | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at ``version``, by default the latest.

        :param matching: a materialized DataFrame of the keys to read. If small, it is broadcast so
            the remaining rows are filtered out without a shuffle.
        """
        changes = self.changes(version)
        if matching is not None:
            changes = changes.join(broadcast_if_small(matching), self.keys, "left_semi")
        return self.resolve(changes)

    def changes(self, version: Version | None = None) -> DataFrame:
        """Return the changelog, which callers can filter before passing it to :meth:`resolve`."""
        return self._changes.read_versioned(version)

    def resolve(self, changes: DataFrame) -> DataFrame:
        """Return the latest row per key from :meth:`changes`, excluding deleted keys."""
        latest_df = first_row_per_group(changes, self.keys, [F.desc(VERSION)])
        return latest_df.filter(~F.col(self.REMOVED)).select(self._columns)

    def upsert(
        self, df: DataFrame, batch: BatchId | None = None, base: Version | None = None
    ) -> None:
        """Upsert one row per key. If the optional ``removed`` column is true, delete the key."""
        base = base or self.current()
        is_removed = F.col(self.REMOVED) if self.REMOVED in df.columns else F.lit(False)
        changes = df.select(*self._columns, is_removed.alias(self.REMOVED))
        if len(base.folders) < self.MAX_CHANGES:
            self._changes.append(changes, batch, base)
        else:
            versioned_changes = changes.withColumn(VERSION, F.lit(base.number + 1))
            compacted_df = self.resolve(
                self.changes(base).unionByName(versioned_changes)
            )
            if self._sorted_by:
                compacted_df = compacted_df.orderBy(self._sorted_by, *self.keys)
            self._changes.replace(
                compacted_df.withColumn(self.REMOVED, F.lit(False)), batch, base
            )
