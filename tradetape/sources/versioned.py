"""Versioned Parquet tables with atomic commits. Data files are never deleted.

Plain Parquet cannot commit a cursor together with its rows, detect a replayed batch, or swap in a
compacted partition while it is being read. So each write is staged in a hidden folder and committed
as ``version=N`` by a single rename, along with a manifest listing the folders that make up that
version::

    version=1/kind=added/trade_date=2024-01-30/part-....parquet
    version=2/kind=rewritten/trade_date=2024-01-30/part-....parquet
    version=2/_manifest.json

An interrupted job therefore leaves the table unchanged, readers never see a partial write, and only
one of two writers with the same base version succeeds. Like a streaming checkpoint, this requires a
file system with atomic directory renames.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tradetape.errors import ConcurrentWriteError, StorageError, require_settings
from tradetape.sources.files import FileSystemClient

VERSION = "version"
ADDED_PARTITION = "kind=added"
REWRITTEN_PARTITION = "kind=rewritten"
_MANIFEST_FILE = "_manifest.json"


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically per writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the table before its first write."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, list[int]] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    def stored_in(self, batch: BatchId | None) -> int | None:
        """Return the version of the writer's latest batch if it is ``batch`` or later, else None."""
        if batch is None or batch.writer not in self.batches:
            return None
        latest_batch, version = self.batches[batch.writer]
        return version if latest_batch >= batch.number else None


class _StagedWrite(NamedTuple):
    """Uncommitted files in ``folders`` under ``path``, not yet visible to readers."""

    path: str
    schema: StructType
    folders: list[str]


def partition_of(folder: str) -> str:
    """Extract the partition value from a data folder's path."""
    return folder.rsplit("=", 1)[1]


def version_of(folder: str) -> int:
    """Return the number of the version that wrote ``folder``."""
    return int(folder.split("/")[0].removeprefix(f"{VERSION}="))


class VersionedTable:
    """A versioned table at ``path``. Given a ``schema``, it reads as empty until first written."""

    MAX_APPENDS = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ):
        require_settings(path=path)
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._schema = schema
        self._partition_by = partition_by
        self._files = FileSystemClient(spark, self.path)

    def current(self) -> Version:
        """Return the latest version. Numbers are contiguous, so exponential search avoids a listing."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            self._refuse_other_data()
        return self.version(
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=self._lacks)
            - 1
        )

    def version(self, number: int) -> Version:
        """Load version ``number`` from its manifest."""
        if number == 0:
            return Version()
        manifest = self._files.read_text(
            f"{self.path}/{VERSION}={number}/{_MANIFEST_FILE}"
        )
        return Version(**json.loads(manifest))

    def read(
        self,
        version: Version | None = None,
        partitions: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Read the snapshot at ``version``, by default the latest. Later writes do not affect it.

        :param partitions: a predicate on partition values; pruned partitions are never listed.
        """
        return self.read_versioned(version, partitions).drop(VERSION)

    def read_versioned(
        self,
        version: Version | None = None,
        partitions: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, with a ``version`` column identifying the version that wrote each row."""
        version = version or self.current()
        folders = [
            f
            for f in version.folders
            if partitions is None or partitions(partition_of(f))
        ]
        schema = StructType(
            [*self.schema(version), StructField(VERSION, IntegerType())]
        )
        if not folders:
            null_cols = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.spark.range(0).select(null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).select(
            schema.names
        )

    def read_added(self, number: int) -> DataFrame:
        """Read the rows appended by version ``number``."""
        version = self.version(number)
        added_folders = [
            f
            for f in version.folders
            if f.startswith(f"{VERSION}={number}/{ADDED_PARTITION}")
        ]
        return self.read(replace(version, folders=added_folders))

    def read_since(self, start_version: int, version: Version) -> DataFrame:
        """Read the rows in ``version`` that were written or rewritten at or after ``start_version``."""
        return self.read(
            replace(
                version,
                folders=[f for f in version.folders if version_of(f) >= start_version],
            )
        )

    def schema(self, version: Version) -> StructType:
        """Return the table schema at ``version``."""
        if version.schema is not None:
            return StructType.fromJson(version.schema)
        if self._schema is None:
            raise StorageError(f"There is no table at {self.path}")
        return self._schema

    def append(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        base: Version | None = None,
        notes: dict | None = None,
    ) -> int:
        """Append rows and return the number of the version that holds them.

        :param batch: idempotency key; the write is skipped if this batch is already committed.
        :param base: the version that ``df`` was derived from; it must still be the latest.
        :param notes: small metadata values, such as a cursor, committed atomically with the rows.
        """
        base = base or self.current()
        if base.stored_in(batch):
            return base.stored_in(batch)
        return self._publish(
            self._write(df, ADDED_PARTITION), base, base.folders, batch, notes
        )

    def replace(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        base: Version | None = None,
        notes: dict | None = None,
    ) -> int:
        """Like :meth:`append`, but overwrite the whole table with ``df``."""
        base = base or self.current()
        if base.stored_in(batch):
            return base.stored_in(batch)
        return self._publish(
            self._write(df, REWRITTEN_PARTITION), base, [], batch, notes
        )

    def rewrite(
        self,
        folders: Iterable[str],
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Replace the data in ``folders`` with ``df``.

        Concurrent appends are preserved, so a long rewrite can run alongside a streaming writer.

        :param validate: called with the staged data; it can raise to abort the commit.
        """
        staged = self._write(df, REWRITTEN_PARTITION)
        if validate:
            validate(
                self.spark.read.schema(df.schema).parquet(
                    f"{staged.path}/{REWRITTEN_PARTITION}"
                )
            )
        replaced_folders = set(folders)
        latest = self.current()
        if not replaced_folders.issubset(latest.folders):
            raise ConcurrentWriteError(
                f"Another job rewrote these rows of {self.path} first"
            )
        retained_folders = [
            folder for folder in latest.folders if folder not in replaced_folders
        ]
        return self._publish(
            staged._replace(schema=self.schema(latest)), latest, retained_folders
        )

    def fold_appends(self, order_by: Sequence[str] = ()) -> None:
        """Compact small appends once ``MAX_APPENDS`` accumulate. No row is compacted twice."""
        base = self.current()
        added_folders = [folder for folder in base.folders if ADDED_PARTITION in folder]
        if len(set(map(version_of, added_folders))) >= self.MAX_APPENDS:
            df = self.read(replace(base, folders=added_folders))
            df = df.hint("rebalance", *filter(None, [self._partition_by]))
            self.rewrite(
                added_folders, df.sortWithinPartitions(*order_by) if order_by else df
            )

    def declare(self, schema: StructType) -> int:
        """Set the schema in a metadata-only commit. New columns are null in existing rows."""
        base = self.current()
        return self._publish(
            _StagedWrite(self._draft_path(), schema, []), base, base.folders
        )

    def superseded_folders(self) -> list[str]:
        """List data folders referenced only by older versions, for a retention job to delete."""
        latest = self.current()
        previous_folders = {
            f for number in range(latest.number) for f in self.version(number).folders
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(previous_folders - set(latest.folders))
        ]

    def _lacks(self, number: int) -> bool:
        return not self._files.exists(f"{self.path}/{VERSION}={number}")

    def _refuse_other_data(self) -> None:
        if not all(
            n.startswith(("_", ".", f"{VERSION}="))
            for n in self._files.names(self.path)
        ):
            raise StorageError(
                f"{self.path} holds something other than a versioned table"
            )

    def _draft_path(self) -> str:
        return f"{self.path}/_draft-{uuid.uuid4().hex}"

    def _write(self, df: DataFrame, kind: str) -> _StagedWrite:
        path = self._draft_path()
        df.write.parquet(f"{path}/{kind}", partitionBy=self._partition_by)
        if not self._partition_by:
            return _StagedWrite(path, df.schema, [kind])
        names = self._files.names(f"{path}/{kind}")
        return _StagedWrite(
            path, df.schema, [f"{kind}/{name}" for name in names if "=" in name]
        )

    def _publish(
        self,
        staged: _StagedWrite,
        base: Version,
        retained_folders: list[str],
        batch: BatchId | None = None,
        notes: dict | None = None,
    ) -> int:
        """Commit ``retained_folders`` plus the staged folders as the next version after ``base``."""
        number = base.number + 1
        version = Version(
            number=number,
            schema=staged.schema.jsonValue(),
            folders=retained_folders
            + [f"{VERSION}={number}/{folder}" for folder in staged.folders],
            batches=base.batches
            | ({batch.writer: [batch.number, number]} if batch else {}),
            notes=base.notes | (notes or {}),
        )
        self._files.write_text(
            f"{staged.path}/{_MANIFEST_FILE}", json.dumps(asdict(version))
        )
        if not self._files.publish(staged.path, f"{self.path}/{VERSION}={number}"):
            raise ConcurrentWriteError(
                f"Another job wrote version {number} of {self.path} first"
            )
        return number


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read back the committed version."""
    table = VersionedTable(df.sparkSession, path)
    return table.read(table.version(table.replace(df)))
