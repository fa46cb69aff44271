"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        """The names in ``folder``; none if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(
            e.getPath().getName() for e in self._system.listStatus(self._path(path))
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Intended for directories created by the current run."""
        self._system.delete(self._path(path), True)

    def publish(self, source: str, target: str) -> bool:
        """Atomically rename a completed directory to ``target``. Return False if that exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            return False
        # If the target was created concurrently, Hadoop nests the source in it and reports success.
        return not self.exists(f"{target}/{source.rsplit('/', 1)[-1]}")
