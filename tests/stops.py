"""Fault injection helpers that simulate a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from tradetape.sources.files import FileSystemClient


class Stop(Exception):
    """Raised to simulate a crash of the entire job."""


@contextmanager
def stop_before_publishing(table_path: str, version: int | str = "") -> Iterator[None]:
    """Simulate a crash after a table write has staged its files but before it commits."""
    original_publish = FileSystemClient.publish

    def failing_publish(fs: FileSystemClient, staging_dir: str, target: str) -> bool:
        if target.startswith(f"{table_path}/version={version}"):
            raise Stop
        return original_publish(fs, staging_dir, target)

    with patch.object(FileSystemClient, "publish", failing_publish):
        yield


@contextmanager
def stop_after_writes(num_writes: int) -> Iterator[None]:
    """Simulate a crash right after ``num_writes`` commits, before the last is acknowledged."""
    original_publish = FileSystemClient.publish
    results = []

    def failing_publish(fs: FileSystemClient, staging_dir: str, target: str) -> bool:
        results.append(original_publish(fs, staging_dir, target))
        if len(results) == num_writes:
            raise Stop
        return results[-1]

    with patch.object(FileSystemClient, "publish", failing_publish):
        yield
