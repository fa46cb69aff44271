"""Files that tasks write and read themselves, in any shared store that Arrow can reach."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs


def mounted_path(location: str) -> str | None:
    """The path of a location in the machine's own file tree; None if it lies in another store."""
    parts = urlsplit(location)
    return {"": location, "file": parts.path}.get(parts.scheme)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    path = mounted_path(location)
    return (fs.LocalFileSystem(), path) if path else fs.FileSystem.from_uri(location)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only once it is whole, so a lost task leaves no half."""
    system, path = _resolve_filesystem(location)
    folder = path.rpartition("/")[0]
    system.create_dir(folder)
    unfinished = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    with system.open_output_stream(
        unfinished, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(unfinished, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    system, path = _resolve_filesystem(location)
    return system.open_input_file(path)
