"""WARC 1.1 records (ISO 28500), each stored as a separate gzip member for random access."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

READ_CHUNK_BYTES = 1 << 14
COMPRESSION_LEVEL = 1

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
# Capture groups: host, port, path and query.
_URL_PATTERN = re.compile(
    r"(?s)[^:/?#]+://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)


class WarcRecord(NamedTuple):
    """A WARC record's header fields and content ``block``."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The body of the HTTP message in the block."""
        return self.block.partition(_HEADER_TERMINATOR)[2]

    def compressed(self) -> bytes:
        """Serialize the record as a gzip member."""
        fields = {**self.headers, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        raw_record = b"".join(
            [header.encode(), _HEADER_TERMINATOR, self.block, _HEADER_TERMINATOR]
        )
        return zlib.compress(raw_record, COMPRESSION_LEVEL, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, WarcRecord]]:
    """Yield (offset, compressed length, record) tuples, starting at the current stream position.

    Header names are lowercased. A truncated or corrupt record raises an error.
    """
    offset = stream.tell()
    buffer = stream.read(READ_CHUNK_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(f"The WARC record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or stream.read(READ_CHUNK_BYTES)
        yield offset, length, _parse_record(b"".join(chunks), offset)
        offset += length


def _parse_record(raw_record: bytes, offset: int) -> WarcRecord:
    header, _, body = raw_record.partition(_HEADER_TERMINATOR)
    version, *lines = header.decode().split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    content_length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or body[content_length:] != _HEADER_TERMINATOR:
        raise ValueError(f"The gzip member at byte {offset} is not one WARC record")
    return WarcRecord(headers, body[:content_length])


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, following WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style index sort key, such as ``org,example)/path?a=1&b=2``.

    The key ignores case, scheme, user info, ``www``, ports 80 and 443, query parameter order and
    the fragment. Input that cannot be parsed is returned unchanged.
    """
    match = _URL_PATTERN.fullmatch(url.lower())
    if not match:
        return url
    host, port, path, query = match.groups()
    surt_host = ",".join(reversed(host.removeprefix("www.").split(".")))
    if port and port not in ("80", "443"):
        surt_host += f":{port}"
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{surt_host}){path or '/'}{sorted_query}"
