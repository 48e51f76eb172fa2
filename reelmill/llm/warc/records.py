"""Serialize and parse individual WARC records."""

import base64
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Maximum size of a single value in a Spark row.
_LARGEST_BLOCK_BYTES = 2**31 - 1


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or does not contain valid WARC records."""


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def gzip_member(content: bytes, compression_level: int) -> bytes:
    return zlib.compress(content, compression_level, _GZIP_WBITS)


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return (
        f"WARC/1.1\r\n{header_text}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _RECORD_END
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its block. Blocks are read by length, not by delimiter."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise DamagedArchiveError(f"a record starts with {line[:20]!r}")
        headers = _parse_header(stream)
        length = headers.get("content-length", [""])[0]
        if not length.isdecimal() or float(length) > _LARGEST_BLOCK_BYTES:
            raise DamagedArchiveError(f"a record has the length {length[:20]!r}")
        if len(block := stream.read(int(length))) < int(length):
            raise DamagedArchiveError("a record is shorter than its length")
        yield headers, block


def _parse_header(stream: BinaryIO) -> dict[str, list[str]]:
    headers: dict[str, list[str]] = {}
    values: list[str] = []
    for line in stream:
        if line.isspace():
            break
        text = line.decode(errors="replace")
        if text[0] in " \t" and values:
            values[-1] = f"{values[-1]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            values = headers.setdefault(name.lower(), [])
            values.append(value.strip())
    return headers
