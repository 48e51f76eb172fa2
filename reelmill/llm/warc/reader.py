"""Read plain or gzipped WARC archives as one row per record."""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from reelmill.llm.warc.records import DamagedArchiveError, base32, parse_records

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

DAMAGED = "damaged"

_BATCH_BYTES = 4 * 1024 * 1024
_ROW_BYTES = 1024
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n|\Z")
_TYPES_WITH_CONTENT = ("response", "resource")


def read_records(
    spark: SparkSession, path: str, with_content: bool = True, salvage: bool = False
) -> DataFrame:
    """Read all .warc and .warc.gz files under `path` into a DataFrame with RECORD_SCHEMA.

    The payload excludes the HTTP headers, if the record has any. For responses and resources, payload_digest is the
    base32 SHA-1 of the payload as read, and the payload is null unless `with_content` is set. Each task loads one
    archive into memory at a time, which must be under 2 GB on disk.

    A corrupt archive fails the job with an error naming the file. With `salvage`, the records before the corruption
    are returned instead, plus one row of type DAMAGED with the archive path as record_id and the error as payload.
    """

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(batch["path"], batch["content"]):
                yield from _parse_archive(
                    archive_path.as_py(), content.as_py(), with_content, salvage
                )

    archives = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return archives.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(RECORD_SCHEMA)
    )


def _parse_archive(
    path: str, content: bytes, with_content: bool, salvage: bool
) -> Iterator[pa.RecordBatch]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        # Buffering is faster, but its read-ahead would lose the last valid records before any corruption.
        stream = (
            gzip.GzipFile(fileobj=stream)
            if salvage
            else io.BufferedReader(gzip.GzipFile(fileobj=stream))
        )
    rows, buffered_bytes = [], 0
    try:
        for headers, block in parse_records(stream):
            rows.append(_record_to_row(headers, block, with_content))
            buffered_bytes += _ROW_BYTES + len(block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    except (DamagedArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        if not salvage:
            raise DamagedArchiveError(f"{path}: {error}") from error
        rows.append(
            _record_to_row(
                {"warc-record-id": [path], "warc-type": [DAMAGED]},
                str(error).encode(),
                with_content,
            )
        )
    if rows:
        yield pa.record_batch(list(zip(*rows)), RECORD_SCHEMA)


def _record_to_row(
    headers: dict[str, list[str]], block: bytes, with_content: bool
) -> tuple:
    def get_header(name: str) -> str | None:
        return headers[name][0] if name in headers else None

    record_id = get_header("warc-record-id")
    record_type = get_header("warc-type")
    http_head = None
    if not record_id or not record_type:
        raise DamagedArchiveError("a record lacks its id or its type")
    if (get_header("content-type") or "").startswith("application/http"):
        separator = _END_OF_HTTP_HEAD.search(block)
        http_head = block[: separator.start()].decode(errors="replace")
        block = block[separator.end() :]
    has_content = record_type in _TYPES_WITH_CONTENT
    return (
        record_id,
        record_type,
        headers.get("warc-concurrent-to", []),
        get_header("warc-refers-to"),
        get_header("warc-target-uri"),
        get_header("warc-date"),
        http_head,
        block if with_content or not has_content else None,
        len(block),
        base32(hashlib.sha1(block).digest()) if has_content else None,
    )
