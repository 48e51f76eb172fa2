"""Write pages to WARC archives. Each page becomes a request, a response or revisit, and a metadata record.

Null html is written as an empty payload. A page without a URL gets a URN, and whitespace or control characters in a
URL are percent-encoded; the metadata record preserves page_id and url exactly. Rows with identical page_id, url and
html get the same record ids, so they are read back as one capture. Among pages with the same payload, null page_ids
sort last and ties are broken by a hash. An empty table produces no records. Other columns are ignored.
"""

import datetime
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    struct,
    to_json,
    when,
)

from reelmill.llm.batches import slice_batches
from reelmill.llm.rows import fingerprint
from reelmill.llm.warc.records import base32, format_record, gzip_member
from reelmill.operators.joins import salted_join
from reelmill.operators.sizing import ensure_parallelism
from reelmill.sources import files
from reelmill.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNK_BYTES = 4 * 1024 * 1024
_URL_PATTERN = re.compile(r"(?:[^:/?#]+://(?P<host>[^/?#]*))?/?(?P<path>[^#]*)")
_UNSAFE_IN_HEADER = re.compile(r"[\s\x00-\x1f\x7f<>]")


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime.datetime,
    least_revisit_bytes: int = 0,
    compression_level: int = 1,
    pages_per_file: int = 10_000,
) -> None:
    """Write `pages` (page_id, url, html) to the new directory `path` as .warc.gz files, with one gzip member per record.

    Payloads of at least `least_revisit_bytes` are deduplicated: the page with the smallest page_id is written as a
    response and the others as revisits of it. The directory is published only once the write is complete.
    """
    spark = pages.sparkSession
    date = captured_at.astimezone(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = _with_revisit_references(
        ensure_parallelism(pages.select("page_id", "url", "html")),
        date,
        least_revisit_bytes,
    )

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches, _CHUNK_BYTES, "payload"):
            rows = zip(
                *(column.to_numpy(zero_copy_only=False) for column in chunk.columns)
            )
            compressed = (
                b"".join(
                    gzip_member(record, compression_level)
                    for record in _build_page_records(date, *row)
                )
                for row in rows
            )
            yield pa.record_batch(
                {
                    "value": pa.array(
                        map(_strip_trailing_null_byte, compressed), pa.binary()
                    )
                }
            )

    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    staging_dir = files.OwnedFolder(spark, parent, "_draft")
    # Spark's text writer passes bytes through unchanged, and its committer prevents duplicate files from task retries.
    members = captures.mapInArrow(serialize, "value binary").select(
        col("value").cast("string")
    )
    members.write.option("maxRecordsPerFile", pages_per_file).text(
        staging_dir.path, compression="none", lineSep="\0"
    )
    staging_dir.change_suffixes(".txt", ".warc.gz")
    staging_dir.publish_as(name)


def _with_revisit_references(
    pages: DataFrame, date: str, least_revisit_bytes: int
) -> DataFrame:
    """Return the `_build_page_records` arguments for each page. Only digests are shuffled to find duplicate payloads."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    keyed = hashed.withColumn(
        "name", fingerprint(lit(date), col("page_id"), col("url"), col("sha1"))
    )
    candidates = materialize(
        keyed.filter(length("payload") >= least_revisit_bytes).drop("payload")
    )
    original = F.min(struct(isnull("page_id"), "page_id", "name", "url")).alias(
        "original"
    )
    duplicates = (
        candidates.groupBy("sha1")
        .agg(original, count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    is_revisit = col("original.name") != col("name")
    return salted_join(
        keyed, materialize(duplicates), ["sha1"], "left", skew_from=candidates
    ).select(
        "name",
        "url",
        to_json(struct("page_id", "url")).alias("metadata"),
        "sha1",
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
        length("payload").alias("length"),
        when(is_revisit, col("original.name")).alias("original_name"),
        col("original.url").alias("original_url"),
    )


def _build_page_records(
    date: str,
    page_key: bytes,
    url: str | None,
    metadata: str,
    sha1: str,
    payload: bytes,
    content_length: int,
    original_key: bytes | None,
    original_url: str | None,
) -> Iterator[bytes]:
    target_uri = _target_uri(url, page_key)
    primary_id = _record_id(page_key, "main")

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_headers: dict[str, str],
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
        }
        return format_record(
            headers | extra_headers | {"Content-Type": content_type}, block
        )

    link_headers = {"WARC-Concurrent-To": primary_id}
    url_parts = _URL_PATTERN.match(target_uri)
    request = (
        f"GET /{url_parts['path']} HTTP/1.1\r\nHost: {url_parts['host'] or ''}\r\n\r\n"
    )
    yield build_record(
        "request",
        _record_id(page_key, "request"),
        "application/http; msgtype=request",
        request.encode(),
        link_headers,
    )

    primary_headers = {"WARC-Payload-Digest": f"sha1:{base32(bytes.fromhex(sha1))}"}
    if original_key:
        primary_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_key, "main"),
            "WARC-Refers-To-Target-URI": _target_uri(original_url, original_key),
            "WARC-Refers-To-Date": date,
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {content_length}\r\n\r\n".encode()
    primary_type = "revisit" if original_key else "response"
    yield build_record(
        primary_type,
        primary_id,
        "application/http; msgtype=response",
        http_head + payload,
        primary_headers,
    )
    yield build_record(
        "metadata",
        _record_id(page_key, "metadata"),
        "application/json",
        metadata.encode(),
        link_headers,
    )


def _record_id(page_key: bytes, role: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, page_key + role.encode()).urn}>"


def _target_uri(url: str | None, page_key: bytes) -> str:
    return (
        _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)
        if url
        else f"urn:page:{page_key.hex()}"
    )


def _strip_trailing_null_byte(members: bytes) -> bytes:
    """Strip the trailing null byte, which the text writer adds back as the line separator.

    A gzip member ends with the high byte of its uncompressed size. If that is nonzero, an empty member is appended first.
    """
    return (members if members[-1] == 0 else members + gzip_member(b"", 1))[:-1]
