import datetime
import gzip
from collections import Counter

import pytest
from pyspark.errors import PythonException

from reelmill.llm import queries, sql
from reelmill.llm.warc.captures import assemble_captures, resolve_revisits
from reelmill.llm.warc.reader import DAMAGED, read_records
from reelmill.llm.warc.writer import write_archives
from tests.llm.corpus import assert_matches_corpus_sql, count_row_occurrences

CRAWL_TIMESTAMP = datetime.datetime(2024, 3, 1, 12, tzinfo=datetime.UTC)
PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_type: str, record_id: str, *concurrent_ids: str) -> bytes:
    """Build a WARC record as a third-party crawler might, with lowercase, folded WARC-Concurrent-To headers."""
    header = (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:{record_id}>\r\n"
    )
    header += "".join(
        f"warc-concurrent-to:\r\n <urn:{concurrent_id}>\r\n"
        for concurrent_id in concurrent_ids
    )
    return f"{header}Content-Length: 2\r\n\r\nhi\r\n\r\n".encode()


def test_archived_pages_query_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.archived_pages(spark, sample_dir), sql.ARCHIVED_PAGES, sample_dir
    )


def test_edge_case_pages_round_trip(spark, at_scale, tmp_path):
    # The first row's URL and payload are crafted to look like WARC record syntax.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: x", warc_like_html),
        (2, None, None),
        (3, "", ""),
        (4, "::", "b" * 2**24),
    ]
    rows += [
        (None, "http://b.example", warc_like_html),
        *((page_id, "http://c.example", warc_like_html) for page_id in range(10, 40)),
    ]
    pages_df = spark.createDataFrame(rows + rows[:3], PAGE_SCHEMA).selectExpr(
        "*", "0 AS payload", "0 AS name", "0 AS sha1"
    )
    write_archives(pages_df, str(tmp_path / "archives"), CRAWL_TIMESTAMP)
    content = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "archives").glob("*.warc.gz")
    )
    assert content.count(b"\r\nWARC-Date: 2024-03-01T12:00:00Z\r\n") == 3 * (
        len(rows) + 3
    )

    captures_df = resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path / "archives")))
    ).selectExpr(
        "from_json(string(metadata[0].payload), 'page_id long, url string') AS page",
        "string(coalesce(original.response, response).payload) AS html",
        "get_json_object(string(original.metadata[0].payload), '$.page_id') AS first",
        "size(requests) AS requests",
    )
    original_page_ids = {1: None, 2: None, 3: "2", 4: None}
    expected = Counter(
        (page_id, url, html or "", original_page_ids.get(page_id, "1"), 1)
        for page_id, url, html in rows
    )
    assert (
        count_row_occurrences(
            captures_df, "page.page_id", "page.url", "html", "first", "requests"
        )
        == expected
    )


def test_payloads_below_size_threshold_are_not_written_as_revisits(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "x"), (3, "c", "é"), (4, "d", "é")], PAGE_SCHEMA
    )
    write_archives(
        pages_df, str(tmp_path / "archives"), CRAWL_TIMESTAMP, least_revisit_bytes=2
    )
    assert count_row_occurrences(
        read_records(spark, str(tmp_path)).filter("record_type = 'revisit'"),
        "target_uri",
    ) == {("d",): 1}


def test_concurrent_to_links_resolve_in_both_directions_and_across_files(
    spark, tmp_path
):
    first_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "a", "a1"),
        make_warc_record("response", "b"),
    ]
    first_records += [make_warc_record("resource", "c")]
    second_records = [
        make_warc_record("request", "a1"),
        make_warc_record("metadata", "a2", "a1"),
        make_warc_record("request", "b1", "b", "gone"),
    ]
    second_records += [
        make_warc_record("request", "b1", "b", "gone"),
        make_warc_record("request", "lost", "gone"),
        make_warc_record("revisit", "d", "d1"),
    ]
    second_records += [
        make_warc_record("request", "d1", "d"),
        *(make_warc_record("metadata", f"c{i}", "c") for i in range(30)),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second_records)))

    captures = assemble_captures(
        read_records(spark, str(tmp_path)), records_per_row=10
    ).collect()
    member_counts = Counter(
        (row.capture_id, record.record_id)
        for row in captures
        for record in row.requests + row.metadata
    )
    linked_ids = ["a1", "a2", "b1", "d1", *(f"c{i}" for i in range(30))]
    assert member_counts == Counter(
        [(f"<urn:{record_id[0]}>", f"<urn:{record_id}>") for record_id in linked_ids]
        + [("<urn:lost>",) * 2]
    )
    assert Counter(row.capture_id[5:-1] for row in captures) == {
        "a": 1,
        "b": 1,
        "c": 3,
        "d": 1,
        "lost": 1,
    }
    assert sorted(row.capture_id[5:-1] for row in captures if row.response) == [
        "a",
        "b",
        "c",
        "d",
    ]


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # The archive is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(make_warc_record("response", "a")[:-5])
    with pytest.raises(PythonException, match="cut.warc"):
        read_records(spark, str(tmp_path)).count()


def test_salvage_keeps_records_before_corruption_and_reports_corrupt_archives(
    spark, tmp_path
):
    # All but the first archive are intentionally corrupted.
    archives = {
        "whole.warc": make_warc_record("response", "a"),
        "cut.warc.gz": gzip.compress(make_warc_record("response", "b"))
        + gzip.compress(make_warc_record("response", "x"))[:30],
        "endless.warc": make_warc_record("response", "c")
        + make_warc_record("response", "y").replace(b": 2", b": " + b"9" * 30),
    }
    for file_name, content in archives.items():
        (tmp_path / file_name).write_bytes(content)
    records_df = read_records(spark, str(tmp_path), salvage=True)
    corrupt_df = records_df.filter(records_df.record_type == DAMAGED).selectExpr(
        "substring_index(record_id, '/', -1) AS name"
    )
    assert count_row_occurrences(corrupt_df, "name") == {
        ("cut.warc.gz",): 1,
        ("endless.warc",): 1,
    }
    assert count_row_occurrences(
        assemble_captures(records_df), "capture_id"
    ) == Counter((f"<urn:{record_id}>",) for record_id in "abc")


def test_archived_pages_query_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()
