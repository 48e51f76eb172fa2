"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
import re
import string
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use themselves, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "row row_key document words spans size host kept copies digest labels part score shard slot a.b".split()


def make_document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "en",
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose column name collisions."""
    base_df = spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))
    return base_df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[dict]:
    """Return rows covering nulls in each column, empty and long text, duplicate rows and IDs, and special characters."""
    return [
        make_document(9001, None),
        make_document(9002, ""),
        make_document(9003, " \t\n\r\x0b\x0c "),
        make_document(9004, generate_text(1, 40), source=None, lang=None),
        make_document(None, generate_text(2, 40)),
        make_document(None, generate_text(3, 40)),
        make_document(None, None, None, None),
        make_document(9005, generate_text(4, 40)),
        make_document(9005, generate_text(4, 40)),
        make_document(9005, generate_text(5, 40)),
        make_document(9006, generate_text(6, 120_000)),
        make_document(9007, "x" * 300_000),
        make_document(9008, "ÄB K İ ΟΔΟΣ.Σ 😀 😀 é \x00\x1c 日本語 end 123"),
    ]


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def assert_matches_corpus_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        expected = connection.sql(sql)
        assert df.columns == list(expected.columns)
        assert_same_rows(df, expected.fetchall())
