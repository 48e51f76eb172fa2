import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmill.llm import queries
from reelmill.llm.token_store import StoreLayout, TokenStore
from reelmill.llm.tokenizing import Encoder
from tests.llm.corpus import (
    make_edge_case_documents,
    make_document,
    documents,
    generate_text,
    read_table_rows,
)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_tokenizer_path(), end_id=2, by_word=True)


def test_stored_tokens_query_matches_tokenizer(spark, sample_dir, encode):
    expected, offset = [], 0
    for row in sorted(read_table_rows(sample_dir), key=lambda row: row["doc_id"]):
        token_ids = encode(row["text"])
        expected.append(
            (
                row["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
            )
        )
        offset += len(token_ids)
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, sample_dir).collect()))
        == expected
    )


TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "\x1c", " ", "'s", "Σ", "́", "<|endoftext|>", "<|EndOfText|>"]
)
TEXT_FRAGMENTS |= (
    st.text(max_size=4)
    | st.text(st.characters(max_codepoint=255), max_size=4)
    | st.text("aÉß.,!'", max_size=4)
)


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(encode, texts))


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = ["two  words\n", ""]
    with pytest.raises(ValueError, match="word by word"):
        Encoder(path, 0, by_word=True)
    tokenizer = Tokenizer.from_file(path)
    assert Encoder(path, 0).encode(pa.array(texts)).to_pylist() == [
        tokenizer.encode(text).ids + [0] for text in texts
    ]


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_edge_case_rows_round_trip_with_configured_layout(
    spark, tmp_path, encoder, encode, encoding, stored_as
):
    rows = make_edge_case_documents() + [
        make_document(doc_id, generate_text(doc_id % 9, 60))
        for doc_id in range(900, 0, -1)
    ]
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, rows),
        encoder,
        StoreLayout(encoding, row_group_bytes=20_000, page_rows=16, parts=3),
    )
    stored_rows = sorted(store.read().collect(), key=lambda row: row.start)
    expected = sorted((row["doc_id"] or 0, encode(row["text"])) for row in rows)
    assert [row.doc_id or 0 for row in stored_rows] == [
        doc_id for doc_id, _ in expected
    ]
    assert sorted((row.doc_id or 0, row.tokens) for row in stored_rows) == expected
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([len(row.tokens) for row in stored_rows])[:-1],
    ]

    metadata = pq.read_metadata(min(Path(store.tokens_path).glob("*.parquet")))
    tokens_column = metadata.row_group(0).column(metadata.num_columns - 1)
    assert metadata.num_row_groups > 1 and stored_as in tokens_column.encodings
    assert (
        tokens_column.has_offset_index
        and metadata.row_group(0).column(0).has_column_index
    )

    all_tokens = [token for row in stored_rows for token in row.tokens]
    for start, end in (
        (0, 1),
        (1_000, 120_000),
        (len(all_tokens) - 3, len(all_tokens) + 9),
        (len(all_tokens), len(all_tokens) + 1),
    ):
        range_rows = sorted(
            store.read_range(start, end).collect(), key=lambda row: row.start
        )
        assert [token for row in range_rows for token in row.tokens] == all_tokens[
            start:end
        ]


def test_empty_store_reads_with_predicate_pushdown_and_column_pruning(
    spark, tmp_path, encoder, capsys
):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), encoder)
    assert store.read().isEmpty()
    store.read().filter("doc_id = 7").select("start").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "tokens:array" not in plan
