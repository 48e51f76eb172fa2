"""Store a tokenized corpus in Parquet list columns, with a layout optimized for selective reads.

`tokens/` has one file per doc_id range, in ascending order, with small pages and page indexes. Filters on doc_id or
token offsets can skip files, row groups and pages, and metadata-only reads decode no token ids. Offsets in each file
are relative to the start of its partition. `parts/` is written last and records each partition's global start offset.

Null or empty text is stored as just the end-of-text token. Every input row is stored, including duplicates. Null
doc_ids sort first, and rows with the same doc_id are ordered by a hash of their text. Empty input produces an empty
store. Other columns are dropped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from reelmill.llm.batches import lengths_to_offsets, slice_batches
from reelmill.llm.tokenizing import Encoder
from reelmill.llm.words import text_or_empty
from reelmill.operators.sizing import get_shuffle_partitions
from reelmill.sources.readiness import require_dataset

_SLICE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class StoreLayout:
    """Parquet partitioning and encoding options. `parts` defaults to the number of shuffle partitions."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 1024 * 1024
    page_rows: int = 128
    compression: str = "zstd"
    parts: int | None = None

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding: {self.encoding}")
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integers when dictionary encoding is not used.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#tokens.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary widely, so the writer must check page and row group sizes frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


class TokenStore:
    """Reads and writes a tokenized corpus under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tokens_path = f"{path}/tokens"
        self.parts_path = f"{path}/parts"

    def write(
        self, docs: DataFrame, encoder: Encoder, layout: StoreLayout = StoreLayout()
    ) -> None:
        """Tokenize and write `docs`. The store must not already exist."""
        # The input partition id only spreads exact duplicates across partitions; their order does not matter.
        texts = docs.select(
            "doc_id", text_or_empty().alias("text"), spark_partition_id().alias("part")
        )
        sort_keys = [col("doc_id"), xxhash64("text")]
        partitioned = texts.repartitionByRange(
            layout.parts or get_shuffle_partitions(self.spark), *sort_keys, "part"
        )
        sorted_texts = partitioned.sortWithinPartitions(*sort_keys).withColumn(
            "part", spark_partition_id()
        )
        encoded = _encode_parts(
            sorted_texts, self.spark.sparkContext.broadcast(encoder)
        )
        encoded.write.options(**layout.writer_options()).parquet(self.tokens_path)

        # There is only one row per file, so this unpartitioned window and the broadcast in `read` stay small.
        sizes = (
            self.spark.read.parquet(self.tokens_path)
            .groupBy("part")
            .agg(F.max("end_offset").alias("size"))
        )
        end = F.sum("size").over(Window.orderBy("part"))
        part_offsets = sizes.select(
            "part", (end - col("size")).alias("part_start"), end.alias("part_end")
        )
        part_offsets.write.parquet(self.parts_path)

    def read(self) -> DataFrame:
        """Return one row per document with doc_id, start (global token offset), n_tokens and tokens."""
        return self._with_starts(self.spark.read.parquet(self.tokens_path))

    def read_range(self, start: int, end: int) -> DataFrame:
        """Like `read`, but limited to token offsets in [`start`, `end`). Documents are trimmed at both bounds."""
        parts = self._parts().filter(
            (col("part_end") > start) & (col("part_start") < end)
        )
        bounds = struct("part", "part_start")
        first, last = parts.agg(F.min(bounds), F.max(bounds)).first()
        if first is None or end <= start:
            return self.read().limit(0)
        part = col("part")
        after_start = (part > first.part) | (
            (part == first.part) & (col("end_offset") > start - first.part_start)
        )
        before_end = (part < last.part) | (
            (part == last.part) & (col("offset") < end - last.part_start)
        )
        overlapping = self._with_starts(
            self.spark.read.parquet(self.tokens_path).filter(after_start & before_end)
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        tokens = F.slice(
            "tokens", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        return overlapping.select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            tokens.alias("tokens"),
        )

    def _parts(self) -> DataFrame:
        require_dataset(self.spark, self.parts_path, "the token store")
        return self.spark.read.parquet(self.parts_path)

    def _with_starts(self, df: DataFrame) -> DataFrame:
        joined = df.join(broadcast(self._parts()), "part")
        return joined.selectExpr(
            "doc_id",
            "part_start + offset AS start",
            "end_offset - offset AS n_tokens",
            "tokens",
        )


def _encode_parts(texts: DataFrame, encoder: Broadcast) -> DataFrame:
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offset = 0
        for batch in slice_batches(batches, _SLICE_BYTES):
            tokens = encoder.value.encode(batch["text"])
            offsets = next_offset + lengths_to_offsets(
                tokens.value_lengths().to_numpy().astype(np.int64)
            )
            next_offset = offsets[-1]
            token_columns = {
                "offset": offsets[:-1],
                "end_offset": offsets[1:],
                "tokens": tokens,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "part": batch["part"], **token_columns}
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        encode_partition,
        f"doc_id {id_type}, part int, offset long, end_offset long, tokens array<int>",
    )
