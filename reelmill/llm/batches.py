"""Helpers for running vectorized code over text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices in row order, each with at most `max_bytes` of the non-null `column`, not counting its first row."""
    for batch in batches:
        if batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
            )
            split_points = np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1
            yield from (
                batch.slice(start, end - start)
                for start, end in pairwise([0, *split_points, batch.num_rows])
            )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], list[pa.Array]],
    result_ddl: str,
    max_bytes: int,
) -> DataFrame:
    """Replace the non-null `text` column with the columns `func` computes from it, whose schema is `result_ddl`."""
    passthrough = df.drop("text").schema
    schema = StructType([*passthrough, *StructType.fromDDL(result_ddl)])

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes):
            yield pa.record_batch(
                [*batch.select(passthrough.names).columns, *func(batch["text"])],
                schema.names,
            )

    return df.mapInArrow(map_batches, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in a flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_lists(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element of a flattened array within its original list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
