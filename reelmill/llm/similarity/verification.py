"""Exact Jaccard similarity within a tile. A tile has the columns text_id, block, low, high, copies and text."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from reelmill.llm.similarity.forest import LshForest
from reelmill.llm.similarity.shingles import Shingles

LINK_SCHEMA = "text_id long, other long, similarity double"
LINK_SUMMARY_SCHEMA = "text_id long, other long, linked long"

# Maximum number of shingles compared per matrix multiplication.
_COLUMNS = 4096


def list_links(tile: pa.Table, forest: LshForest) -> pa.Table:
    """Return one row for each pair in the tile that meets the similarity threshold."""
    left, right, similarity = _find_similar_pairs(tile, forest)
    ids = tile["text_id"].to_numpy()
    return pa.table(
        {"text_id": ids[left], "other": ids[right], "similarity": similarity}
    )


def summarize_links(tile: pa.Table, forest: LshForest) -> pa.Table:
    """Return each linked text's count of `linked` documents and its component root within the tile (`other`)."""
    left, right, _ = _find_similar_pairs(tile, forest)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.zeros(tile.num_rows, np.int64)
    np.add.at(link_counts, src, tile["copies"].to_numpy()[dst])
    ids = tile["text_id"].to_numpy()
    roots = ids.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.table({"text_id": ids, "other": roots, "linked": link_counts}).filter(
        link_counts > 0
    )


def _find_similar_pairs(
    tile: pa.Table, forest: LshForest
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left row indices, right row indices and similarities of the pairs that meet the threshold."""
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    sizes, intersection = _count_shared_shingles(
        Shingles.of(tile["text"].combine_chunks(), forest.shingle_words), left, right
    )
    union = sizes[left, None] + sizes[right] - intersection
    threshold = Fraction(forest.threshold).limit_denominator(1_000_000)
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    rows, columns = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    return (
        left[rows],
        right[columns],
        intersection[rows, columns] / union[rows, columns],
    )


def _count_shared_shingles(
    shingles: Shingles, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set size and the `left` x `right` intersection sizes (not valid for self-pairs)."""
    num_texts = len(shingles.counts)
    entries = np.sort(
        shingles.numbers() * num_texts
        + np.repeat(np.arange(num_texts), shingles.counts)
    )
    shingle_ids, rows = np.divmod(entries[np.diff(entries, prepend=-1) > 0], num_texts)
    sizes = np.bincount(rows, minlength=num_texts)

    is_shared = np.bincount(shingle_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    rows = rows[is_shared[shingle_ids]]
    intersection = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_shared := int(is_shared.sum()), _COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS]))
        matrix = np.zeros((num_texts, min(_COLUMNS, num_shared - start)), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        intersection += (matrix[left] @ matrix[right].T).astype(np.int64)
    return sizes, intersection
