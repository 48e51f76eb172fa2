"""Exact k-nearest-neighbour search over sparse word vectors, without enumerating all pairs.

A vector's *suffix* at a word is that word plus all its more frequent words, and `reach` is the suffix's L2 norm. The
similarity of two vectors is the dot product of their suffixes at their rarest shared word, so it is bounded by the
product of those norms. Suffixes at more frequent words score lower, so a pair's maximum score is its true similarity.

The first pass compares each query vector (*seeker*) with all vectors that share its rare words. Its k-th best score
becomes its pruning threshold (`floor`). The second pass probes the remaining words at which that threshold is still
attainable, and considers only candidates with a large enough suffix norm. This prunes most frequent words. The cost at
a rare word is the number of seekers times the number of vectors containing it. That work is partitioned into tiles,
each of which returns only the top k per seeker.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelmill.operators.joins import salted_join
from reelmill.operators.ranking import top_k
from reelmill.operators.sizing import get_shuffle_partitions
from reelmill.settings import ROWS_PER_KEY
from reelmill.sources.scratch import materialize

# Thresholds are lowered by this relative tolerance, so floating-point error in a norm never prunes a valid match.
_SLACK = 1e-9

# The next five affect only time and memory. The first pass uses suffixes with at least this fraction of the full norm.
_FIRST_PASS_REACH = 0.8
# A tile's seekers are processed in bands. Within a band, viable candidate counts differ by at most this factor.
_BAND_FACTOR = 1.5
# A suffix with more words than this counts as multiple rows when sizing tiles.
_WORDS_PER_ROW = 16
# Words found in more than this fraction of a tile's candidates use dense matrix multiplication.
_DENSE_SHARE = 1 / 16
# Approximate number of dot products a task holds in memory at once.
_STRIP_CELLS = 1 << 18


def find_nearest_neighbours(vectors: DataFrame, k: int) -> DataFrame:
    """Return (vector, other, similarity) for each vector's top `k` positive dot products, including self-matches.

    `vectors` has a key `vector`, `words` in a consistent global order, and positive `weights` with L2 norm at most 1.
    """
    squared_norm_sql = "aggregate(slice(weights, at + 1, size(weights)), 0D, (total, weight) -> total + weight * weight)"
    vectors = materialize(
        vectors.withColumn(
            "reaches", expr(f"transform(weights, (_, at) -> sqrt({squared_norm_sql}))")
        )
    )
    suffixes = _explode_suffixes(vectors.withColumn("floor", lit(0.0)))
    first_pass = materialize(
        _select_top_k_pairs(_compare_suffixes(suffixes, col("rare"), k), k)
    )

    thresholds = first_pass.filter(col("place") == k).select(
        "vector", (col("similarity") * (1 - _SLACK)).alias("floor")
    )
    with_thresholds = materialize(
        vectors.join(thresholds, "vector", "left").fillna({"floor": 0.0})
    )
    second_pass = _compare_suffixes(
        _explode_suffixes(with_thresholds), expr("NOT rare AND reach >= floor"), k
    )
    return _select_top_k_pairs(first_pass.drop("place").union(second_pass), k).drop(
        "place"
    )


def _explode_suffixes(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("*", "posexplode(reaches) AS (at, reach)").selectExpr(
        "vector",
        "floor",
        "reach",
        f"reach >= {_FIRST_PASS_REACH} * reaches[0] AS rare",
        f"ceil((size(words) - at) / {_WORDS_PER_ROW}) AS load",
        "words[at] AS word",
        "slice(words, at + 1, size(words)) AS words",
        "slice(weights, at + 1, size(weights)) AS weights",
    )


def _select_top_k_pairs(products: DataFrame, k: int) -> DataFrame:
    pairs = (
        products.repartition("vector")
        .groupBy("vector", "other")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_k(pairs, ["vector"], [desc("similarity"), "other"], k)


def _compare_suffixes(suffixes: DataFrame, seeks: Column, k: int) -> DataFrame:
    """For each suffix matching `seeks`, return its top `k` dot products per tile with suffixes at the same word."""
    spark = suffixes.sparkSession
    min_norm = F.min(col("floor") / col("reach")).alias("least_reach")
    num_blocks = ceil(F.sum("load") / ROWS_PER_KEY.of(spark))
    query_words = materialize(
        suffixes.filter(seeks).groupBy("word").agg(num_blocks.alias("lines"), min_norm)
    )
    is_candidate = col("reach") >= col("least_reach")
    candidates = salted_join(
        suffixes.select("vector", "word", "reach", "load"), query_words, ["word"]
    ).filter(is_candidate)
    grids = materialize(
        candidates.groupBy(*query_words.columns).agg(num_blocks.alias("columns"))
    )

    # Replicate each seeker across one row of its word's grid and each candidate across one column. At the
    # intersection, a single record serves as both.
    row, column = (
        pmod(xxhash64("vector"), col(dimension)) for dimension in ("lines", "columns")
    )
    row_tiles = sequence(row * col("columns"), (row + 1) * col("columns") - 1)
    column_tiles = sequence(column, col("lines") * col("columns") - 1, "columns")
    tile_ids = (
        when(~seeks, column_tiles)
        .when(~is_candidate, row_tiles)
        .otherwise(array_union(row_tiles, column_tiles))
    )
    replicated = (
        salted_join(suffixes, grids, ["word"])
        .filter(seeks | is_candidate)
        .withColumn("tile", explode(tile_ids))
    )
    tile_inputs = replicated.select(
        *("word", "tile", "vector", "words", "weights", "floor", "reach"),
        (seeks & (expr("tile div columns") == row)).alias("seeks"),
        (is_candidate & (col("tile") % col("columns") == column)).alias("offered"),
    )
    tiles = tile_inputs.repartition(
        get_shuffle_partitions(spark), "word", "tile"
    ).groupBy("word", "tile")
    return tiles.applyInArrow(
        lambda tile: _top_k_in_tile(tile, k),
        "vector long, other long, similarity double",
    )


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return the top `k` per seeker, comparing each band only with candidates that could beat one of its thresholds."""
    tile = tile.sort_by("vector")
    seekers = tile.filter(tile["seeks"])
    candidates = tile.filter(tile["offered"])
    if len(seekers) * len(candidates) <= _STRIP_CELLS:
        return _top_k_in_band(seekers, candidates, k)
    norms = candidates["reach"].to_numpy()
    min_norms = seekers["floor"].to_numpy() / seekers["reach"].to_numpy()
    viable_counts = len(norms) - np.searchsorted(np.sort(norms), min_norms)
    pruning_factors = len(norms) / np.maximum(
        viable_counts, _STRIP_CELLS / len(seekers)
    )
    bands = (np.log(pruning_factors) / np.log(_BAND_FACTOR)).astype(int)
    results = [
        _top_k_in_band(
            seekers.filter(band_mask),
            candidates.filter(norms >= min_norms[band_mask].min()),
            k,
        )
        for band_mask in bands == np.unique(bands)[:, None]
    ]
    return pa.concat_tables(results)


def _top_k_in_band(seekers: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    shape = len(seekers), min(k, len(candidates))
    indices = np.zeros(shape, np.int64)
    scores = np.zeros(shape)
    for batch, products in (
        _products(seekers, candidates, math.isqrt(len(candidates) // k) or 1)
        if scores.size
        else ()
    ):
        indices[batch], scores[batch] = _top_k_in_strip(products, shape[1])
    rows, ranks = np.nonzero(scores > seekers["floor"].to_numpy()[:, None])
    seeker_ids = seekers["vector"].take(rows)
    neighbour_ids = candidates["vector"].take(indices[rows, ranks])
    similarity = np.minimum(scores[rows, ranks], 1)
    return pa.table(
        {
            "vector": seeker_ids.cast("int64"),
            "other": neighbour_ids.cast("int64"),
            "similarity": similarity,
        }
    )


def _top_k_in_strip(products: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each seeker's top `k` candidate indices and scores. They are in the top `k` groups, so one pass suffices."""
    rows = np.arange(len(products))[:, None]
    group_size = products.shape[1]
    top_groups = np.sort(_pop_top_k(products.max(axis=1), k)[0])
    positions, scores = _pop_top_k(
        products[rows, :, top_groups].reshape(len(products), -1), k
    )
    return (
        top_groups[rows, positions // group_size] * group_size + positions % group_size,
        scores,
    )


def _pop_top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pop each row's `k` largest entries in place and return their columns and values. Ties go to the first column."""
    rows = np.arange(len(values))
    values = _round_products(values)
    columns = np.empty((k, len(rows)), np.int64)
    top_values = np.empty((k, len(rows)))
    for rank in range(k):
        columns[rank] = values.argmax(axis=1)
        top_values[rank] = values[rows, columns[rank]]
        values[rows, columns[rank]] = -1
    return columns.T, top_values.T


def _products(
    seekers: pa.Table, candidates: pa.Table, group_size: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield all dot products in batches of seekers, indexed by (seeker, position in group, group).

    Each group holds `group_size` consecutive candidates.
    """
    candidate_rows, words, weights = _to_coo(candidates)
    num_groups = math.ceil(len(candidates) / group_size)
    columns = candidate_rows % group_size * num_groups + candidate_rows // group_size
    width = num_groups * group_size
    word_order = np.argsort(words)
    columns = columns[word_order]
    weights = weights[word_order]
    vocabulary, starts, counts = np.unique(
        words[word_order], return_index=True, return_counts=True
    )
    is_dense = counts > _DENSE_SHARE * len(candidates)
    dense_indices = np.cumsum(is_dense) - 1
    dense_mask = np.repeat(is_dense, counts)
    right = np.zeros((is_dense.sum(), width))
    right[np.repeat(dense_indices, counts)[dense_mask], columns[dense_mask]] = weights[
        dense_mask
    ]

    seeker_rows, seeker_words, seeker_weights = _to_coo(seekers)
    word_ids = np.searchsorted(vocabulary, seeker_words) % len(vocabulary)
    in_vocab = vocabulary[word_ids] == seeker_words
    seeker_rows = seeker_rows[in_vocab]
    word_ids = word_ids[in_vocab]
    seeker_weights = seeker_weights[in_vocab]

    batch_size = max(1, _STRIP_CELLS // max(right.shape))
    for start in range(0, len(seekers), batch_size):
        stop = min(start + batch_size, len(seekers))
        entries = np.arange(*np.searchsorted(seeker_rows, [start, stop]))
        dense = entries[is_dense[word_ids[entries]]]
        sparse = entries[~is_dense[word_ids[entries]]]
        left = np.zeros((stop - start, len(right)))
        left[seeker_rows[dense] - start, dense_indices[word_ids[dense]]] = (
            seeker_weights[dense]
        )
        products = left @ right

        match_counts = counts[word_ids[sparse]]
        postings = np.arange(match_counts.sum()) + np.repeat(
            starts[word_ids[sparse]] - (np.cumsum(match_counts) - match_counts),
            match_counts,
        )
        cells = np.repeat(
            (seeker_rows[sparse] - start) * width, match_counts
        ) + columns.take(postings)
        np.add.at(
            products.reshape(-1),
            cells,
            np.repeat(seeker_weights[sparse], match_counts) * weights.take(postings),
        )
        yield slice(start, stop), products.reshape(-1, group_size, num_groups)


def _to_coo(suffixes: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert suffixes to sparse COO format: arrays of row indices, words and weights."""
    rows = np.repeat(
        np.arange(len(suffixes)), pc.list_value_length(suffixes["words"]).to_numpy()
    )
    return (
        rows,
        pc.list_flatten(suffixes["words"]).to_numpy(),
        pc.list_flatten(suffixes["weights"]).to_numpy(),
    )


def _round_products(products: np.ndarray) -> np.ndarray:
    """Round in place to about twelve significant digits, so summation order does not affect tie-breaking."""
    bits = products.view(np.int64)
    bits += 1 << 11
    bits &= -(1 << 12)
    return products
