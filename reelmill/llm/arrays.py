"""Array column expressions whose cost is near linear in the array length.

A span is a struct with a zero-based `start` and an exclusive `end`.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    get,
    greatest,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

SPANS_TYPE = "array<struct<start:int,end:int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(array(value), body)[0]


def indexes(count: Column) -> Column:
    """Return the integers from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of `values`, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def scan(initial: Column) -> Column:
        return aggregate(indexes(length(F.bin(size(initial)))), initial, scan_step)

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent `spans` and return them sorted by start."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        boundaries = F.filter(
            indexes(size(sorted_spans)),
            lambda i: (i == 0) | (get(sorted_spans, i)["start"] > get(max_ends, i - 1)),
        )

        def merge_groups(group_starts: Column) -> Column:
            def merge_group(first: Column, group_index: Column) -> Column:
                last = (
                    coalesce(get(group_starts, group_index + 1), size(sorted_spans)) - 1
                )
                return span(get(sorted_spans, first)["start"], get(max_ends, last))

            return transform(group_starts, merge_group)

        return let(boundaries, merge_groups)

    return let(
        sort_array(transform(spans, lambda s: span(s["start"], s["end"]))),
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest),
            lambda max_ends: merge_sorted(ordered, max_ends),
        ),
    )


def count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one of `spans`."""

    def add_span(acc: Column, current: Column) -> Column:
        end = greatest(acc["end"], current["end"])
        total = acc["total"] + end - greatest(acc["end"], current["start"])
        return struct(total.alias("total"), end.alias("end"))

    initial = struct(lit(0).alias("total"), lit(0).alias("end"))
    return aggregate(sort_array(spans), initial, add_span)["total"].cast("long")


def replace_spans(tokens: Column, spans: Column, replacement: str) -> Column:
    """Concatenate `tokens`, substituting `replacement` for each span. `spans` must already be merged."""

    def segment_text(items: Column, ranges: Column, index: Column) -> Column:
        start = coalesce(get(ranges, index - 1)["end"], lit(0))
        end = coalesce(get(ranges, index)["start"], size(items))
        return array_join(F.slice(items, start + 1, end - start), "")

    def join_segments(items: Column, ranges: Column) -> Column:
        return array_join(
            transform(
                indexes(size(ranges) + 1), lambda i: segment_text(items, ranges, i)
            ),
            replacement,
        )

    return let(
        tokens, lambda items: let(spans, lambda ranges: join_segments(items, ranges))
    )
