import random
from itertools import accumulate

from pyspark.sql.functions import col

from reelmill.llm.arrays import SPANS_TYPE, count_covered_positions, merged, prefix_scan


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    arrays = [list(range(1, length)) for length in range(1, 20)]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    sums = df.select(
        prefix_scan(col("values"), lambda left, right: left + right)
    ).collect()
    assert [row[0] for row in sums] == [list(accumulate(values)) for values in arrays]


def test_merged_spans_preserve_coverage_and_are_disjoint(spark):
    rng = random.Random(0)
    span_lists = [
        [
            (start, start + rng.randint(1, 9))
            for start in rng.choices(range(60), k=count)
        ]
        for count in range(25)
    ]
    df = spark.createDataFrame(
        [(spans,) for spans in span_lists], f"spans {SPANS_TYPE}"
    )
    for spans, merged_spans, count in df.select(
        "spans", merged(col("spans")), count_covered_positions(col("spans"))
    ).collect():
        positions = sorted({pos for start, end in spans for pos in range(start, end)})
        assert [
            pos for start, end in merged_spans for pos in range(start, end)
        ] == positions
        assert count == len(positions)
        assert all(
            left.end < right.start
            for left, right in zip(merged_spans, merged_spans[1:])
        )
