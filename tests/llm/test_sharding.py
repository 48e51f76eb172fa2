from collections import Counter

import pyarrow.parquet as pq

from reelmill.llm import queries
from reelmill.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpus import (
    make_edge_case_documents,
    make_document,
    documents,
    read_table_rows,
    count_row_occurrences,
)


def assert_shards_balanced_and_contiguous(
    slot_counts: Counter, num_shards: int
) -> None:
    num_rows = slot_counts.total()
    assert slot_counts == Counter(
        (i % num_shards, i // num_shards) for i in range(num_rows)
    )


def test_document_shards_balances_rows_across_forty_shards(spark, sample_dir):
    result_df = queries.document_shards(spark, sample_dir)
    assert_shards_balanced_and_contiguous(
        count_row_occurrences(result_df, "shard", "slot"), 40
    )
    expected = Counter(
        (row["doc_id"], len(row["text"].encode()) + 16, "rows")
        for row in read_table_rows(sample_dir)
    )
    assert count_row_occurrences(result_df, "doc_id", "size", "law") == expected


def test_quotas_match_sequential_key_insertion():
    ring = HashRing(shards=7, virtual_nodes=3, cells=50)
    rows_by_cell = {cell: 200 if cell == 9 else cell % 5 for cell in range(50)}
    remaining_capacity = ring.capacities(sum(rows_by_cell.values()))
    expected = []
    for cell in Counter(rows_by_cell).elements():
        clockwise_nodes = sorted(
            ring.nodes(), key=lambda node: (node[0] - cell) % ring.cells
        )
        expected.append(
            next(shard for _, shard in clockwise_nodes if remaining_capacity[shard])
        )
        remaining_capacity[expected[-1]] -= 1
    quotas = ring.quotas(rows_by_cell)
    assert [
        quota["shard"] for quota in quotas for _ in range(quota["first"], quota["end"])
    ] == expected


def test_adding_shard_reassigns_few_rows(spark):
    keys_df = spark.range(20_000).toDF("doc_id")
    for slack, max_moved_fraction in ((0, 0.12), (0.1, 0.07)):
        before, after = (
            count_row_occurrences(
                assign_shards(keys_df, HashRing(num_shards, slack)), "doc_id", "shard"
            )
            for num_shards in (20, 21)
        )
        assert (before - after).total() < max_moved_fraction * 20_000
        assert (
            max(Counter(shard for _, shard in before).values())
            <= 1_000 * (1 + slack) + 1
        )


def test_assigns_unique_slots_to_edge_case_rows_and_hot_keys(spark, at_scale, tmp_path):
    rows = (
        make_edge_case_documents()
        + [make_document(1, "the same row")] * 100
        + [make_document(None, f"text {i}") for i in range(100)]
    )
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(docs_df, HashRing(6))
    assert sharded_df.columns == docs_df.columns
    assert count_row_occurrences(sharded_df, "doc_id", "text") == count_row_occurrences(
        docs_df, "doc_id", "text"
    )
    assert_shards_balanced_and_contiguous(
        count_row_occurrences(sharded_df, "shard", "slot"), 6
    )
    rerun_df = assign_shards(documents(spark, rows[::-1]).repartition(4), HashRing(6))
    assert count_row_occurrences(
        rerun_df, "text", "shard", "slot"
    ) == count_row_occurrences(sharded_df, "text", "shard", "slot")

    write_shards(sharded_df.select("text", "shard", "slot"), str(tmp_path / "shards"))
    part_files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(36))


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), HashRing(3)).isEmpty()
