from collections import Counter

import pytest

import corpus_pipeline
from reelmill.sources.scratch import materialize
from tests.llm.corpus import (
    make_edge_case_documents,
    make_document,
    documents,
    generate_text,
    count_row_occurrences,
)


def write_tables(spark, data_dir, rows: list[dict]) -> str:
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(50, 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean_rows = [
        make_document(i, generate_text(100 + i, 200), f"source{i % 2}")
        for i in range(60)
    ]
    bad_rows = [
        make_document(100, generate_text(60, 50).replace(" ", "### ")),
        make_document(101, clean_rows[0]["text"]),
        make_document(102, clean_rows[1]["text"] + " and a little more"),
        make_document(
            103,
            f"{generate_text(61, 50)} {generate_text(50, 12)} {generate_text(62, 50)}",
        ),
    ]
    data_dir = write_tables(
        spark, tmp_path, clean_rows + bad_rows + make_edge_case_documents()
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    raw, filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(doc_id for (doc_id,) in df.select("doc_id").collect())
        for df in stage_dfs
    )
    assert raw - filtered == Counter([100, 9001, 9002, 9003, None, 9007, 9008])
    assert filtered - deduplicated == Counter([101, 102, 9005])
    assert deduplicated - decontaminated == Counter([103])
    assert all(mixed[row["doc_id"]] == 2 for row in clean_rows) and set(mixed) <= set(
        decontaminated
    )
    assert (
        sharded == mixed
        and len(count_row_occurrences(stage_dfs[-1], "shard", "slot")) == mixed.total()
    )


def test_interrupted_build_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    rows = [make_document(i, generate_text(i, 30)) for i in range(5)] + [
        make_document(5, "too short")
    ]
    data_dir = write_tables(spark, tmp_path, rows)
    output_dir = str(tmp_path / "output")
    first_stage, *_, last_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.build(spark, data_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], interrupt), last_stage]
    )
    for _ in range(2):
        assert corpus_pipeline.build(spark, data_dir, output_dir) == {
            "documents": 6,
            "quality_rules": 5,
            "sharding": 5,
        }
    assert count_row_occurrences(
        spark.read.parquet(f"{output_dir}/shards"), "doc_id"
    ) == Counter((i,) for i in range(5))

    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet", mode="append")
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.build(spark, data_dir, output_dir)


def test_all_stages_preserve_map_and_variant_columns_at_scale(
    spark, tmp_path, at_scale
):
    extra_columns = (
        "map('page', doc_id) AS tags",
        "array(parse_json(string(doc_id))) AS raw",
    )
    data_dir = write_tables(
        spark, tmp_path, [make_document(i, generate_text(i, 30)) for i in range(40)]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "*", *extra_columns
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
    assert (
        docs_df.filter("tags.page = doc_id AND bigint(raw[0]) = doc_id").count()
        == docs_df.count()
        == 60
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
