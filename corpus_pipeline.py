"""Pipeline that turns raw documents into training shards.

Each stage consumes the previous stage's output. Every stage preserves the input columns, including any extra ones;
the last also adds shard and slot. An empty input produces an empty output. See the operator modules for how nulls,
ties and duplicate rows are handled.

Run as a script to build the shards for a corpus directory or to resume an interrupted build.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from reelmill.llm import production
from reelmill.llm.decontamination import drop_contaminated
from reelmill.llm.mixing import mix
from reelmill.llm.production import read_corpus_table
from reelmill.llm.quality import keep_good
from reelmill.llm.sharding import assign_shards, write_shards
from reelmill.llm.similarity.join import SimilarityJoin
from reelmill.session import build_session
from reelmill.sources import files
from reelmill.sources.scratch import MaterializedStep, discard_scratch
from reelmill.sources.tables import table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a low-quality source."""
    return keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest doc_id, from each cluster of exact and near duplicates."""
    return SimilarityJoin(docs, production.NEAR_DUPLICATES).first_of_each_class()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target word count."""
    return mix(docs, production.MIX)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (shard, slot) pair to every row, including duplicates."""
    return assign_shards(docs, production.SHARDS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir)
    previous_step = None
    for _, stage in STAGES:
        step = MaterializedStep(stage(spark, docs, sf_dir))
        if previous_step:
            previous_step.discard()
        docs, previous_step = step.rows, step
    return docs


def build(spark: SparkSession, corpus: str, output: str) -> dict[str, int]:
    """Like `run`, but checkpoint each stage to `output`/NAME and write the shards to `output`/shards.

    Each directory is renamed into place only once complete, so a restarted build skips the finished stages. Raises
    ValueError if `output` was started from different input files. Returns the input and per-stage row counts.
    """
    fingerprints = {
        name: files.fingerprint(spark, table_path(corpus, name))
        for name in ("documents", "benchmark")
    }
    if (
        files.load_or_compute_json(spark, f"{output}/_input", lambda: fingerprints)
        != fingerprints
    ):
        raise ValueError(
            f"{output} was begun from other input files; name a new folder"
        )

    docs = read_corpus_table(spark, corpus)
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        if not files.exists(spark, f"{output}/{name}"):
            staging_dir = files.OwnedFolder(spark, output, "draft")
            stage(spark, docs, corpus).write.parquet(staging_dir.path)
            staging_dir.publish_as(name)
        docs = spark.read.parquet(f"{output}/{name}")
        row_counts[name] = docs.count()
    if not files.exists(spark, f"{output}/shards"):
        staging_dir = files.OwnedFolder(spark, output, "draft")
        write_shards(docs, staging_dir.path)
        staging_dir.publish_as("shards")
    return row_counts


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Build training shards from raw documents."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, or that of a stopped build to resume it"
    )
    args = parser.parse_args()
    try:
        print(
            json.dumps(
                build(build_session("corpus_pipeline"), args.corpus, args.output)
            )
        )
    finally:
        discard_scratch()


if __name__ == "__main__":
    main()
