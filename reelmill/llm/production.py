"""Corpus table reader and configuration shared by the queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.llm.mixing import MixConfig, cyclic_weights
from reelmill.llm.sharding import HashRing
from reelmill.llm.similarity.forest import LshForest
from reelmill.sources.tables import table_path

NEAR_DUPLICATES = LshForest(shingle_words=5, threshold=0.8)
MIX = MixConfig(cyclic_weights(3, 1, 2), volume=1.5, max_epochs=2)
SHARDS = HashRing(shards=40)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the documents, pages or benchmark table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))
