"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm import decontamination, mixing, quality, sharding, simhash
from tillsight.llm.common import stored
from tillsight.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host mostly does."""
    return quality.keep_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=2)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark questions or answers."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the words."""
    return mixing.mix_sources(docs)


def training_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents into 16 shards of nearly equal size."""
    return sharding.shard_documents(docs, shards=16)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
    ("training_shards", training_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
