"""A training corpus from raw documents: five stages, each written out before the next begins.

Documents in no known language go, one of each group of near copies stays,
documents that hold benchmark passages go, sources are mixed to their target
weights, and what is left is laid out in shards.

A stage takes any table with doc_id, text, lang and source, and all but the last
return its columns, extra ones included, whatever their names.  Every column may
be NULL, and rows may repeat.  An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plenum.llm import decontamination, language_id, mixing, near_copies, placement
from plenum.llm.storage import fresh_folder

SHARDS = 16


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the models recognise; those without a letter go."""
    return language_id.recognised(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link within two bits: that with the smallest doc_id."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark, of ten words or a whole shorter item."""
    return decontamination.uncontaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, or up to three times.  NULL is a source of its own."""
    return mixing.mixed_documents(docs, mixing.cyclic_weights(docs))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every row of the mix; repeats of a document share its shard."""
    return placement.placed(docs, placement.shard_tree(SHARDS), placement.shard_tree(SHARDS, added=1))


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_text),
    ("mixture", mix_sources),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is a table in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
