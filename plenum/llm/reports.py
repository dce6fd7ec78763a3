"""Corpus reports over a folder of tables, each with its production parameters.

Every report takes (spark, folder) and reads ``documents``, ``benchmark``,
``labels`` or ``pages`` whole.  Most return one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontamination,
    divergence,
    filter_audit,
    language_id,
    lexical_search,
    mixing,
    near_copies,
    placement,
    pseudonyms,
    quality_model,
    token_counts,
    token_files,
    web_archive,
)

#: For demonstration; anyone who keeps a mapping secret passes a key of their own to ``pseudonymised``.
OPEN_KEY = "not a secret"
SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2,048."""
    return token_counts.token_counts(_table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"))


def document_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the packed files, read back from them."""
    return token_files.token_file_round_trip(_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn and repeated at most 3 times, takes from each document."""
    docs = _table(spark, folder, "documents")
    mix = mixing.mixture(docs.select("doc_id", "source", "text"), mixing.cyclic_weights(docs))
    taken = (F.col("size") * F.col("repeats")).alias("taken")
    return mix.select("doc.doc_id", "size", "source_size", "target", taken)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the benchmark items they are from."""
    found = decontamination.passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
        "passages",
        "matches",
    )


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by linked pseudonyms."""
    return pseudonyms.pseudonymised(_table(spark, folder, "documents"), OPEN_KEY)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Records of a web archive of all pages, read back from its files."""
    return web_archive.archive_round_trip(_table(spark, folder, "pages"))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document among 16 shards, and its shard if one more is added."""
    docs = _table(spark, folder, "documents")
    return placement.placed(docs, placement.shard_tree(SHARDS), placement.shard_tree(SHARDS, added=1))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    return divergence.judged(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document."""
    return language_id.languages(_table(spark, folder, "documents"))


def filter_removals(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source at each step of every order, and each filter's fair share."""
    return filter_audit.filter_audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return lexical_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document."""
    return quality_model.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
