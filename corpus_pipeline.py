"""From raw documents to token files in five stages.

Toxic documents go, one of each group of near copies stays, documents that hold passages
of evaluation items go, the sources are mixed by weight (a document may then come twice or not at
all), and what is left is written as token ids.  Each stage reads what the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlens.llm import mixing, phrase_index, simhash, token_files, toxicity
from wattlens.llm.batches import read_table
from wattlens.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose score stays below the limit, learnt from the labels of ``docs``."""
    return toxicity.without_toxic(docs, toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are at most three bits apart."""
    return simhash.without_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of an evaluation item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return phrase_index.without_leaks(docs, benchmark, scratch_dir(spark, "phrase-index"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return mixing.mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of ``docs``; returns what they hold per document."""
    folder = scratch_dir(spark, "tokens")
    token_files.write_tokens(docs, folder)
    return token_files.token_digests(token_files.read_tokens(spark, folder))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
    ("token output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
