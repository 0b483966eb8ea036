"""The text jobs over stored tables: one ``(spark, root) -> DataFrame`` function each.

``root`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``.  Vocabulary files lie in the folder that ``TOKENIZER_DIR`` names.
Archives, indexes and token files are written below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattlens.llm import (collocations, minhash, mixing, page_text, phrase_index, quality, simhash, token_counts,
                          token_files, top_k, toxicity, warc)
from wattlens.llm.batches import read_table
from wattlens.session import scratch_dir


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Store every page in WARC archives, equal payloads once, and list the records read back."""
    folder = scratch_dir(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), folder)
    return warc.record_digests(spark, folder)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mixed = mixing.mix(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors closest to each hundredth one, by exact integer inner product."""
    vectors = read_table(spark, root, "embeddings")
    return top_k.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(read_table(spark, root, "pages"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark."""
    folder = scratch_dir(spark, "phrase-index")
    phrase_index.build_index(read_table(spark, root, "documents")).write.parquet(folder)
    return phrase_index.contamination(
        phrase_index.search(spark.read.parquet(folder), read_table(spark, root, "benchmark")))


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids and list what the files hold, in order."""
    folder = scratch_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, root, "documents"), folder)
    return token_files.token_digests(token_files.read_tokens(spark, folder))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The probability of each document to be worth keeping, learnt from labels."""
    docs = read_table(spark, root, "documents")
    return quality.score_quality(docs, quality.train_quality(docs, read_table(spark, root, "labels")))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.near_copies(read_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The probability of each document to be toxic, learnt from labels."""
    docs = read_table(spark, root, "documents")
    return toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, read_table(spark, root, "labels")))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's phrases whose words stand together most beyond chance."""
    return collocations.collocations(read_table(spark, root, "documents"))


def shared_shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of each document with those that share 85 % of its word shingles."""
    return minhash.near_copies(read_table(spark, root, "documents"))
