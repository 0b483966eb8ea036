"""Exact nearest vectors by inner product, accumulated one dimension at a time.

Candidates are read in blocks.  Within a block each dimension has a posting list: the
vectors with a weight there, and the weights.  A query adds its own weight times each
posting to a dense array of scores, dimension after dimension, and passes over those where
it has none.  The best of every block are picked by partition and merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window, functions as F

from wattlens.llm.batches import map_batches

SCALE = 1024
TOP = 10
BLOCK_QUERIES = 1024
_BLOCK_VECTORS = 4096


def _weights(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are whole (no null, no infinity, no NaN), and their integer weights.

    Shorter vectors have no weight in the dimensions they lack.
    """
    sizes = np.array([0 if v is None else v for v in pa.compute.list_value_length(column).to_pylist()], np.int64)
    values = pa.compute.list_flatten(column).cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.array(column.is_valid()) & (np.bincount(row[~np.isfinite(values)], minlength=len(column)) == 0)
    weights = np.zeros((len(column), int(sizes.max(initial=0))), np.int64)
    kept = whole[row]
    weights[row[kept], place[kept]] = np.floor(SCALE * values[kept])
    return whole, weights[whole]


@dataclass
class _Queries:
    ids: np.ndarray
    weights: np.ndarray


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products, term at a time: one row per query."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for term in range(min(queries.shape[1], candidates.shape[1])):
        posting = np.flatnonzero(candidates[:, term])
        asking = np.flatnonzero(queries[:, term])
        if not len(posting) or not len(asking):
            continue
        everyone = len(posting) == len(candidates)
        weights = candidates[posting, term]
        for query in asking:
            if everyone:
                scores[query] += queries[query, term] * weights
            else:
                scores[query, posting] += queries[query, term] * weights
    return scores


def _best(ids: np.ndarray, weights: np.ndarray, queries: _Queries, top: int) -> pa.RecordBatch:
    """Of one block: each query's ``top`` candidates, ties to the smaller id."""
    scores = _scores(queries.weights, weights)
    own = queries.ids[:, None] == ids
    scores[own] = np.iinfo(np.int64).min
    least = np.partition(scores, -top, axis=1)[:, -top] if len(ids) > top else np.full(len(queries.ids), np.iinfo(np.int64).min)
    query, candidate = np.nonzero((scores >= least[:, None]) & ~own)
    score = scores[query, candidate]
    order = np.lexsort((ids[candidate], -score, query))
    query, candidate, score = query[order], candidate[order], score[order]
    starts = np.searchsorted(query, query)
    kept = np.arange(len(query)) - starts < top
    return pa.RecordBatch.from_arrays([pa.array(queries.ids[query[kept]]), pa.array(ids[candidate[kept]]), pa.array(score[kept])],
                                      ["query_id", "vec_id", "score"])


def _query_blocks(queries: DataFrame, size: int) -> Iterator[_Queries]:
    """The stated queries in blocks of bounded size, each id once with its smallest whole vector."""
    held: dict[int, list] = {}

    def block() -> _Queries:
        whole, weights = _weights(pa.array(list(held.values()), pa.list_(pa.float64())))
        return _Queries(np.array(list(held), np.int64)[whole], weights)

    once = (queries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .filter("vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    for row in once.toLocalIterator():
        held[row.vec_id] = row.embedding
        if len(held) == size:
            yield block()
            held = {}
    if held:
        yield block()


def nearest(vectors: DataFrame, queries: DataFrame, top: int = TOP, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``top`` highest integer inner products.

    Both tables have ``vec_id`` and ``embedding``; each component x counts as
    ``floor(1024 * x)``.  Rows with the query's own id are no candidates, a query id that
    repeats asks once, with the smallest of its vectors, and repeated candidates count each.
    Null ids and vectors that are null or hold a null or non-finite component take no part.
    Queries are asked in blocks, each in one pass over all vectors.
    """
    spark = vectors.sparkSession
    candidates = vectors.filter("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "embedding")
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for block in _query_blocks(queries, block_queries):
        found = found.unionByName(_ask(candidates, block, top)) if len(block.ids) else found
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def _ask(candidates: DataFrame, block: _Queries, top: int) -> DataFrame:
    shared = candidates.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, weights = _weights(batch.column(1))
            if whole.any():
                yield _best(batch.column(0).to_numpy()[whole], weights, shared.value, top)

    return map_batches(candidates, run, "query_id long, vec_id long, score long", rows=_BLOCK_VECTORS)
