"""Mixing sources to target weights by balanced sampling with the cube method.

Each source has a target in words, and each of its documents the same expected number of
copies.  Whole copies are certain; the fraction left is a probability.  Sampling moves the
probabilities of a few documents at a time, only in directions that change neither the
source's words nor its number of documents, until they are nought or one.  Of each batch a
couple cannot move any more; they are drawn by lot, and smaller documents make up for it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from wattlens.session import checkpoint_root

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
SEED = 20_240
BLOCK_DOCS = 2_000
LEFT_DOCS = 20
_EDGE = 1e-9


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target, n_docs)`` of the documents' ``source`` and ``size``.

    Sources in the order of their names, null last, take the weights in turn and share
    ``share`` times all words by them.  A target stops at ``most`` times its source's
    words, and the others share the excess by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    # One row per source from here on.
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double"))
    cap = F.col("source_size") * float(most)
    # Filled in this order, sources reach their caps one after the other.
    filling = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - full) / open_weight
    levels = weighted.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= cap)
    common = F.min(F.when(F.col("fits"), F.struct(cap / F.col("weight"), "level"))).over(everything)["level"]
    return (levels.withColumn("common", common)
            .select("source", "source_size", F.least(cap, F.col("common") * F.col("weight")).alias("target"), "n_docs"))


def _flight(sizes: np.ndarray, chances: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and their sum weighted by size.

    Three documents move at a time, since two sums leave three of them one direction.
    """
    chances, sizes = chances.tolist(), sizes.tolist()
    lots = draw.random(len(chances) + 1).tolist()
    active: list[int] = []
    coming = iter([n for n, chance in enumerate(chances) if _EDGE < chance < 1 - _EDGE])
    step = 0
    while True:
        active += [n for _, n in zip(range(3 - len(active)), coming)]
        if len(active) == 3:
            a, b, c = (sizes[n] for n in active)
            move = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        elif len(active) == 2 and sizes[active[0]] == sizes[active[1]]:
            move = (1, -1)
        else:
            return np.array(chances)
        ahead = min((((1 - chances[n]) if v > 0 else -chances[n]) / v for n, v in zip(active, move) if v), default=0)
        back = min(((chances[n] if v > 0 else chances[n] - 1) / v for n, v in zip(active, move) if v), default=0)
        by = ahead if lots[step % len(lots)] * (ahead + back) < back else -back
        step += 1
        for n, v in zip(active, move):
            chances[n] = min(1.0, max(0.0, chances[n] + by * v))
        active = [n for n in active if _EDGE < chances[n] < 1 - _EDGE]


def _spread(sizes: np.ndarray, chances: np.ndarray, docs: float, words: float) -> np.ndarray:
    """Raise or lower chances evenly until they hold ``docs`` and ``words`` more."""
    for _ in range(20):
        free = (chances > _EDGE) & (chances < 1 - _EDGE)
        if not free.any() or abs(docs) + abs(words) < 1e-6:
            break
        held = np.stack([np.ones(free.sum()), sizes[free]])
        wanted = chances[free] + held.T @ np.linalg.pinv(held @ held.T) @ [docs, words]
        change = np.clip(wanted, 0, 1) - chances[free]
        chances[free] += change
        docs, words = docs - change.sum(), words - change @ sizes[free]
    return chances


def _land(sizes: np.ndarray, chances: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Settle every chance of a source: the larger half of the documents first.

    The few chances that cannot move are drawn by lot, and the smaller documents make up
    for what that adds or takes.
    """
    chances, first = chances.astype(float), 0
    while first < len(chances):
        last = first + (len(chances) - first + 1) // 2
        own, size = _flight(sizes[first:last], chances[first:last], draw), sizes[first:last]
        drawn = (draw.random(len(own)) < own).astype(float)
        drawn = np.where((own > _EDGE) & (own < 1 - _EDGE), drawn, np.round(own))
        chances[first:last] = drawn
        chances[last:] = _spread(sizes[last:], chances[last:], (own - drawn).sum(), (own - drawn) @ size)
        first = last
    return chances


def _settle(docs: pd.DataFrame) -> pd.DataFrame:
    """One block of a source.  Unless it is the source's last, it leaves its smallest
    documents for later, to make up for what the last large ones add or take."""
    docs = docs.assign(wordless=docs["size"] == 0).sort_values(
        ["wordless", "size", "lot", "doc_id"], ascending=[False, False, True, True], kind="stable").drop(columns="wordless")
    sizes, chances, first = docs["size"].to_numpy(float), docs["chance"].to_numpy(float), docs.iloc[0]
    draw = np.random.default_rng([SEED, int(first["block"]), int(first["lot"]) & 0xFFFFFFFF, len(docs)])
    if first["blocks"] == 1:
        return docs.assign(chance=_land(sizes, chances, draw))
    flown = max(0, len(docs) - LEFT_DOCS)
    return docs.assign(chance=np.concatenate((_flight(sizes[:flown], chances[:flown], draw), chances[flown:])))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``(doc_id, source, size, source_size, target, copies, taken)`` with ``size`` in
    words and ``taken = copies * size``.  Null texts have no words.  The draw depends only
    on the rows, so reruns agree; repeated rows are drawn each.  Every round settles blocks
    of bounded size and leaves a few documents of each for the next.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    same_source = sizes["source"].eqNullSafe(targets["source"])
    left = (sizes.join(targets, same_source).drop(targets["source"])
            .withColumn("whole", F.floor(rate + _EDGE).cast("int")).withColumn("chance", F.greatest(F.lit(0.0), rate - F.col("whole")))
            .withColumn("lot", F.xxhash64("doc_id", "size", F.lit(SEED))))
    columns = left.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in left.schema) + ", blocks int, block int"
    settled = []
    while True:
        blocks = F.greatest(F.lit(1), F.ceil(F.col("n_docs") / BLOCK_DOCS)).cast("int")
        dealt = left.withColumn("blocks", blocks).withColumn("block", F.pmod("lot", "blocks").cast("int"))
        done = dealt.groupBy("source", "block").applyInPandas(_settle, schema).checkpoint()
        open_chance = F.col("chance").between(_EDGE, 1 - _EDGE) & (F.col("blocks") > 1)
        settled.append(done.filter(~open_chance))
        left = done.filter(open_chance).select(columns)
        if left.isEmpty():
            break
        # Besides those left on purpose, two documents of a block may not be settled.
        left = left.withColumn("n_docs", (LEFT_DOCS + 2) * F.ceil(F.col("n_docs") / BLOCK_DOCS)).withColumn("lot", F.xxhash64("lot"))
    drawn = settled[0]
    for later in settled[1:]:
        drawn = drawn.unionByName(later)
    copies = F.col("whole") + F.round("chance").cast("int")
    return drawn.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                        (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row as often as the mix takes it; columns stay as they are."""
    def nth(key: str) -> Column:
        # Rows with the same id and size are told apart by number.
        return F.row_number().over(Window.partitionBy(key, "size").orderBy(F.lit(1)))

    taken = mix(docs, **options).filter("copies > 0").withColumnRenamed("doc_id", "taken_id").withColumn("nth", nth("taken_id"))
    marked = (docs.select("doc_id", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
              .withColumn("nth", nth("doc_id")))
    found = (marked["doc_id"].eqNullSafe(taken["taken_id"])) & (marked["size"] == taken["size"]) & (marked["nth"] == taken["nth"])
    return (marked.join(taken.select("taken_id", "size", "nth", "copies"), found)
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
