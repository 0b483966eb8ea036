"""Near copies by the share of word shingles that two texts have in common.

Two permutations give every signature coordinate: the first scatters the shingles over a
circle of 2**32 places, and the second, shifted by one more place for each coordinate,
ranks them; the lowest rank stands.  Texts that agree in a whole band of coordinates meet,
and a pair is linked once its full shingle sets confirm it.

Texts with equal sets are one class from the start.  Where many classes meet, each is first
held against one of them only.  What that joins needs no further proof, so pairs are formed
only between classes that are still apart.  Any two with a link have one of their rarest
shingles in common, which gathers them in clusters, and each cluster is compared set by set
without leaving its tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from wattlens.llm.batches import map_batches
from wattlens.operators.components import connected_components
from wattlens.session import checkpoint_root, scratch_dir

SHINGLE_WORDS = 5
LINK_PERCENT = 85
BANDS, BAND_ROWS = 32, 4     # a pair at 85 % meets in no band once in 17 thousand million times
COORDINATES = BANDS * BAND_ROWS
# Of 128 bits taken from the coordinates, pairs at 85 % disagree in ten, and in more than 32 less
# than once in a thousand million times.
MOST_UNLIKE_BITS = 32
MARK_BITS = 24               # texts to be read again are marked in 2 ** 24 bits: 2 MB
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1024
_KNOWN_WORDS = 1 << 20
TILE_SHINGLES, TILE_SETS = 1_000_000, 1_000


class _WordKeys(dict):
    """Remembers the hash of each word; emptied when it grows too large."""

    def __missing__(self, word: bytes) -> int:
        self[word] = key = xxhash.xxh64_intdigest(word)
        return key


_word_keys = _WordKeys()


def shingles(text: str | bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of ``width`` words, as sorted 64-bit keys.

    ASCII letters are lower-cased and words are runs of anything but ASCII white space.  A
    text with fewer words is one shingle; one without words has none.
    """
    data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
    words = data.lower().split()
    if len(_word_keys) > _KNOWN_WORDS:
        _word_keys.clear()
    keys = np.fromiter(map(_word_keys.__getitem__, words), np.uint64, len(words))
    width = min(width, len(keys))
    if not width:
        return keys
    joined = keys[:len(keys) - width + 1].copy()
    for k in range(1, width):
        joined *= _ODD
        joined += keys[k:len(keys) - width + 1 + k]
    joined ^= joined >> np.uint64(32)
    return np.unique(joined * _ODD)


def _ranks(places: np.ndarray) -> np.ndarray:
    """The second permutation, of all 32-bit numbers: shifts and odd factors undo no mixing."""
    places ^= places >> np.uint32(16)
    places *= np.uint32(0x7FEB352D)
    places ^= places >> np.uint32(15)
    places *= np.uint32(0x846CA68B)
    places ^= places >> np.uint32(16)
    return places


def signature(keys: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The lowest rank of any shingle under each shift of the second permutation."""
    places = (keys >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    lowest = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(places), _BLOCK):
        np.minimum(lowest, _ranks(places[start:start + _BLOCK] + shifts).min(axis=1), out=lowest)
    return lowest


def _marked(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(id, text_hash, n, class, bands, bits)`` for every row; a class is one shingle set."""
    band = np.arange(1, BANDS + 1, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text) for text in batch.column(2).cast(pa.binary()).to_pylist()]
            rows = np.array([signature(keys) for keys in sets], np.uint32).reshape(-1, COORDINATES)
            bits = np.packbits(rows & 1, axis=1).view(np.int64)
            groups = np.zeros((len(rows), BANDS), np.uint64) + band
            for k in range(BAND_ROWS):
                groups = (groups ^ groups >> np.uint64(29)) * _ODD + rows[:, k::BAND_ROWS]
            classes = [xxhash.xxh3_64_intdigest(keys.tobytes()) for keys in sets]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([len(keys) for keys in sets], pa.int64()), pa.array(np.array(classes, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(0, groups.size + 1, BANDS, np.int32), pa.array(groups.reshape(-1).view(np.int64))),
                 pa.array(bits[:, 0]), pa.array(bits[:, 1])],
                ["id", "text_hash", "n", "class", "bands", "bits", "more_bits"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    return map_batches(texts, run, "id long, text_hash long, n long, class long, bands array<long>, bits long, more_bits long")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those ``(src, dst)`` of ``pairs`` whose full sets share ``percent`` of their shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=64)(shingles)
        for batch in batches:
            stands = []
            for left, right in zip(*(batch.column(k).cast(pa.binary()).to_pylist() for k in (2, 3))):
                a, b = known(left), known(right)
                both = len(np.intersect1d(a, b, assume_unique=True))
                stands.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(stands, pa.bool_()))

    both = (pairs.join(texts.select(F.col("class").alias("src"), F.col("text").alias("left")), "src")
            .join(texts.select(F.col("class").alias("dst"), F.col("text").alias("right")), "dst"))
    return map_batches(both.select("src", "dst", "left", "right"), run, "src long, dst long", rows=64)


def _rare_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """``(shingle, class, n)``: the rarest shingles of each class, so many that two sets
    which share enough have one of them in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                keys = shingles(text).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), name)), pa.array(np.full(len(keys), len(keys)))],
                                                 ["shingle", "class", "n"])

    every = map_batches(texts.select("class", "text"), run, "shingle long, class long, n long")
    spread = every.groupBy("shingle").agg(F.count("*").alias("spread"))
    rank = F.row_number().over(Window.partitionBy("class").orderBy("spread", "shingle"))
    return (every.join(spread, "shingle").withColumn("rank", rank)
            .filter(f"rank <= n - ({percent} * n + 99) div 100 + 1 AND spread > 1")
            .select("shingle", "class", "n"))


def _links_within(keys: list[np.ndarray], groups: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of ``groups`` that a link between any two of the sets ``keys`` joins."""
    sizes = np.array([len(k) for k in keys])
    owner = np.repeat(np.arange(len(keys)), sizes)
    _, column, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    owner, (_, column) = owner[shared], np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(keys), len(keys)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _BLOCK):
        lo, hi = np.searchsorted(column, [start, start + _BLOCK])
        part = np.zeros((len(keys), _BLOCK), np.float32)
        part[owner[lo:hi], column[lo:hi] - start] = 1
        both += part @ part.T
    one, other = np.nonzero(100 * both >= percent * (sizes[:, None] + sizes - both))
    pairs = np.column_stack([groups[one], groups[other]])
    return np.unique(pairs[pairs[:, 0] > pairs[:, 1]], axis=0)


def _linked_in_clusters(clusters: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)``: groups with a link between them, for ``(class, n, group, cluster)``.

    Clusters are laid out in tiles of bounded size, and each task compares two tiles.
    """
    tiles = clusters.groupBy("cluster").agg(
        F.ceil(F.greatest(F.sum("n") / TILE_SHINGLES, F.count("*") / TILE_SETS)).cast("int").alias("tiles"))
    placed = (clusters.join(tiles, "cluster").withColumn("tile", F.expr("CAST(pmod(xxhash64(class), tiles) AS int)"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select("cluster", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "group", "class"))
    dealt = (placed.join(texts, "class").select("cluster", "low", "high", "group", "text")
             .repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, keys, groups = None, [], []

        def found() -> pa.RecordBatch:
            pairs = _links_within(keys, np.array(groups), percent) if len(keys) > 1 else np.zeros((0, 2), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

        for batch in batches:
            for *row, group, text in zip(*(column.to_pylist() for column in batch.columns)):
                if row != place:
                    yield found()
                    place, keys, groups = row, [], []
                keys.append(shingles(text))
                groups.append(group)
        yield found()

    return map_batches(dealt, run, "src long, dst long")


def _may_share(percent: int, one: str, other: str) -> Column:
    """Whether sizes and signature bits of two classes leave room for a link."""
    unlike = F.expr(f"bit_count({one}.bits ^ {other}.bits) + bit_count({one}.more_bits ^ {other}.more_bits)")
    sizes = F.col(f"{one}.n"), F.col(f"{other}.n")
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (unlike <= MOST_UNLIKE_BITS)


def _perhaps(hashed: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``hashed`` whose text may be ``wanted``, by a bit map that never grows beyond
    ``2 ** MARK_BITS`` bits, so that other texts are not shuffled to find out."""
    def word(text_hash: str) -> Column:
        return F.shiftrightunsigned(text_hash, 70 - MARK_BITS)

    def bit(text_hash: str) -> Column:
        return F.expr(f"shiftleft(1L, CAST(shiftrightunsigned({text_hash}, {64 - MARK_BITS}) & 63 AS int))")

    marks = wanted.groupBy(word("wanted_hash").alias("word")).agg(F.bit_or(bit("wanted_hash")).alias("bits"))
    return (hashed.withColumn("word", word("text_hash")).join(F.broadcast(marks), "word")
            .filter(F.col("bits").bitwiseAND(bit("text_hash")) != 0).select(*hashed.columns))


def _links(docs: DataFrame, marked: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)`` links between classes whose components are those of all links."""
    spark = docs.sparkSession
    folder = scratch_dir(spark, "near-copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    classes = marked.filter("n > 0").groupBy("class").agg(
        F.min(F.struct("id", "text_hash", "n", "bits", "more_bits")).alias("one"), F.first("bands").alias("bands"))
    # Only keys and class names are shuffled for all bands; the rest follows for those who met.
    keys = classes.select(F.explode("bands").alias("key"), "class")
    hubs = keys.groupBy("key").agg(F.min("class").alias("hub"), F.max("class").alias("last")).filter("hub < last")
    met = stored(keys.join(hubs, "key").select("key", "class", "hub"), "met")
    wanted = stored(classes.join(met.select("class").distinct(), "class", "left_semi")
                    .select("class", F.struct("class", "one.n", "one.bits", "one.more_bits").alias("member"),
                            F.col("one.id").alias("wanted_id"), F.col("one.text_hash").alias("wanted_hash")), "wanted")
    hashed = _perhaps(docs.select("id", "text", F.xxhash64("text").alias("text_hash")), wanted)
    found = (hashed["text_hash"] == wanted["wanted_hash"]) & hashed["id"].eqNullSafe(wanted["wanted_id"])
    texts = stored(hashed.join(wanted, found).select("class", "text").dropDuplicates(["class"]), "texts")

    pairs = (met.filter("class <> hub").select("class", "hub").distinct().join(wanted.select("class", "member"), "class")
             .join(wanted.select(F.col("class").alias("hub"), F.col("member").alias("centre")), "hub"))
    tried = pairs.filter(_may_share(percent, "member", "centre")).select(F.col("class").alias("src"), F.col("hub").alias("dst"))
    sure = _confirmed(tried, texts, percent).checkpoint()
    group = connected_components(sure).select(F.col("node").alias("class"), F.col("component").alias("group"))
    # Each class has been held against the hubs it met, so only pairs without a hub are open.
    others = met.filter("class <> hub").join(group, "class", "left").select("key", "class", F.coalesce("group", "class").alias("group"))
    divided = others.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    open_ones = stored(others.join(divided, "key", "left_semi").select("class", "group").distinct(), "open")
    rare = stored(_rare_shingles(texts.join(open_ones, "class", "left_semi"), percent).join(open_ones, "class"), "rare")
    ends = (rare.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min("class").alias("first"))
            .filter("low < high"))
    meetings = rare.join(ends, "shingle").select(F.col("class").alias("src"), F.col("first").alias("dst")).distinct()
    clusters = (connected_components(meetings).select(F.col("node").alias("class"), F.col("component").alias("cluster"))
                .join(rare.select("class", "n", "group").distinct(), "class"))
    return sure.unionByName(_linked_in_clusters(clusters, texts, percent))


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = LINK_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked whose sets share at least ``percent`` of all shingles of the two,
    and the component is the smallest id reachable over links.  A document without words,
    or without text, is linked with nothing.  Repeated rows are kept; a row without an id
    belongs to its component but is never ``kept``.  Other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    marked = _marked(docs, "id", "text").checkpoint()
    groups = connected_components(_links(docs, marked, percent))
    lowest = marked.filter("n > 0").groupBy("class").agg(F.min("id").alias("low"))
    placed = lowest.join(groups, lowest["class"] == groups["node"], "left").select("class", "low", F.coalesce("component", "class").alias("component"))
    named = placed.groupBy("component").agg(F.min("low").alias("component_id"))
    components = placed.join(named, "component").select("class", "component_id")
    alone = marked.filter("n = 0").select("id", "n", F.col("id").alias("component_id"))
    linked = marked.filter("n > 0").join(components, "class").select("id", "n", "component_id")
    return linked.unionByName(alone).select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
