"""Phrases whose words stand together far more often than chance, per language.

Frequent phrases are found by partitioning.  Each shard of the texts is mined completely
at the share of the support that its size stands for: a phrase that is frequent overall is
frequent in at least one shard.  The union of what the shards report is then counted
exactly over all texts.

Between the two passes travels a bit map of fixed size that marks the reported phrases.
It may let other phrases through, never hold one back, and every phrase that gets through
is counted exactly.  A few tasks for each core count them and add up over all their shards:
a frequent phrase stands in nearly every shard, so one count for each shard and phrase would
grow with the square of the texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from wattlens.llm.batches import map_batches
from wattlens.session import scratch_dir

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
SHARD_BYTES = 32 << 20       # text mined at a time in one task
MARK_BITS = 26               # the bit map has 2 ** 26 bits: 8 MB
MOST_COUNTS = 500_000        # phrases whose counts a task holds before it hands them on
_ODD = np.uint64(0x9E3779B97F4A7C15)
# A-Z become a-z, tabs spaces, and whatever ends a piece becomes a byte that no text holds.
_END = b"\xff"
_FOLD = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


class _Numbers(dict):
    """Numbers words in order of appearance; 0 is the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Texts:
    """A shard's texts of one language as word numbers, one piece after the other."""

    def __init__(self, lang: str):
        self.lang, self.size, self.numbers, self.parts = lang, 0, _Numbers({_END: 0}), []

    def add(self, text: bytes) -> None:
        tokens = (text.translate(_FOLD).replace(_END, b" \xff ") + b" \xff").split()
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, tokens), np.int32, len(tokens)))
        self.size += len(text)

    def close(self) -> None:
        """Lay the texts end to end and give each word a key that is the same in every shard."""
        self.ids = np.concatenate(self.parts)
        self.parts.clear()
        seed = xxhash.xxh32_intdigest(self.lang.encode())
        self.keys = np.array([xxhash.xxh64_intdigest(word, seed) for word in self.numbers], np.uint64)

    def phrases(self, keep: Callable[[np.ndarray], np.ndarray], most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: where phrases start that ``keep`` lets stand, and their keys.

        A phrase is only looked at if it stands without its first and without its last word.
        """
        places = np.flatnonzero(self.ids)
        keys = self.keys[self.ids[places]]
        for words in range(1, most + 1):
            stand = keep(keys)
            places, keys = places[stand], keys[stand]
            yield words, places, keys
            if words == most or not len(places):
                return
            longer = np.flatnonzero(places[1:] == places[:-1] + 1)
            places = places[longer]
            keys = keys[longer] * _ODD + self.keys[self.ids[places + words]]


def _shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[dict[str, Texts]]:
    """Shards of about ``shard_bytes``, cut between texts, by language."""
    shard: dict[str, Texts] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            if lang not in shard:
                shard[lang] = Texts(lang)
            shard[lang].add(text)
        if sum(texts.size for texts in shard.values()) >= shard_bytes:
            yield shard
            shard = {}
    if shard:
        yield shard


def _reported(texts: DataFrame, min_count: int, max_words: int, shard_bytes: int) -> DataFrame:
    """``(key, excess)``: phrases frequent in a shard, and by how much they exceed what may
    stay unreported there.  A row without a key holds that unreported number itself."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shard_bytes):
            silent = (min_count - 1) * sum(texts.size for texts in shard.values()) // total
            found = []

            def frequent(keys: np.ndarray) -> np.ndarray:
                unique, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
                often = counts > silent
                found.append((unique[often], counts[often] - silent))
                return often[place]

            while shard:
                texts = shard.popitem()[1]
                texts.close()
                for _ in texts.phrases(frequent, max_words):
                    unique, excess = found.pop()
                    yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(excess)], ["key", "excess"])
            yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([silent])], ["key", "excess"])

    return map_batches(texts, run, "key long, excess long")


def _marks(reported: DataFrame, min_count: int) -> np.ndarray:
    """The bit map of phrases that can reach ``min_count`` given all shards' reports."""
    silent = reported.filter("key IS NULL").agg(F.sum("excess")).first()[0] or 0
    possible = (reported.filter("key IS NOT NULL").groupBy("key").agg(F.sum("excess").alias("excess"))
                .filter(F.col("excess") >= min_count - silent))
    place = F.shiftrightunsigned("key", 64 - MARK_BITS)
    words = (possible.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, CAST({1 << 6} - 1 & shiftrightunsigned(key, {64 - MARK_BITS}) AS int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    marks = np.zeros(1 << MARK_BITS - 6, np.int64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy()
    return marks.view(np.uint64)


def _counted(texts: DataFrame, marks: np.ndarray, max_words: int, shard_bytes: int) -> DataFrame:
    """``(lang, phrase, n)`` per task of all marked phrases; the empty phrase counts words."""
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(marks)

    def marked(keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - MARK_BITS)
        return (shared.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        while counts:
            lang, found = counts.popitem()
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.string()),
                                              pa.array(found.values(), pa.int64())], ["lang", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, Counter] = defaultdict(Counter)
        for shard in _shards(batches, shard_bytes):
            while shard:
                lang, texts = shard.popitem()
                texts.close()
                found = total[lang]
                found[""] += int(np.count_nonzero(texts.ids))
                names = [word.decode("utf-8", "replace") for word in texts.numbers]
                for words, places, keys in texts.phrases(marked, max_words):
                    _, first, group, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                    # Equal keys are one phrase only if the words agree.
                    other = np.zeros(len(places), bool)
                    for k in range(words):
                        other |= texts.ids[places + k] != texts.ids[places[first][group] + k]
                    np.subtract.at(counts, group[other], 1)
                    starts = np.concatenate([places[first], places[other]])
                    columns = [map(names.__getitem__, texts.ids[starts + k].tolist()) for k in range(words)]
                    for phrase, n in zip(map(" ".join, zip(*columns)), counts.tolist() + [1] * int(other.sum())):
                        found[phrase] += n
            if sum(map(len, total.values())) > MOST_COUNTS:
                yield from rows(total)
        yield from rows(total)

    # Spark joins neighbouring inputs here; nothing is shuffled.
    texts = texts.coalesce(2 * context.defaultParallelism)
    return map_batches(texts, run, "lang string, phrase string, n long")


def frequent_phrases(docs: DataFrame, folder: str, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                     shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``(lang, phrase, n, single)``: every phrase of up to ``max_words`` words that occurs
    ``min_count`` times in its language, with its exact count.  The empty phrase stands for
    all words.  Intermediate tables are kept below ``folder``."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text IS NOT NULL")
    _reported(texts, min_count, max_words, shard_bytes).write.parquet(f"{folder}/reported")
    marks = _marks(spark.read.parquet(f"{folder}/reported"), min_count)
    counts = (_counted(texts, marks, max_words, shard_bytes).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
              .filter((F.col("n") >= min_count) | (F.col("phrase") == "")))
    # Totals lie in a folder of their own, so joins know how small they are.
    counts.withColumn("total", F.col("phrase") == "").write.partitionBy("total").parquet(f"{folder}/counts")
    return spark.read.schema("lang string, phrase string, n long, total boolean").parquet(f"{folder}/counts")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP,
                 shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: no words); other columns are
    ignored and repeated rows count again.  Words lie between spaces and tabs, and phrases
    do not reach over ``.,;:!?`` or line ends.  A phrase is cut after each of its words;
    ``score`` is ``floor(1000 * a * n / (l * r))`` of the cut that scores lowest, from the
    counts of the phrase, all words, the left and the right part.  Phrases that only occur
    inside one longer phrase are left out.
    """
    counted = frequent_phrases(docs, scratch_dir(docs.sparkSession, "phrases"), min_count, max_words, shard_bytes)
    totals = counted.filter("total").select("lang", F.col("n").alias("all"))
    parts = counted.filter("NOT total").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    cuts = (parts.filter(F.size(words) > 1)
            .select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"), words.alias("words"))
            .select("lang", "phrase", "a", "k", (F.size("words") - F.col("k")).alias("rest"),
                    F.expr("substring_index(phrase, ' ', k)").alias("left"),
                    F.expr("substring_index(phrase, ' ', k - size(words))").alias("right")))
    measured = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
                .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    # A part that occurs no more often than the phrase with one word more only occurs in it.
    inside = (measured.select("lang", F.explode(F.array(F.when((F.col("rest") == 1) & (F.col("l") == F.col("a")), F.col("left")),
                                                        F.when((F.col("k") == 1) & (F.col("r") == F.col("a")), F.col("right")))).alias("phrase"))
              .filter("phrase IS NOT NULL").distinct())
    exact = {name: F.col(name).cast("decimal(38,0)") for name in ("a", "all", "l", "r")}
    score = F.call_function("div", 1000 * exact["a"] * exact["all"], exact["l"] * exact["r"])
    lowest = (measured.join(totals, "lang").withColumn("score", score)
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("all").alias("n"))).alias("cut")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (lowest.join(inside, ["lang", "phrase"], "left_anti").select("lang", "phrase", "cut.*")
            .withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
