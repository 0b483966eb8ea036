"""Benchmark passages in training texts, found with a stored positional inverted index.

The index is cut into segments of whole documents.  A segment lists its words in order
and, for each, the places where it stands; documents lie end to end, with one place left
free between them so that no phrase runs over.  A phrase is looked up from its rarest
word: the places of that word, moved back by its offset, are kept where every other word
stands at its own offset.  Segments need nothing from each other, so a search moves no
postings between machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from wattlens.llm.batches import map_batches

WINDOW_WORDS = 10
REACH = 20
SEGMENT_WORDS = 500_000
BLOCK_WORDS = 2_000_000      # benchmark words searched for in one pass
# Letters, digits and everything beyond ASCII make words; A-Z become a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_SEGMENT = "segment string, doc_ids array<long>, n_words array<long>, words binary, ends binary, places binary"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def build_index(docs: DataFrame) -> DataFrame:
    """Segments of the positional index over all words of ``docs`` (``doc_id``, ``text``).

    Segments hold half a million words; only a longer single document makes a longer one.
    Write the result before searching it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, words, made = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = words_of(text.as_py())
                ids.append(doc_id)
                counts.append(len(found))
                words += found
                if len(words) >= SEGMENT_WORDS:
                    yield _segment(made, ids, counts, words)
                    ids, counts, words, made = [], [], [], made + 1
        if ids:
            yield _segment(made, ids, counts, words)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, _SEGMENT)


def _segment(number: int, ids: list, counts: list[int], words: list[bytes]) -> pa.RecordBatch:
    vocabulary = sorted(set(words))
    number_of = {word: n for n, word in enumerate(vocabulary)}
    codes = np.fromiter(map(number_of.__getitem__, words), np.int32, len(words))
    places = np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)
    row = {"segment": f"{TaskContext.get().partitionId()}-{number}", "doc_ids": ids, "n_words": counts,
           "words": b" ".join(vocabulary),
           "ends": np.cumsum(np.bincount(codes, minlength=len(vocabulary))).astype("<u8").tobytes(),
           "places": places[np.argsort(codes, kind="stable")].astype("<u4" if len(places) < 1 << 31 else "<u8").tobytes()}
    return pa.RecordBatch.from_pylist([row], pa.schema([
        ("segment", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())),
        ("words", pa.binary()), ("ends", pa.binary()), ("places", pa.binary())]))


@dataclass
class _Phrases:
    """Windows of benchmark items; each row of ``windows`` has word numbers, -1 beyond its end."""

    items: list[str | None]
    vocabulary: dict[bytes, int]
    windows: np.ndarray
    item_of: np.ndarray


def _phrases(items: list[tuple[str | None, list[bytes]]], width: int) -> _Phrases:
    vocabulary: dict[bytes, int] = {}
    rows: dict[tuple, None] = {}
    for n, (_, words) in enumerate(items):
        numbers = [vocabulary.setdefault(word, len(vocabulary)) for word in words]
        for at in range(max(1, len(numbers) - width + 1)):
            window = numbers[at:at + width]
            rows[(n, *window, *[-1] * (width - len(window)))] = None
    table = np.array(list(rows), np.int64).reshape(-1, width + 1)
    return _Phrases([item for item, _ in items], vocabulary, table[:, 1:], table[:, 0])


def _blocks(benchmark: DataFrame, width: int) -> Iterator[_Phrases]:
    """The benchmark in blocks of bounded size; items without words drop out."""
    held, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(row.text)
        if words:
            held.append((row.item_id, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield _phrases(held, width)
            held, size = [], 0
    yield _phrases(held, width)


class _Segment:
    """One segment, with the postings of the words that are searched for."""

    def __init__(self, row: dict, phrases: _Phrases):
        ends = np.frombuffer(row["ends"], "<u8").astype(np.int64)
        total = int(ends[-1]) if len(ends) else 0
        places = np.frombuffer(row["places"], "<u4" if len(row["places"]) == 4 * total else "<u8")
        self.postings: dict[int, np.ndarray] = {}
        self.counts = np.zeros(len(phrases.vocabulary) + 1, np.int64)
        for n, word in enumerate(row["words"].split(b" ") if total else []):
            number = phrases.vocabulary.get(word)
            if number is not None:
                found = places[ends[n - 1] if n else 0:ends[n]].astype(np.int64)
                self.postings[number], self.counts[number] = found, len(found)
        self.counts[-1] = np.iinfo(np.int64).max  # beyond a short window's end
        self.doc_starts = np.concatenate(([0], np.cumsum(np.array(row["n_words"], np.int64) + 1)))

    def exact(self, window: np.ndarray) -> np.ndarray:
        """Places where the window starts."""
        length = int((window >= 0).sum())
        rarest_first = np.argsort(self.counts[window[:length]], kind="stable")
        starts = None
        for offset in rarest_first:
            places = self.postings[int(window[offset])]
            if starts is None:
                starts = places - offset
            else:
                at = np.minimum(np.searchsorted(places, starts + offset), len(places) - 1)
                starts = starts[places[at] == starts + offset]
            if not len(starts):
                break
        return starts

    def near(self, window: np.ndarray, reach: int) -> np.ndarray:
        """Places of the rarest word with every other word at most ``reach`` places off,
        in the same document and any order."""
        terms = np.unique(window[window >= 0])
        terms = terms[np.argsort(self.counts[terms], kind="stable")]
        centres = self.postings[int(terms[0])]
        for term in terms[1:]:
            doc = np.searchsorted(self.doc_starts, centres, side="right")
            low = np.maximum(centres - reach, self.doc_starts[doc - 1])
            high = np.minimum(centres + reach, self.doc_starts[doc] - 1)
            places = self.postings[int(term)]
            at = np.searchsorted(places, low)
            centres = centres[(at < len(places)) & (places[np.minimum(at, len(places) - 1)] <= high)]
            if not len(centres):
                break
        return centres


def _search_segment(row: dict, phrases: _Phrases, reach: int) -> Iterator[dict]:
    segment = _Segment(row, phrases)
    spans: dict[int, list] = {}
    items: dict[int, set[str]] = {}
    close: dict[int, set[str]] = {}
    possible = np.flatnonzero(segment.counts[phrases.windows].min(axis=1, initial=1) > 0)
    for n in possible:
        window, item = phrases.windows[n], phrases.items[phrases.item_of[n]]
        length = int((window >= 0).sum())
        starts = segment.exact(window)
        docs = np.searchsorted(segment.doc_starts, starts, side="right") - 1
        for doc, start in zip(docs.tolist(), (starts - segment.doc_starts[docs]).tolist()):
            spans.setdefault(doc, []).append((start, start + length))
            if item is not None:
                items.setdefault(doc, set()).add(item)
        if item is None:
            continue
        for doc in np.unique(np.searchsorted(segment.doc_starts, segment.near(window, reach), side="right") - 1):
            close.setdefault(int(doc), set()).add(item)
    for doc, (doc_id, n_words) in enumerate(zip(row["doc_ids"], row["n_words"])):
        yield {"segment": row["segment"], "place": doc, "doc_id": doc_id, "n_words": n_words,
               "spans": [{"first": a, "last": b} for a, b in _merged(spans.get(doc, []))],
               "items": sorted(items.get(doc, ())), "near_items": sorted(close.get(doc, ()))}


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(last, merged[-1][1])
        else:
            merged.append([first, last])
    return merged


_MATCHES = pa.schema([("segment", pa.string()), ("place", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
                      ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                      ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))])


def search(index: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, reach: int = REACH) -> DataFrame:
    """One row per indexed document with what it shares with the benchmark.

    ``spans`` are the stretches of words, first to last exclusive, covered by any window of
    ``width`` successive words of an item (an item of fewer words is one window); ``items``
    are the ids of those items as text; ``near_items`` also count items of which a window's
    words all stand near each other.  Items without an id count for ``spans`` only.  The
    benchmark is searched for in blocks of bounded size, one pass over the stored index for each.
    """
    spark = index.sparkSession
    passes = [_search_block(spark, index, phrases, reach) for phrases in _blocks(benchmark, width)]
    found = passes[0]
    for other in passes[1:]:
        found = found.unionByName(other)
    if len(passes) > 1:
        together = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")]
        found = found.groupBy("segment", "place").agg(F.first("doc_id").alias("doc_id"),
                                                      F.first("n_words").alias("n_words"), *together)
    return found


def _search_block(spark: SparkSession, index: DataFrame, phrases: _Phrases, reach: int) -> DataFrame:
    shared = spark.sparkContext.broadcast(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(_search_segment(row, shared.value, reach)), _MATCHES)

    return map_batches(index, run, "segment string, place long, doc_id long, n_words long, "
                       "spans array<struct<first: long, last: long>>, items array<string>, near_items array<string>",
                       rows=1)


def contamination(matches: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near_items)``."""
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto"))
    hit = F.aggregate(F.array_sort("spans"), start, lambda done, span: F.struct(
        (done["hit"] + F.greatest(F.lit(0), span["last"] - F.greatest(span["first"], done["upto"]))).alias("hit"),
        F.greatest(done["upto"], span["last"]).alias("upto")), lambda done: done["hit"])
    items = F.array_sort(F.array_distinct("items"))
    return matches.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                          F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                          (F.size("spans") > 0).alias("contaminated"),
                          F.size(F.array_distinct("near_items")).cast("long").alias("n_near_items"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) without rows that hold a window of a
    benchmark item.  The index is written to ``folder``."""
    row = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    build_index(docs.select(row.alias("doc_id"), "text")).write.parquet(folder)
    matches = search(docs.sparkSession.read.parquet(folder), benchmark)
    leaking = matches.filter(F.size("spans") > 0).select(F.col("doc_id").alias("row")).distinct()
    return docs.select(row.alias("row"), F.struct("*").alias("doc")).join(leaking, "row", "left_anti").select("doc.*")
