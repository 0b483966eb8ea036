"""Near copies by SimHash fingerprints, found by meeting in the middle.

Two fingerprints that differ in at most three bits have a common value one bit from the
one and at most two bits from the other.  So each fingerprint emits the values around it
out to half the radius, one shuffle brings equal values together, and whoever meets there
is linked; nothing compares all pairs.

Emitting the full ball for every document would write thousands of rows each, so a first
and much cheaper meeting narrows the field.  It hides one quarter of the bits at a time:
for some quarter, at most two of the three differing bits stay visible, and balls of one
bit around the visible part meet.  Only fingerprints that met another one there take part
in the exact meeting.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from wattlens.llm.batches import map_batches
from wattlens.operators.components import connected_components
from wattlens.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_HASH_BLOCK = 1 << 16
_QUARTER = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, each counted as often as it occurs.

    ASCII letters are lower-cased and words are runs of anything but ASCII white space.
    A text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    ends = ends[width - 1:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for lo in range(0, len(starts), _HASH_BLOCK):
        spans = zip(starts[lo:lo + _HASH_BLOCK], ends[lo:lo + _HASH_BLOCK])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64 if len(bits) > 255 else np.uint8)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def text_hash(text_column: str) -> Column:
    """Tells rows with the same id apart by their texts."""
    return F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, text_hash, bits)`` for every row; ``bits`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], "<u8")
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(values.view(np.int64))],
                                             ["id", "text_hash", "bits"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), text_hash(text_column).alias("text_hash"),
                        F.col(text_column).alias("text"))
    return map_batches(texts, run, "id long, text_hash long, bits long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _bit_patterns(positions: list[int], most: int) -> list[int]:
    return [sum(1 << p for p in chosen) for n in range(most + 1) for chosen in combinations(positions, n)]


def _masked_balls() -> Column:
    """For each hidden quarter: the mask to keep, and the flips of at most one kept bit.

    The quarter's number is written into the hidden bits, so one long tells all.
    """
    rows = []
    for quarter in range(64 // _QUARTER):
        hidden = range(quarter * _QUARTER, (quarter + 1) * _QUARTER)
        keep = (1 << 64) - 1 - sum(1 << p for p in hidden)
        kept = [p for p in range(64) if p not in hidden]
        rows += [(_signed(keep), _signed(flip | (quarter + 1) << hidden[0])) for flip in _bit_patterns(kept, 1)]
    return F.array(*[F.struct(F.lit(m).alias("keep"), F.lit(x).alias("flip")) for m, x in rows])


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (key, bits): fingerprints that share a key with another one."""
    last_key = last_bits = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, bits = (batch.column(i).to_numpy() for i in range(2))
        same = (key[1:] == key[:-1]) & (bits[1:] != bits[:-1])
        found = np.zeros(len(key), bool)
        found[1:] |= same
        found[:-1] |= same
        met = [bits[found]]
        if last_key == key[0] and last_bits != bits[0]:
            met.append(np.array([last_bits, bits[0]], np.int64))
        last_key, last_bits = key[-1], bits[-1]
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(met)))], ["bits"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (key, away, bits): link everyone at a key to its first member.

    Members at most one bit away are within two bits of each other, and members two bits
    away are within three of those.  Where the first member is two bits away nobody is
    closer, and the key links no one.
    """
    key_now = centre = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, away, bits = (batch.column(i).to_numpy() for i in range(3))
        first = np.concatenate(([key_now is None or key[0] != key_now], key[1:] != key[:-1]))
        start = np.maximum.accumulate(np.where(first, np.arange(len(key)), -1))
        centres, near = bits[start], away[start] <= 1
        carried = start < 0
        if carried.any():
            centres[carried], near[carried] = centre if centre is not None else 0, centre is not None
        linked = near & (centres != bits)
        key_now, centre = key[-1], (centres[-1] if near[-1] else None)
        yield pa.RecordBatch.from_arrays([pa.array(bits[linked]), pa.array(centres[linked])], ["src", "dst"])


def near_links(bits: DataFrame) -> DataFrame:
    """``(src, dst)`` links whose components are those of "differ in at most three bits".

    ``bits`` holds distinct fingerprints.  Every returned pair is within the radius, and
    pairs that are not returned are joined through others that are.
    """
    spread = (bits.select("bits", F.inline(_masked_balls()))
              .select((F.col("bits").bitwiseAND(F.col("keep"))).bitwiseXOR(F.col("flip")).alias("key"), "bits"))
    met = map_batches(spread.repartition("key").sortWithinPartitions("key", "bits"), _met, "bits long",
                      rows=1 << 16).distinct()
    # Fingerprints three bits apart have unlike parity: it is enough that the odd ones go
    # out to two bits and the even ones to one.
    flips = [[(_signed(x), bin(x).count("1")) for x in _bit_patterns(list(range(64)), most)] for most in (1, 2)]
    even, odd = (F.lit(np.array([x for x, _ in ball], np.int64)) for ball in flips)
    parity = F.bit_count("bits") % 2
    ball = (met.select("bits", F.explode(F.when(parity == 0, even).otherwise(odd)).alias("flip"))
            .select(F.col("bits").bitwiseXOR(F.col("flip")).alias("key"),
                    F.bit_count("flip").alias("away"), "bits"))
    return map_batches(ball.repartition("key").sortWithinPartitions("key", "away", "bits"), _links,
                       "src long, dst long", rows=1 << 16).distinct()


def _components(marked: DataFrame) -> DataFrame:
    """``(bits, component, component_id)`` of distinct fingerprints."""
    smallest = marked.groupBy("bits").agg(F.min("id").alias("low")).checkpoint()
    groups = connected_components(near_links(smallest.select("bits")))
    labelled = smallest.join(groups, smallest.bits == groups.node, "left").select(
        "bits", "low", F.coalesce("component", "bits").alias("component"))
    lowest = labelled.groupBy("component").agg(F.min("low").alias("component_id"))
    return labelled.join(lowest, "component").select("bits", "component", "component_id")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most three bits are linked, and the
    component is the smallest id reachable over links.  Null, empty and blank texts have
    fingerprint zero and link like any other.  Repeated rows are kept; a component has a
    null id only if all its rows have.  Other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    return marked.join(_components(marked), "bits").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) with one row of each component: that
    with the smallest id, null last."""
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words=shingle_words).checkpoint()
    rank = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    stay = (marked.join(_components(marked), "bits").groupBy("component").agg(F.min(rank).alias("stay"))
            .select(F.col("stay.id").alias("id"), F.col("stay.text_hash").alias("text_hash")))
    # Rows travel as one column, so that no column of theirs can clash with those here.
    hashed = docs.select("doc_id", text_hash("text").alias("text_hash"), F.struct("*").alias("row"))
    found = hashed["doc_id"].eqNullSafe(stay["id"]) & (hashed["text_hash"] == stay["text_hash"])
    once = F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy(F.lit(1)))
    return (hashed.join(stay, found, "left_semi").withColumn("nth", once).filter("nth = 1")
            .select("row.*"))
