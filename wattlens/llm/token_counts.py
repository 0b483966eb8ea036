"""Token counts of whole texts, by merging byte pairs in numpy arrays.

The vocabulary file's merge ranks drive the count: all words not seen before lie end to
end in one array, and each pass applies to every word its lowest-ranked pair at once.
What remains of a word when no pair has a rank is its number of tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from wattlens.llm.batches import map_batches
from wattlens.llm.pieces import PieceMemory

# How byte-level vocabularies split text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_UNRANKED = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file: printable Latin-1
    characters stand for themselves, the rest for characters from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the vocabulary file's own library does, special strings included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.specials = [t["content"] for t in spec.get("added_tokens", [])]
        self.byte_ids = np.array([vocab[c] for c in _byte_letters()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.first_ranks = self._find(np.add.outer(self.byte_ids * self.width, self.byte_ids))
        self.memory = PieceMemory(self._after_space, self._any_text, self.specials)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _UNRANKED)

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of symbols left of each word; ``data`` holds the words' bytes in a
        row and ``sizes`` how many bytes (one at least) each has."""
        counts = sizes.copy()
        word = np.repeat(np.arange(len(sizes)), sizes)
        ranks = np.full(len(data), _UNRANKED, np.int32)
        ranks[:-1] = self.first_ranks[data[:-1], data[1:]]
        ranks[:-1][word[1:] != word[:-1]] = _UNRANKED
        symbols = self.byte_ids[data]
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(ranks, starts)
            open_words = lowest != _UNRANKED
            if not open_words.all():
                keep = np.repeat(open_words, sizes)
                symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
                lowest, sizes = lowest[open_words], sizes[open_words]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # Of overlapping pairs (a run of one symbol) every other one merges.
            run = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (ranks[at[1:]] != ranks[at[:-1]]))))
            nth = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[nth % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            np.subtract.at(counts, word[at], 1)
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
            ranks = np.full(len(symbols), _UNRANKED, np.int32)
            ranks[:-1] = self._find(symbols[:-1] * self.width + symbols[1:])
            ranks[:-1][word[1:] != word[:-1]] = _UNRANKED
        return counts

    def _count_words(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros(0, np.int64)
        encoded = "".join(words).encode("utf-8", "replace")
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        if sizes.sum() != len(encoded):
            sizes = np.array([len(w.encode("utf-8", "replace")) for w in words], np.int64)
        return self.merge(np.frombuffer(encoded, np.uint8), sizes)

    def _cut(self, piece: str) -> tuple[int, list[str]]:
        """Special strings (one token each) in a piece, and the words around them."""
        parts, specials = [piece], 0
        for special in self.specials:
            cut = [p.split(special) for p in parts]
            specials += sum(len(p) - 1 for p in cut)
            parts = [x for p in cut for x in p]
        return specials, [w for p in parts for w in WORDS.findall(p)]

    def _after_space(self, pieces: list[str]) -> list[int]:
        """Counts of pieces that can be cut into words in one go."""
        words = WORDS.findall(" " + " ".join(pieces))
        total = np.concatenate(([0], np.cumsum(self._count_words(words))))
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        piece_ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1)
        return np.diff(total[np.searchsorted(word_ends, piece_ends) + 1], prepend=0).tolist()

    def _any_text(self, texts: list[str]) -> list[int]:
        """Counts of texts that may hold special strings or nothing at all."""
        cut = [self._cut(text) for text in texts]
        words = [w for _, found in cut for w in found]
        total = np.concatenate(([0], np.cumsum(self._count_words(words))))
        upto = total[np.cumsum([len(found) for _, found in cut], dtype=np.int64)]
        return (np.diff(upto, prepend=0) + [specials for specials, _ in cut]).tolist() if cut else []

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a null or empty text has none."""
        return [first + sum(others) for first, others in self.memory.values(texts)]


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, vocabulary: str = "byte_bpe_50k.json", limit: int = 512,
                 folder: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row, of the whole text.

    Null and empty texts have no bytes and no tokens; repeated rows are counted each.
    The vocabulary file must lie in ``folder`` on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary_file(vocabulary, folder))
        for batch in batches:
            counts = counter.count(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_column).alias("doc_id"),
                        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
                        F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return (map_batches(texts, run, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
