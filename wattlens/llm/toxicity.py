"""Toxicity of whole texts, from a string-kernel support vector machine over their words.

The kernel compares words by the letter triples they share.  The letters of a triple need
not be neighbours: each letter between them scales it down.  So an insult with letters put
in or left out, or with an unseen ending, stays close to the insult.  Marks and spaces put
between the letters are dropped before comparing.

A label says that a text is toxic, not where.  Training therefore takes as positive
examples the words that set toxic texts apart, as negative ones words of clean texts, and
then adds the words of clean texts that the first machine mistakes.

Some insults are made of ordinary words.  Toxic texts without a telling word are therefore
searched for telling stretches of two and three words, and where there are any, a second
machine learns them in the same way.  A text is as toxic as its most toxic word or stretch,
put on a scale of probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from wattlens.llm.batches import map_batches
from wattlens.llm.labelled import class_share, fit_line, held_out, training_sample
from wattlens.session import checkpoint_root

TEXTS_PER_CLASS = 5_000      # labelled texts to learn from, at most, of each class
LANDMARKS = 640
EXAMPLES = 6_000             # words or stretches of each class to learn from, at most
DISGUISED = 100              # telling words also learnt with letters put in, the most telling first
_DECAY = 0.5                 # for each letter between those of a triple
_STEPS = [(1, 1), (1, 2), (2, 1), (1, 3), (2, 2), (3, 1)]
_LETTERS = 64                # letter codes; 0 is no letter, 1 a word's edge
_LEAST_SURPRISE = 5.0        # standard deviations by which a telling word is off
_MAX_WORDS = 200_000         # scores kept in a worker's memory
_STRETCH = 3                 # words in a stretch, at most
_LEAST_TEXTS = 3             # toxic texts that hold a telling stretch, at least


def _letter_codes() -> np.ndarray:
    """Codes of the characters up to U+FFFF: a-z have their own, other letters share."""
    codes = np.zeros(1 << 16, np.uint8)
    for n in range(1 << 16):
        letter = chr(n)
        if "a" <= letter <= "z":
            codes[n] = 2 + n - ord("a")
        elif letter.isalpha():
            codes[n] = 28 + n % (_LETTERS - 28)
    return codes


_CODES = _letter_codes()


def _triples(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """``(word number, triple, weight)`` of every triple in each word, by its steps.

    Every word is framed by an edge on both sides.
    """
    points = np.frombuffer("\0".join(words).encode("utf-32-le", "replace"), "<u4")
    word = np.cumsum(points == 0)
    edge = points == 0
    letters = np.where(points < len(_CODES), _CODES[np.minimum(points, len(_CODES) - 1)], 28)
    letters[edge] = 1
    keep = letters > 0
    letters, word, edge = letters[keep].astype(np.int32), word[keep], edge[keep]
    # An edge between two words ends one and starts the next, so it stands twice.
    twice = np.where(edge, 2, 1)
    word = np.repeat(word, twice)
    letters = np.repeat(letters, twice)
    first_of_pair = np.flatnonzero(np.repeat(edge, twice))[::2]
    word[first_of_pair] -= 1
    letters = np.concatenate(([1], letters, [1]))
    word = np.concatenate(([0], word, [len(words) - 1]))
    for one, two in _STEPS:
        span = one + two
        if len(letters) > span:
            same = word[span:] == word[:-span]
            code = (letters[:-span] * _LETTERS + letters[one:len(letters) - two]) * _LETTERS + letters[span:]
            yield word[:-span][same], code[same], _DECAY ** (span - 2)


def _norms(words: list[str]) -> np.ndarray:
    """Length of each word's triple vector, as if no triple came twice."""
    total = np.zeros(len(words))
    for word, _, weight in _triples(words):
        total += weight ** 2 * np.bincount(word, minlength=len(words))
    return np.sqrt(np.maximum(total, 1e-9))


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Similarity of each word to each landmark."""
    parts = list(_triples(landmarks))
    codes = np.unique(np.concatenate([code for _, code, _ in parts]))
    vectors = np.zeros((len(codes) + 1, len(landmarks)), np.float32)
    for word, code, weight in parts:
        np.add.at(vectors, (np.searchsorted(codes, code), word), weight)
    vectors /= _norms(landmarks)
    result = np.zeros((len(words), len(landmarks)), np.float32)
    for lo in range(0, len(words), 2_000):
        block = words[lo:lo + 2_000]
        for word, code, weight in _triples(block):
            at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            known = codes[at] == code
            np.add.at(result[lo:lo + 2_000], word[known], weight * vectors[at[known]])
        result[lo:lo + 2_000] /= _norms(block)[:, None]
    return result


def _support_vector_weights(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """A linear machine with squared hinge loss; the last weight is the offset."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    weights = np.zeros(x.shape[1])
    inside = None
    for _ in range(30):
        violating = y * (x @ weights) < 1
        if inside is not None and (violating == inside).all():
            break
        inside = violating
        active = x[inside] * importance[inside, None]
        weights = np.linalg.solve(active.T @ x[inside] + ridge * np.eye(x.shape[1]), active.T @ y[inside])
    return weights


@dataclass
class ToxicityModel:
    """Weights of letter triples, and the line from a text's margin to a probability.

    ``stretches`` is the machine for stretches of words, if there is one.
    """

    weights: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0
    stretches: ToxicityModel | None = None

    def margins(self, words: list[str]) -> np.ndarray:
        """The machine's margin for each word: as near to the toxic side as it is large."""
        total = np.zeros(len(words))
        if not words:
            return total
        for word, code, weight in _triples(words):
            total += weight * np.bincount(word, self.weights[code], minlength=len(words))
        return total / _norms(words) + self.offset

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


class _TextScorer:
    """Finds the most toxic word or stretch of whole texts; remembers words."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.known: dict[str, float] = {}

    def top(self, texts: list[str]) -> Iterator[tuple[float, str]]:
        """Margin and word or stretch; a text without words has the margin of an empty word."""
        if len(self.known) > _MAX_WORDS:
            self.known.clear()
        cut = [_words(text) for text in texts]
        new = list(set().union(*cut).difference(self.known))
        for lo in range(0, len(new), 50_000):
            block = new[lo:lo + 50_000]
            self.known.update(zip(block, self.model.margins(block).tolist()))
        find = self.known.__getitem__
        best = ((find(word), word) for word in (max(words, key=find) for words in cut))
        if not self.model.stretches:
            return best
        return (max(found, top_stretch(text, self.model.stretches)) for found, text in zip(best, texts))


def _stretches(words: list[str]) -> list[str]:
    """Every two to three words that follow each other."""
    return [" ".join(words[n:n + size]) for size in range(2, _STRETCH + 1) for n in range(len(words) - size + 1)]


def top_stretch(text: str, machine: ToxicityModel) -> tuple[float, str]:
    """The most toxic stretch of a whole text and its margin; a text of one word has none."""
    words, best = text.lower().split(), (-np.inf, "")
    for lo in range(0, len(words) - 1, 20_000):  # blocks overlap, so that no stretch is cut
        block = _stretches(words[lo:lo + 20_000 + _STRETCH - 1])
        margins = machine.margins(block)
        at = int(margins.argmax())
        best = max(best, (float(margins[at]), block[at]))
    return best


def _words(text: str) -> list[str]:
    """Words, and letters standing alone one after the other joined to one more word."""
    words = text.lower().split() or [""]
    alone = [n for n, word in enumerate(words) if len(word) == 1]
    if len(alone) > 2:
        breaks = [0, *(i for i in range(1, len(alone)) if alone[i] != alone[i - 1] + 1), len(alone)]
        words += ["".join(words[n] for n in alone[lo:hi]) for lo, hi in zip(breaks, breaks[1:]) if hi - lo > 2]
    return words


def _surprise(toxic: int, clean: int) -> Column:
    """By how many standard deviations a unit in ``t`` toxic and ``c`` clean texts is off."""
    share = (F.col("t") + F.col("c")) / (toxic + clean)
    return (F.col("t") / toxic - F.col("c") / clean) / F.sqrt(share * (1.0 + 1e-9 - share) * (1 / toxic + 1 / clean))


def _most_telling(counts: DataFrame, toxic: int, clean: int, least: int, most: int) -> tuple[list[str], np.ndarray]:
    """The units that set toxic texts apart, and the number of toxic texts with each."""
    found = (counts.filter(F.col("t") >= least).withColumn("surprise", _surprise(toxic, clean))
             .filter(F.col("surprise") > _LEAST_SURPRISE).filter(F.col("c") * toxic * 10 < F.col("t") * clean)
             .orderBy(F.desc("surprise"), "unit").limit(most).collect())
    return [r.unit for r in found], np.array([r.t for r in found], float)


def _telling_words(sample: DataFrame, toxic: int, clean: int, most: int) -> tuple[list[str], np.ndarray, list[str]]:
    """Words that set toxic texts apart with the number of texts, and words of clean texts."""
    letters = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\s]+", "")), r"\s+")
    counts = (sample.select("label", F.explode(F.array_distinct(letters)).alias("unit")).filter("unit <> ''")
              .groupBy("unit").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))).cache()
    apart, seen = _most_telling(counts, toxic, clean, 2, most)
    ordinary = counts.filter("c > 0").orderBy(F.xxhash64("unit"), "unit").limit(most).collect()
    counts.unpersist()
    return apart, seen, [r.unit for r in ordinary]


def _distinct_stretches(texts: DataFrame) -> DataFrame:
    """Each text's different stretches, as ``unit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(sorted({*_stretches(text.lower().split())}), pa.string())], ["unit"])

    return map_batches(texts.select("text"), run, "unit string")


def _telling_stretches(sample: DataFrame, toxic: int, clean: int, most: int,
                       words: ToxicityModel | None) -> tuple[list[str], np.ndarray, list[str]]:
    """The same for stretches of words, looked for in toxic texts that ``words`` finds clean."""
    missed = sample.filter("label = 1")
    if words:
        missed = top_words(missed.select("label", F.col("text").alias("kept"), "text"), words).filter("margin < 0").select(
            F.col("kept").alias("text"))
    often = (_distinct_stretches(missed).groupBy("unit").agg(F.count("*").alias("t")).filter(F.col("t") >= _LEAST_TEXTS)
             .orderBy(F.desc("t"), "unit").limit(10 * most).cache())
    if often.isEmpty():
        return [], np.zeros(0), []
    clean_texts = sample.filter("label = 0")
    # At most ten times ``most`` short stretches.
    held = _distinct_stretches(clean_texts).join(F.broadcast(often.select("unit")), "unit").groupBy("unit").agg(F.count("*").alias("c"))
    apart, seen = _most_telling(often.join(held, "unit", "left").fillna(0, ["c"]), toxic, clean, _LEAST_TEXTS, most)
    often.unpersist()
    ordinary = _distinct_stretches(clean_texts).orderBy(F.xxhash64("unit"), "unit").limit(most).collect() if apart else []
    return apart, seen, list(dict.fromkeys(r.unit for r in ordinary))


def _disguised(word: str) -> list[str]:
    """``word`` with a letter put in at each place inside it: the one before, or an x."""
    return [word[:n] + letter + word[n:] for n in range(1, len(word)) for letter in (word[n - 1], "x")]


def _fit(apart: list[str], seen: np.ndarray, ordinary: list[str], disguised: int) -> ToxicityModel:
    landmarks = list(dict.fromkeys([*apart[:LANDMARKS // 2], *ordinary[-(LANDMARKS - len(apart[:LANDMARKS // 2])):]]))
    own = _kernel(landmarks, landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    kept = values > 1e-4 * values[-1]
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    variants = [(v, n / (2 * len(word))) for word, n in zip(apart[:disguised], seen) for v in _disguised(word)]
    apart, seen = [*apart, *(v for v, _ in variants)], np.append(seen, [n for _, n in variants])
    features = _kernel([*apart, *ordinary], landmarks) @ to_features
    target = np.concatenate((np.ones(len(apart)), -np.ones(len(ordinary))))
    importance = np.concatenate((seen / seen.sum(), np.full(len(ordinary), 1 / len(ordinary)))) * len(ordinary)
    weights = _support_vector_weights(features, target, importance)
    # The machine is linear in the landmarks' triples, so one table of triples holds it all.
    table = np.zeros(_LETTERS ** 3)
    by_landmark = to_features @ weights[:-1] / _norms(landmarks)
    for word, code, weight in _triples(landmarks):
        np.add.at(table, code, weight * by_landmark[word])
    return ToxicityModel(table.astype(np.float32), float(weights[-1]))


def _learn(sample: DataFrame, apart: list[str], seen: np.ndarray, ordinary: list[str], examples: int, disguised: int,
           stretches: bool = False) -> ToxicityModel:
    """A machine that has also seen the units of clean texts which earlier ones mistook."""
    model = _fit(apart, seen, ordinary, disguised)
    for _ in range(2):
        clean = sample.filter("label = 0").select("text")
        tops = top_words(clean, model, stretches).collect()
        known = {*ordinary, *apart}
        mistaken = sorted({(-r.margin, r.word) for r in tops if r.word not in known})
        ordinary = [word for _, word in mistaken[:examples]] + ordinary
        model = _fit(apart, seen, ordinary, disguised)
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS,
                   examples: int = EXAMPLES, disguised: int = DISGUISED) -> ToxicityModel:
    """Learn from at most ``texts_per_class`` labelled texts of each class.

    Of these, at most ``examples`` words, and as many stretches, of each class are learnt, and
    the ``disguised`` most telling ones also with letters put in.  Only these lists and one
    number per sampled text reach the driver.  Without texts of both classes, or without words
    or stretches that tell them apart, every text gets the share of toxic labels as its
    probability.
    """
    checkpoint_root(docs.sparkSession)
    share = class_share(labels, "toxic")
    sample = training_sample(docs, labels, "toxic", texts_per_class).checkpoint()
    totals = dict(sample.groupBy("label").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    unknown = ToxicityModel(np.zeros(_LETTERS ** 3, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    if not toxic or not clean:
        return unknown
    apart, seen, ordinary = _telling_words(sample, toxic, clean, examples)
    words = _learn(sample, apart, seen, ordinary, examples, disguised) if apart and ordinary else None
    apart, seen, ordinary = _telling_stretches(sample, toxic, clean, examples, words)
    stretches = _learn(sample, apart, seen, ordinary, examples, disguised, True) if apart and ordinary else None
    if not words and not stretches:
        return unknown
    model = words or ToxicityModel(unknown.weights, -1.0)
    model.stretches = stretches
    tops = top_words(sample.select("label", "text"), model).collect()
    model.slope, model.shift = fit_line(np.array([r.margin for r in tops]), np.array([r.label for r in tops]), share)
    return model


def top_words(texts: DataFrame, model: ToxicityModel, stretches: bool = False) -> DataFrame:
    """``texts`` with ``margin`` and ``word`` of each text's most toxic word or stretch in place
    of the last column, which holds the text.  With ``stretches``, ``model`` is a machine for
    these alone."""
    *kept, text = texts.schema.fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _TextScorer(model)
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = [t or "" for t in batch.column(len(kept)).to_pylist()]
            margins, words = zip(*(top_stretch(t, model) for t in whole) if stretches else scorer.top(whole))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(margins), pa.array(words, pa.string())],
                                             [*(f.name for f in kept), "margin", "word"])

    schema = T.StructType([*kept, T.StructField("margin", T.DoubleType()), T.StructField("word", T.StringType())])
    return map_batches(texts, run, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    Only the text decides the score; null and blank texts score as a text of one empty
    word.  Repeated rows are scored each, and other columns are ignored.
    """
    line = F.lit(model.slope) * F.col("margin") + F.lit(model.shift)
    return (top_words(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), (1 / (1 + F.exp(-line))).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` (``text`` and any others) without the rows scored at ``threshold`` or more."""
    line = F.lit(model.slope) * F.col("margin") + F.lit(model.shift)
    scored = top_words(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(1 / (1 + F.exp(-line)) < threshold).select("row.*")
