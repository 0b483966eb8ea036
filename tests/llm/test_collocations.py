"""Collocations against a plain count, on small texts made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlens.llm import collocations as module
from wattlens.llm.collocations import collocations

DOCS = "doc_id long, lang string, text string, phrase string, total string"  # the last two: columns nobody needs


def plain(docs, min_count, max_words, top):
    words, counts = Counter(), defaultdict(Counter)
    for _, lang, text, *_ in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            row = re.findall(r"[^ \t]+", piece)
            words[lang] += len(row)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(row[i:i + size]) for i in range(len(row) - size + 1))
    result = []
    for lang, found in counts.items():
        n, often = words[lang], {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for phrase, a in often.items():
            inside = any(len(q) > len(phrase) and b >= a and any(q[i:i + len(phrase)] == phrase for i in range(len(q)))
                         for q, b in often.items())
            if not inside:
                score, _, l, r = min((1000 * a * n // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]])
                                     for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(result)


@pytest.mark.parametrize("shard_bytes", [1 << 30, 2_000, 1])
def test_equal_to_a_plain_count(spark, shard_bytes):
    rng = random.Random(1)
    words = ["The", "a", "É", "été", "x y", "b", "c'", "d", "\U0001f600"] + [f"w{i}" for i in range(20)]
    set_phrases = ["per capita income", "a a a", "New York stock exchange index", "New York"]
    docs = []
    for i in range(150):
        parts = [rng.choice(words) if rng.random() < 0.8 else rng.choice(set_phrases) for _ in range(rng.choice([0, 3, 40]))]
        docs.append((i, rng.choice(["en", "en", None, "und", "fr"]), "".join(p + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", "\r\n"]) for p in parts), "p", "t"))
    docs += [docs[5], (900, "en", None, None, None), (901, "xx", None, None, None), (902, "en", " ...\n", None, None), (903, "fr", "per capita income " * 400, None, None)]
    got = collocations(spark.createDataFrame(docs, DOCS).repartition(4), min_count=12, top=15, shard_bytes=shard_bytes).collect()
    assert sorted(map(tuple, got)) == plain(docs, 12, 5, 15)
    assert {r.lang for r in got} == {"en", "fr", "und"}


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_partial_counts_do_not_grow_with_the_shards(spark):
    tasks = 2 * spark.sparkContext.defaultParallelism
    texts = spark.range(0, 40 * tasks, 1, 4 * tasks).select(F.lit("en").alias("lang"), F.lit("new york stock").alias("text"))
    every = np.full(1 << module.MARK_BITS - 6, -1, np.int64).view(np.uint64)
    counts = module._counted(texts, every, 2, shard_bytes=1).groupBy("phrase").agg(F.count("*").alias("parts"), F.sum("n").alias("n"))
    assert {r.phrase: r.n // (40 * tasks) for r in counts.collect()} == {"": 3, "new": 1, "york": 1, "stock": 1, "new york": 1, "york stock": 1}
    assert counts.agg(F.max("parts")).first()[0] <= tasks
