"""Near copies by shingle sets against all pairs, on small texts made up here."""

import random
import re

import numpy as np

from wattlens.llm import minhash

DOCS = "doc_id long, text string, class string, key string"  # the last two: columns nobody needs


def plain(docs, percent=85):
    sets = []
    for _, text, *_ in docs:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(docs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[root(i)] = root(j)
    result = []
    for i, (doc_id, *_) in enumerate(docs):
        ids = [d[0] for j, d in enumerate(docs) if root(j) == root(i) and d[0] is not None]
        low = doc_id if not sets[i] else min(ids, default=None)
        result.append((doc_id, len(sets[i]), low, doc_id is not None and doc_id == low))
    return result


def test_equal_to_all_pairs(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdÉ") for _ in range(rng.randint(2, 6)))
    docs = []
    for _ in range(25):  # chains: each text changes the one before, so ends of a chain differ
        words = [word() for _ in range(rng.choice([6, 40, 200]))]
        for _ in range(rng.randint(1, 9)):
            docs.append(" ".join(words))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = word()
    hub = [word() for _ in range(120)]  # copies of one text that are more unlike each other than it
    for _ in range(40):
        docs.append(" ".join(hub[:rng.randrange(100)] + [word()] + hub[rng.randrange(100):]))
        docs.append(" ".join(w if rng.random() > 0.012 else word() for w in hub))
    docs += [docs[0], docs[0].upper(), "one two", "One  two ", "one two three four five", "", " \n", None, None, "x" * 9000]
    rng.shuffle(docs)
    rows = [(i if i % 31 else None, text, "c", "k") for i, text in enumerate(docs)]
    rows += [rows[3], rows[3]]
    got = minhash.near_copies(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain(rows), key=str)


def test_a_pair_held_against_each_other_is_settled(spark, monkeypatch):
    rng = random.Random(8)
    docs = []
    for i in range(40):  # pairs at about 80 %: nearly all meet, none is linked, and no third text is near
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(200)]
        docs += [(2 * i, " ".join(words), "c", "k"), (2 * i + 1, " ".join(words[:-22] + [f"x{i} {k}" for k in range(11)]), "c", "k")]
    compared, rare = [], minhash._rare_shingles
    monkeypatch.setattr(minhash, "_rare_shingles", lambda texts, percent: compared.append(texts.count()) or rare(texts, percent))
    got = minhash.near_copies(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain(docs), key=str)
    assert all(r.kept for r in got) and compared == [0]


def test_only_wanted_texts_are_read_again(spark):
    hashed = spark.range(20_000).selectExpr("id", "concat('text ', id) AS text", "xxhash64(concat('text ', id)) AS text_hash")
    wanted = hashed.filter("id % 100 = 0").selectExpr("text_hash AS wanted_hash")
    ids = {r.id for r in minhash._perhaps(hashed, wanted).collect()}
    assert ids >= set(range(0, 20_000, 100)) and len(ids) < 220


def test_signatures_estimate_the_share(spark):
    rng = np.random.default_rng(4)
    keys = rng.integers(0, 1 << 63, 3000, np.uint64)
    for shared in (300, 1500, 2700):
        a, b = keys[:shared + (3000 - shared) // 2], np.concatenate([keys[:shared], keys[shared + (3000 - shared) // 2:]])
        same = np.mean(minhash.signature(a, 2000) == minhash.signature(b, 2000))
        assert abs(same - shared / 3000) < 0.05


def test_no_rows(spark):
    assert minhash.near_copies(spark.createDataFrame([], DOCS)).count() == 0
