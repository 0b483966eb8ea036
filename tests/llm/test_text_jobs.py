"""The text jobs against plain versions of their definitions, on small rows made up here."""

import base64
import hashlib
import io
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from wattlens.llm import mixing, page_text, phrase_index, quality, simhash, token_counts, token_files, top_k, toxicity, warc

DOCS = "doc_id long, text string, source string, chunk string"  # chunk: a column nobody needs


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return f"file://{tmp_path_factory.mktemp('text')}"


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return token_counts.vocabulary_file("byte_bpe_50k.json")


def made_up_docs(seed=3, n=60):
    """Random words, with copies, near copies, empty, null and very long texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["", "é", "ß"]) + "".join(rng.choice("abcdeMNO") for _ in range(rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rng.choice([1, 2, 5, 300]))) for _ in range(n)]
    texts += [texts[3], texts[5] + " end", "  two  spaces \n\n end ", "", None, " ", "x" * 5000, "<|endoftext|> a<|endoftext|>"]
    return [(i, t, rng.choice(["a", "b", "B", None]), "c") for i, t in enumerate(texts)]


def test_warc_round_trip(spark, folder):
    rows = [(1, "u", "x"), (2, None, "x"), (3, "a\r\nb", None), (4, "v", ""), (7, "z", "é" * 300), (None, "n", "q"),
            (5, "v", "WARC/1.1\r\nWARC-Type: q\r\n\r\nWARC/1.1\r\n"), (6, "w", "\r\n\r\n" * 50), (6, "w", "\r\n\r\n" * 50)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{folder}/warc", chunk_bytes=64)
    same = defaultdict(list)
    for page, _, html in rows:
        same[html or ""].append(-1 if page is None else page)
    want = []
    for page, _, html in rows:
        data, kept = (html or "").encode(), max(same[html or ""])
        response = (-1 if page is None else page) == kept
        want.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if response else "revisit", None if response else kept))
    got = [tuple(r) for r in warc.record_digests(spark, f"{folder}/warc").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert max(len(r.chunk) for r in warc.read_chunks(spark, f"{folder}/warc").collect()) <= 64


def test_mixing_reaches_targets(spark):
    docs = spark.createDataFrame(made_up_docs(n=400), DOCS)
    rows = mixing.mix(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    weights = dict(zip(["B", "a", "b", None], [3, 1, 2, 3]))
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        open_sources = [s for s in weights if s not in full]
        level = (total - sum(full.values())) / sum(weights[s] for s in open_sources)
        over = {s: 2 * sizes[s] for s in open_sources if level * weights[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for source in weights:
        assert target[source] == pytest.approx(full.get(source, level * weights[source]))
        assert taken[source] == pytest.approx(target[source], rel=0.02)
    again = mixing.mix(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_blocks_of_a_large_source_agree_with_its_target(spark):
    docs = spark.range(9_000).selectExpr("id AS doc_id", "repeat('w ', int(1 + id % 97)) AS text", "if(id % 9 = 0, 'b', 'a') AS source")
    rows = mixing.mix(docs).groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    assert all(abs(r["sum(taken)"] - r["max(target)"]) < 100 for r in rows)


def test_nearest_equals_full_product(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-3, 3, 6) / 7]) for i in range(90)]
    rows += [(90, None), (91, [1.0, None]), (92, [float("nan")] * 6), (93, []), (94, [0.5]), (95, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, top_k.nearest(vectors, vectors.filter("vec_id % 10 = 0"), block_queries=4).collect()))
    whole = {i: np.pad(np.floor(1024 * np.array(v)), (0, 6 - len(v))) for i, v in rows
             if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for query in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(want)


def test_repeated_query_asks_once_over_blocks(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(30)], "vec_id long, embedding array<double>")
    asked = [(0, [2.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (0, [1.0, 0.0]), (3, [1.0, 0.0]), (0, [float("nan"), 0.0]), (0, None)]
    queries = spark.createDataFrame(asked, vectors.schema).coalesce(1)
    got = top_k.nearest(vectors, queries, block_queries=2).filter("query_id = 0").orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 1024 * 1024 * i) for i in range(29, 19, -1)]


def test_page_text_on_unseen_layouts(spark):
    rng = random.Random(11)
    pages = [page_text.labelled_page(rng) for _ in range(200)]
    right = sum(page_text.main_text(p, page_text.default_model()) == " ".join(re.findall(r"\bin\d+", p)) for p in pages)
    assert right >= 190
    odd = '<nav><a href=x>menu</a></nav><article><h1>A &amp; B</h1><p>one<br>two <b>th</b>ree<p>fo\n ur<script>"</p>"</script></article><footer>f'
    rows = [(1, "u", odd), (2, None, None), (2, None, ""), (3, "v", "<article><p>open")]
    got = [tuple(r) for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert got == [(1, "u", "A & B one two three fo ur", 25), (2, None, "", 0), (2, None, "", 0), (3, "v", "open", 4)]


@pytest.mark.parametrize("before", [
    '<script>for(i=0;i<e.length;i++)s.src="https://x/y"</script>',
    """<script>if(a<b)c='it"s'</script >""",
    '<a href="x"">one</a>', "<a href='x'' title=it's>one</a>", '<a href=x"y>one</a>',
])
def test_unpaired_quotes_end_with_their_tag(before):
    page = f'<nav>{before}</nav><article><h1 class="t">A</h1><p title="a > b">two</p><p id = "c">three</p></article><footer id="f">f</footer>'
    assert page_text.main_text(page, page_text.default_model()) == "A two three"


@pytest.mark.parametrize("before", [
    "<form><input list=x><datalist><option value=a><option value=b></datalist></form>", "<form><select><option>one<option>two</form>",
    "<nav><button>menu</nav>", "<button>menu", "<div><object data=x></div>", '<header><svg><path d="M0"></header>',
    '<nav><ul><li><a href=x><svg><title>icon</title><desc>drawn</desc><path d="M0"/></svg>menu</a></li></ul></nav>',
])
def test_controls_and_drawings_end_with_their_parent(before):
    page = (f"{before}<article><h1>A</h1><p>where <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics>"
            "</math> holds</p><button>share</button><button>print</button><button>mail</button></article><footer>f</footer>")
    assert page_text.main_text(page, page_text.default_model()) == "A where x=2 holds"


def test_phrases_equal_plain_search(spark, folder, monkeypatch):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice("aa bb cc".split()) + rng.choice(" ,-") for _ in range(n))
    items = [(i, text(rng.choice([0, 3, 6, 9]))) for i in range(12)] + [(12, None), (None, "aa dd"), (None, None), (3, "bb bb")]
    docs = [(i, text(rng.choice([0, 5, 40])), "s", "c") for i in range(50)] + [(50, None, None, None), (7, "AA", None, None), (51, "ee aa dd", None, None)]
    frame, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    phrase_index.build_index(frame).write.parquet(f"{folder}/index")
    cut = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    windows = {(tuple(cut(t)[k:k + 4]), i) for i, t in items if cut(t) for k in range(max(1, len(cut(t)) - 3))}
    want = []
    for i, t, *_ in docs:
        words, hit, found = cut(t), set(), set()
        for window, item in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found.update([] if item is None else [str(item)])
        want.append((i, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    for block_words in (phrase_index.BLOCK_WORDS, 10):
        monkeypatch.setattr(phrase_index, "BLOCK_WORDS", block_words)
        found = phrase_index.search(spark.read.parquet(f"{folder}/index"), benchmark, width=4)
        got = phrase_index.contamination(found).collect()
        assert sorted(tuple(r)[:6] for r in got) == sorted(want)
        assert all(r.n_near_items >= r.n_items for r in got)


def test_token_counts_and_files_equal_the_library(spark, folder, vocabulary):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary)
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs).collect()} == \
        {i: (len((t or "").encode()), len(ids[i])) for i, t, *_ in rows}
    token_files.write_tokens(docs, f"{folder}/tokens", frame_bytes=500)
    start, want = 0, []
    for i, *_ in rows:
        data = np.array(ids[i] + [0], "<u4").tobytes()
        want.append((i, start, len(data) // 4, zlib.crc32(data)))
        start += len(data) // 4
    assert sorted(map(tuple, token_files.token_digests(token_files.read_tokens(spark, f"{folder}/tokens")).collect())) == want


def test_token_file_reads_only_wanted_frames():
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, frame_bytes=40)
    docs = {n: np.arange(n, dtype="<u4").tobytes() for n in (3, 9, 0, 20, 5)}
    for n, data in docs.items():
        writer.add(n, data)
    writer.close()
    reader = token_files.TokenFileReader(out, len(out.getvalue()))
    assert {n: data for n, _, data in reader.documents()} == docs
    seen, whole = [], reader.frame
    reader.frame = lambda n: seen.append(n) or whole(n)
    assert [data for _, _, data in reader.documents([20])] == [docs[20]] and len(seen) == 1
    damaged = bytearray(out.getvalue())
    damaged[8] ^= 1
    with pytest.raises(Exception):
        list(token_files.TokenFileReader(io.BytesIO(bytes(damaged)), len(damaged)).documents())


def test_fingerprint_by_definition():
    for text in ("", "One", "A b", "the Quick brown fox É x", "a b c " * 9):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))] if words else []
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_links_join_all_within_three_bits(spark):
    rng = random.Random(4)
    bits = {0}
    for _ in range(40):  # chains and clusters around a few random values
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            bits.add(value)
            for _ in range(rng.randint(1, 5)):
                value ^= 1 << rng.randrange(64)
    values = sorted(bits)
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= 3:
                group[max(root(a), root(b))] = min(root(a), root(b))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = simhash.near_links(spark.createDataFrame([(signed(v),) for v in values], "bits long")).collect()
    assert all(((r.src ^ r.dst) & (1 << 64) - 1).bit_count() <= 3 for r in links)
    marked = spark.createDataFrame([(n, 0, signed(v)) for n, v in enumerate(values)], "id long, text_hash long, bits long")
    got = {r.bits % (1 << 64): r.component_id for r in simhash._components(marked).collect()}
    assert got == {v: min(n for n, w in enumerate(values) if root(w) == root(v)) for v in values}


def test_one_of_each_copy_stays(spark):
    rows = [(3, "a b c d", "s", "1"), (1, "a b c d", "s", "2"), (1, "a b c d", "s", "2"), (None, "q r s t u", "s", "3"), (9, None, "s", "4"), (8, "", "s", "5")]
    kept = simhash.without_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.chunk for r in kept)) == ["2", "3", "5"]


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("aeiortn") for _ in range(rng.randint(3, 8))) for _ in range(400)]
    rows, marks = [], []
    for i in range(1200):
        toxic, poor = rng.random() < 0.2, rng.random() < 0.3
        text = [rng.choice(words) for _ in range(rng.randint(5, 60))]
        if toxic:  # insults made up for this test
            text.insert(rng.randrange(len(text)), rng.choice(["glumpf", "zwackel", "blubbs"]))
        rows.append((i, " ".join(w + "%%" * poor for w in text), "s", "c"))
        marks.append((i, int(not poor), int(toxic)))
    docs = spark.createDataFrame(rows + [(5000, None, None, None), (5001, "", None, None)], DOCS)
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    for scored, mark in ((toxicity.score_toxicity(docs, model), 2), (quality.score_quality(docs, quality.train_quality(docs, labels)), 1)):
        result = scored.collect()
        assert len(result) == len(rows) + 2 and all(0 <= r.score <= 1 for r in result)
        assert {r.doc_id for r in result if r.held_out} == {r.doc_id for r in result if zlib.crc32(str(r.doc_id).encode()) % 4 == 2}
        held = [r.predicted == marks[r.doc_id][mark] for r in result if r.held_out and r.doc_id < 1200]
        assert sum(held) >= 0.97 * len(held)
    disguised = model.probability(model.margins(["gl-um-pf", "glumppf", words[0]]))
    assert disguised[0] > 0.5 and disguised[1] > 0.5 and disguised[2] < 0.3
    assert toxicity.without_toxic(docs, model).columns == docs.columns


def test_insults_of_ordinary_words_on_held_out_rows(spark):
    rng = random.Random(5)
    words = "you are not the same old bag of wet sand we go home and they see it as a good day for dry wood".split()
    insults = ["old bag of sand", "wet sand head", "dumb as wood"]  # made up for this test
    rows, marks = [], []
    for i in range(1600):
        text, toxic = [rng.choice(words) for _ in range(rng.randint(8, 40))], rng.random() < 0.2
        clean = [f"{rng.choice(words)} head", "dumb luck", "bag of rice"]  # the same words, meant well
        text.insert(rng.randrange(len(text)), rng.choice(insults if toxic else clean))
        rows.append((i, " ".join(text), "s", "c"))
        marks.append((i, 1, int(toxic)))
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    held = [(r.predicted, marks[r.doc_id][2]) for r in toxicity.score_toxicity(docs, model).collect() if r.held_out]
    found = sum(p for p, toxic in held if toxic) / sum(toxic for _, toxic in held)
    wrong = sum(p for p, toxic in held if not toxic) / len(held)
    assert found >= 0.9 and wrong <= 0.05, (found, wrong)


def test_empty_tables(spark, folder):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert mixing.mix(docs).count() == simhash.near_copies(docs).count() == top_k.nearest(vectors, vectors).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).count() == 0
    assert quality.score_quality(docs, quality.train_quality(docs, labels)).count() == 0
    assert page_text.extract_text(pages).count() == token_counts.count_tokens(docs).count() == 0
    assert phrase_index.without_leaks(docs, benchmark, f"{folder}/empty-index").count() == 0
    warc.write_archives(pages, f"{folder}/empty-warc")
    assert warc.record_digests(spark, f"{folder}/empty-warc").count() == 0
    if "TOKENIZER_DIR" in os.environ:
        token_files.write_tokens(docs, f"{folder}/empty-tokens")
        assert token_files.read_tokens(spark, f"{folder}/empty-tokens").count() == 0
