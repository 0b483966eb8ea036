"""Filtering and mixing documents leaves every column of theirs as it was."""

import random

import numpy as np
import pyarrow as pa
import pytest

from wattlens.llm import mixing, phrase_index, simhash, toxicity
from wattlens.llm.batches import map_batches

NAMES = ["text_hash", "nth", "row", "size", "copies", "copy", "word", "margin", "doc", "id", "bits", "target", "taken", "scored text"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice("abcdefghij") * 3 for _ in range(30)), "s", *(f"{name} {i}" for name in NAMES)) for i in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{name}` string" for name in NAMES))


@pytest.mark.parametrize("stage", ["toxicity", "copies", "leaks", "mix"])
def test_clashing_columns_stay(spark, docs, stage, tmp_path):
    benchmark = spark.createDataFrame([(1, docs.first().text)], "item_id long, text string")
    clean = toxicity.ToxicityModel(np.zeros(toxicity._LETTERS ** 3, np.float32), 0.0, 0.0, -9.0)
    result = {"toxicity": lambda: toxicity.without_toxic(docs, clean), "copies": lambda: simhash.without_copies(docs),
              "leaks": lambda: phrase_index.without_leaks(docs, benchmark, f"file://{tmp_path}/index"),
              "mix": lambda: mixing.mixed_documents(docs)}[stage]()
    known = {r.doc_id: r for r in docs.collect()}
    rows = result.collect()
    assert result.columns == docs.columns and rows and all(r == known[r.doc_id] for r in rows)
    assert len({r.doc_id for r in rows}) == {"toxicity": 40, "copies": 40, "leaks": 39}.get(stage, len({r.doc_id for r in rows}))


def test_batches_do_not_depend_on_other_jobs(spark):
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"]) for batch in batches)
    small = map_batches(spark.range(1000).coalesce(1), sizes, "n long", rows=100)
    large = map_batches(spark.range(1000).coalesce(1), sizes, "n long", rows=700)
    assert [r.n for r in small.collect()] == [100] * 10 and [r.n for r in large.collect()] == [700, 300]
