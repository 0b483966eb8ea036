"""Capture validation stream: after a restart with new files every row is tagged exactly once."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from wattlens.sources.tables import Tables
from wattlens.streaming.validation import (RESULT, capture_validation_stream, validate_details,
                                           validate_lists)

OTHER = ["supplier_catalog", "site_directory", "consumption_profiles", "collection_runs",
         "site_pages", "legacy_history"]


def _split(src, dst, parts):
    table = pq.read_table(src)
    os.makedirs(dst)
    step = (table.num_rows + parts - 1) // parts
    return [(f"{dst}/part-{i:03d}.parquet", table.slice(i * step, step)) for i in range(parts)]


def test_validation_stream_restart(spark, data_root):
    src = f"{data_root}/odd"
    work = tempfile.mkdtemp(prefix="wattlens-validate-")
    root = f"{work}/data"
    os.makedirs(root)
    for name in OTHER:
        os.symlink(f"{src}/{name}.parquet", f"{root}/{name}.parquet")
    pieces = {name: _split(f"{src}/{name}.parquet", f"{root}/{name}.parquet", 3)
              for name in ("offer_lists", "offer_details")}
    for name in pieces:
        path, table = pieces[name][0]
        pq.write_table(table, path)
    out, ckpt = f"{work}/out", f"{work}/checkpoint"
    first = capture_validation_stream(spark, root, out, ckpt)
    assert first.count() > 0
    for name in pieces:
        for path, table in pieces[name][1:]:
            pq.write_table(table, path)
    got = capture_validation_stream(spark, root, out, ckpt)
    # A third run with nothing new changes nothing.
    again = capture_validation_stream(spark, root, out, ckpt)

    t = Tables(spark, src)
    want = validate_lists(t.offer_lists).unionByName(validate_details(t.offer_details))
    cols = RESULT.fieldNames()
    expected = Counter(tuple(r) for r in want.select(*cols).collect())
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == expected
    assert Counter(tuple(r) for r in again.select(*cols).collect()) == expected


def test_detail_reasons(spark):
    """Reasons written out by hand; the bodies are made up for this test."""
    bodies = {None: "no_body", "{\"caracteristicas\": ": "bad_json", "{}": "no_text",
              "{\"caracteristicas\": null}": "no_text", "{\"caracteristicas\": 12}": "no_text",
              "{\"caracteristicas\": {\"caracteristicas\": 12}}": "no_text",
              "{\"caracteristicas\": \"Precio\"}": None,
              "{\"caracteristicas\": {\"caracteristicas\": \"Precio\"}}": None}
    rows = [(1, 1, "o", "u", None, 200, body) for body in bodies]
    details = spark.createDataFrame(rows, "run_id long, profile_id long, offer_id string, url string, "
                                          "fetched_ts timestamp, http_status int, body string")
    assert {r.body: r.reason for r in validate_details(details).collect()} == bodies
