"""Incremental refresh: after restarts, late runs and replays the store equals the batch result."""

import os
import tempfile

import pyarrow.parquet as pq

from wattlens.plans.history_store import COMPARISON_SCHEMA, read_history
from wattlens.plans.snapshot import SNAPSHOT_COLUMNS, weekly_comparison, weekly_snapshot
from wattlens.sources.tables import SCHEMAS, Tables
from wattlens.streaming.refresh import refresh_history

TABLES = ["supplier_catalog", "site_directory", "consumption_profiles", "offer_lists",
          "offer_details", "site_pages", "legacy_history"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_matches_batch_after_restart(spark, data_root):
    src = f"{data_root}/sf0.01"
    work = tempfile.mkdtemp(prefix="wattlens-refresh-")
    root = f"{work}/data"
    os.makedirs(f"{root}/collection_runs.parquet")
    for name in TABLES:
        os.symlink(f"{src}/{name}.parquet", f"{root}/{name}.parquet")
    runs = pq.read_table(f"{src}/collection_runs.parquet").to_pylist()
    runs.sort(key=lambda r: r["recorded_ts"])
    # The latest-week run arrives first; an earlier week's run arrives late.
    runs = runs[-1:] + runs[:-1]
    import pyarrow as pa
    schema = pa.schema([("run_id", pa.int64()), ("run_ts", pa.timestamp("us", tz="UTC")),
                        ("finished_ts", pa.timestamp("us", tz="UTC")),
                        ("recorded_ts", pa.timestamp("us", tz="UTC")), ("run_trigger", pa.string())])

    def add(i, rows):
        pq.write_table(pa.Table.from_pylist(rows, schema=schema),
                       f"{root}/collection_runs.parquet/part-{i:03d}.parquet")

    history, checkpoint = f"{work}/history", f"{work}/checkpoint"
    add(0, runs[:1])
    refresh_history(spark, root, history, checkpoint, max_files_per_trigger=1)
    for i, r in enumerate(runs[1:], start=1):
        add(i, [r])
    add(len(runs), runs[:2])          # a replayed file with runs seen before
    got = refresh_history(spark, root, history, checkpoint, max_files_per_trigger=1)

    t = Tables(spark, root)
    want = weekly_snapshot(t.collection_runs, t.supplier_catalog, t.offer_lists, t.offer_details,
                           t.site_pages, t.consumption_profiles)
    assert _rows(got.select(*SNAPSHOT_COLUMNS)) == _rows(want.select(*SNAPSHOT_COLUMNS))
    stored_cmp = read_history(spark, history, "comparisons", COMPARISON_SCHEMA)
    assert _rows(stored_cmp.select(*COMPARISON_SCHEMA.fieldNames())) == \
        _rows(weekly_comparison(want).select(*COMPARISON_SCHEMA.fieldNames()))
    # A third drain with nothing new changes nothing.
    again = refresh_history(spark, root, history, checkpoint)
    assert _rows(again.select(*SNAPSHOT_COLUMNS)) == _rows(want.select(*SNAPSHOT_COLUMNS))
    assert set(SCHEMAS) >= set(TABLES)
