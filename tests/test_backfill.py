"""Backfill: only the range's week partitions (and the next week's comparison) are rewritten."""

import os
import tempfile

from wattlens.plans.history_store import COMPARISON_SCHEMA, SNAPSHOT_SCHEMA, backfill_history, read_history
from wattlens.plans.snapshot import SNAPSHOT_COLUMNS, weekly_comparison, weekly_snapshot
from wattlens.sources.tables import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _files(path):
    """{week folder: sorted data file names} of a week-partitioned table."""
    return {d: sorted(f for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet"))
            for d in os.listdir(path) if d.startswith("week=")}


def test_backfill_rewrites_only_its_range(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    history = tempfile.mkdtemp(prefix="wattlens-backfill-")
    full = backfill_history(spark, t, history)
    want = weekly_snapshot(t.collection_runs, t.supplier_catalog, t.offer_lists, t.offer_details,
                           t.site_pages, t.consumption_profiles)
    assert _rows(full.select(*SNAPSHOT_COLUMNS)) == _rows(want.select(*SNAPSHOT_COLUMNS))

    weeks = sorted(d for d in _files(f"{history}/snapshots"))
    assert len(weeks) >= 3
    target, following = weeks[1], weeks[2]
    before_snap = _files(f"{history}/snapshots")
    before_cmp = _files(f"{history}/comparisons")

    day = target.split("=")[1]
    part = backfill_history(spark, t, history, first_week=day, last_week=day)
    assert {str(r.week) for r in part.select("week").distinct().collect()} == {day}

    after_snap = _files(f"{history}/snapshots")
    after_cmp = _files(f"{history}/comparisons")
    for w in weeks:
        if w != target:
            assert after_snap[w] == before_snap[w], w
    assert after_snap[target] != before_snap[target]
    for w in before_cmp:
        if w not in (target, following):
            assert after_cmp[w] == before_cmp[w], w
    assert after_cmp[following] != before_cmp[following]

    # The stored tables still equal the batch results: the rerun was idempotent.
    stored = read_history(spark, history, "snapshots", SNAPSHOT_SCHEMA)
    assert _rows(stored.select(*SNAPSHOT_COLUMNS)) == _rows(want.select(*SNAPSHOT_COLUMNS))
    cmp_cols = COMPARISON_SCHEMA.fieldNames()
    stored_cmp = read_history(spark, history, "comparisons", COMPARISON_SCHEMA)
    assert _rows(stored_cmp.select(*cmp_cols)) == _rows(weekly_comparison(want).select(*cmp_cols))
