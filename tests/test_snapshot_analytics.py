"""Snapshot analytics equal their SQL statements run in DuckDB on the same stored snapshot."""

import tempfile

import duckdb
import pytest

from wattlens.plans import analytics as an
from wattlens.plans.snapshot import (SNAPSHOT_COLUMNS, WEEKLY_COMPARISON_OVER_SNAPSHOT,
                                     weekly_comparison)
from wattlens.sources.tables import Tables

from tests.test_oracles import _key, _norm

CASES = {
    "coverage_summary": (an.COVERAGE_SUMMARY_OVER_SNAPSHOT, lambda s, t: an.coverage_summary(s)),
    "source_agreement_by_supplier": (an.SOURCE_AGREEMENT_OVER_SNAPSHOT,
                                     lambda s, t: an.source_agreement_by_supplier(s)),
    "supplier_price_history": (an.SUPPLIER_PRICE_HISTORY_OVER_SNAPSHOT,
                               lambda s, t: an.supplier_price_history(s)),
    "market_price_index": (an.MARKET_PRICE_INDEX_OVER_SNAPSHOT, lambda s, t: an.market_price_index(s)),
    "cheapest_suppliers": (an.CHEAPEST_SUPPLIERS_OVER_SNAPSHOT,
                           lambda s, t: an.cheapest_suppliers(
                               an.bill_estimates(s, t.consumption_profiles))),
    "weekly_comparison": (WEEKLY_COMPARISON_OVER_SNAPSHOT, lambda s, t: weekly_comparison(s)),
    "price_volatility": (an.PRICE_VOLATILITY_OVER_SNAPSHOT, lambda s, t: an.price_volatility(s)),
    "move_streaks": (an.MOVE_STREAKS_OVER_SNAPSHOT,
                     lambda s, t: an.move_streaks(weekly_comparison(s))),
    "stale_supplier_alerts": (an.STALE_SUPPLIER_ALERTS_OVER_SNAPSHOT,
                              lambda s, t: an.stale_supplier_alerts(s, t.supplier_catalog)),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, data_root):
    root = f"{data_root}/{request.param}"
    t = Tables(spark, root)
    from wattlens.plans.snapshot import weekly_snapshot
    path = f"{tempfile.mkdtemp(prefix='wattlens-snap-')}/snapshot"
    weekly_snapshot(t.collection_runs, t.supplier_catalog, t.offer_lists, t.offer_details,
                    t.site_pages, t.consumption_profiles).select(*SNAPSHOT_COLUMNS).write.parquet(path)
    return root, path


@pytest.mark.parametrize("name", sorted(CASES))
def test_analytics_match_sql(spark, stored, name):
    root, path = stored
    sql, job = CASES[name]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW weekly_snapshot AS SELECT * FROM read_parquet('{path}/*.parquet')")
    for table in ("consumption_profiles", "supplier_catalog"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    snap = spark.read.parquet(path)
    got_df = job(snap, Tables(spark, root)).select(*cols)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    assert got == want
