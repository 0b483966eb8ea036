"""Stored history: emptied weeks, the legacy merge and the market report, by hand.

All rows are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from wattlens import jobs
from wattlens.plans.history_store import (ALERT_SCHEMA, COMPARISON_SCHEMA, SNAPSHOT_SCHEMA, read_history,
                                          rebuild_weeks)
from wattlens.plans.legacy_history import store_merged_history, year_on_year_prices
from wattlens.plans.market_report import market_report
from wattlens.sources.tables import Tables

WEEKS = [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 22)]


def _snapshot(spark, rows):
    """Rows given as (week, supplier_id, e_reg, e_web, bill_month_taxed)."""
    full = [(week, supplier, supplier, f"s{supplier}", reg and Decimal(reg), None, None, web and Decimal(web),
             None, None, None, bill, False, False, False, False) for week, supplier, reg, web, bill in rows]
    return spark.createDataFrame(full, SNAPSHOT_SCHEMA)


def test_emptied_weeks_leave_the_history(spark, tmp_path):
    root = str(tmp_path / "history")
    snapshot = _snapshot(spark, [(week, 1, price, None, None)
                                 for week, price in zip(WEEKS, ("0.10", "0.15", "0.12"))])
    rebuild_weeks(spark, root, snapshot.select("week"), snapshot)

    def compared():
        rows = read_history(spark, root, "comparisons", COMPARISON_SCHEMA).orderBy("week").collect()
        return [(r.week, r.prev_week, str(r.diff_reg.normalize())) for r in rows]

    assert compared() == [(WEEKS[1], WEEKS[0], "0.05"), (WEEKS[2], WEEKS[1], "-0.03")]
    none = snapshot.limit(0)
    for gone, left in ((1, [(WEEKS[2], WEEKS[0], "0.02")]), (0, [])):
        emptied = spark.createDataFrame([(WEEKS[gone],)], "week date")
        for _ in range(2):  # a rerun changes nothing
            rebuild_weeks(spark, root, none.select("week"), none, emptied)
            assert compared() == left
    stored = read_history(spark, root, "snapshots", SNAPSHOT_SCHEMA).collect()
    assert [r.week for r in stored] == [WEEKS[2]]
    assert read_history(spark, root, "alerts", ALERT_SCHEMA).count() == 0


def test_legacy_merge_is_keyed_and_repeatable(spark, tmp_path):
    path = str(tmp_path / "merged")
    columns = "week date, name_key string, supplier_id long, origin string, e_reg double"

    def store(*rows):
        out = store_merged_history(spark, spark.createDataFrame(rows, columns), path)
        return sorted((r.week, r.name_key, r.origin, r.e_reg) for r in out.collect())

    first = [(WEEKS[0], "luz", 1, "snapshot", 0.1), (WEEKS[0], "sol", None, "legacy", 0.2),
             (WEEKS[1], "sol", None, "legacy", 0.3)]
    want = [(w, k, o, e) for w, k, _, o, e in first]
    assert store(*first) == want
    assert store(*first) == want
    assert store((WEEKS[0], "luz", 1, "legacy", 0.9), (WEEKS[0], "sol", 2, "snapshot", 0.5)) == [
        want[0], (WEEKS[0], "sol", "snapshot", 0.5), want[2]]


def test_market_report(spark):
    history = _snapshot(spark, [
        (WEEKS[0], 1, "0.10", "0.30", 50.0), (WEEKS[0], 2, None, "0.20", 40.0),
        (WEEKS[0], 3, None, None, 40.0), (WEEKS[0], 4, None, None, 60.0), (WEEKS[0], 5, None, None, None),
        (WEEKS[1], 1, "0.30", None, None)])
    first, second = market_report(history).orderBy("week").collect()
    assert (first.suppliers, first.with_reg, first.with_web, first.with_either) == (5, 1, 2, 2)
    assert (round(first.mean_e, 9), first.min_e, first.max_e) == (0.15, Decimal("0.1"), Decimal("0.2"))
    assert (first.prev_mean_e, first.change_pct) == (None, None)
    assert (first.cheapest, first.cheapest_bill) == ([2, 3, 1], 40.0)
    assert (round(second.prev_mean_e, 9), round(second.change_pct, 6)) == (0.15, 100.0)
    assert (second.cheapest, second.cheapest_bill) == ([], None)


def test_legacy_prices_beside_computed_ones(spark):
    from wattlens.plans.legacy_history import legacy_reconciliation
    prices = "e_reg decimal(18,9), p1_reg decimal(18,9), p2_reg decimal(18,9), " \
             "e_web decimal(18,9), p1_web decimal(18,9), p2_web decimal(18,9)"
    snapshot = _snapshot(spark, [(WEEKS[0], 1, "0.10", "0.30", None), (WEEKS[0], 2, "0.50", None, None)])
    legacy = [(9, WEEKS[0], "luz", Decimal("0.11"), Decimal(3), None, Decimal("0.32"), None, None),
              (9, WEEKS[1], "luz", Decimal("0.10"), None, None, None, None, None),
              (8, WEEKS[0], "luz", None, None, None, None, None, None)]
    imported = spark.createDataFrame(legacy, f"workbook_id long, week date, name_key string, {prices}")
    catalog = spark.createDataFrame([(1, "LUZ "), (2, "luz")], "supplier_id long, brand string")
    got = {(r.workbook_id, r.week, r.field): (r.supplier_id, r.status)
           for r in legacy_reconciliation(snapshot, imported, catalog).collect()}
    assert got == {(9, WEEKS[0], "e_reg"): (1, "agrees"), (9, WEEKS[0], "p1_reg"): (1, "only_legacy"),
                   (9, WEEKS[0], "e_web"): (1, "differs"), (9, WEEKS[1], "e_reg"): (None, "only_legacy"),
                   (8, WEEKS[0], "e_reg"): (1, "only_computed"), (8, WEEKS[0], "e_web"): (1, "only_computed")}


def test_a_second_report_reads_no_captures(spark, data_root, tmp_path, monkeypatch):
    root, store = f"{data_root}/sf0.001", str(tmp_path / "history")
    first = jobs.history_market_report(spark, root, store).collect()

    def unread(self):
        raise AssertionError("captures were read")

    for name in ("offer_lists", "offer_details", "site_pages"):
        monkeypatch.setattr(Tables, name, property(unread), raising=False)
    assert first and jobs.history_market_report(spark, root, store).collect() == first
    assert jobs.merge_legacy_into_history(spark, root, store).where("origin = 'snapshot'").count() > 0


def test_year_on_year_prices(spark):
    rows = [(dt.date(2023, 1, 2), "a", None, "legacy", Decimal("0.10"), Decimal("0.2")), (dt.date(2024, 1, 1), "a", 1, "snapshot", Decimal("0.12"), None),
            (dt.date(2023, 1, 2), "b", 2, "legacy", Decimal(0), None), (dt.date(2024, 1, 1), "b", 2, "snapshot", Decimal("0.12"), Decimal("0.2")),
            (dt.date(2024, 1, 8), "a", 1, "snapshot", Decimal("0.12"), Decimal("0.2"))]
    merged = spark.createDataFrame(rows, "week date, name_key string, supplier_id long, origin string, e_reg decimal(18,9), e_web decimal(18,9)")
    got = sorted((r.week, r.name_key, r.source, r.origin, r.prev_origin, r.diff and float(r.diff), r.pct and round(r.pct, 6))
                 for r in year_on_year_prices(merged).collect())
    assert got == [(dt.date(2024, 1, 1), "a", "reg", "snapshot", "legacy", 0.02, 20.0), (dt.date(2024, 1, 1), "b", "reg", "snapshot", "legacy", None, None)]
