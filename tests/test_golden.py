"""Hand-traced cases for description parsing, offer choice, bills, history and legacy import.

All inputs are small rows made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wattlens.operators.descriptions import apply_discount_overrides, with_offer_prices
from wattlens.operators.history import latest_run_per_week, previous_weeks
from wattlens.plans.regulator import regulator_prices
from wattlens.plans.snapshot import price_snapshot, weekly_comparison
from wattlens.sources.legacy import import_legacy_history, legacy_header_map
from wattlens.sources.tables import (COLLECTION_RUNS, CONSUMPTION_PROFILES, LEGACY_HISTORY,
                                     OFFER_DETAILS, OFFER_LISTS, SUPPLIER_CATALOG)

D = Decimal
TS = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)

DESCRIPTIONS = [
    ("Término de potencia P1 30,50 P2 5,25 Término de energía 0,1234 €/kWh", None,
     (D("0.1234"), D("30.50"), D("5.25"))),
    ("Precio energía 0,1100 €/kWh, sin descuento 0,1300 €/kWh. Precio potencia Punta 28,00", None,
     (D("0.13"), D("28.00"), D("28.00"))),
    ("Precio potencia P1 99,00 Punta 31,00 P3 4,00", None, (None, D("31.00"), D("4.00"))),
    ("Precio potencia P1 0,0900 €/kW día", None, (D("0.09"), D("0.09"), D("0.09"))),
    ("Precio potencia P1\n30,50", None, (None, None, None)),
    ("Precio energía 0,1500 €/kWh, con 10% descuento 0,1350", "percent_off", (D("0.135"), None, None)),
    ("Precio energía 0,1500 €/kWh Promoción 0,0400 €/kWh", "promotion", (D("0.04"), None, None)),
    ("Precio energía 0,1500 €/kWh Promoción 0,0400 €/kWh", None, (D("0.15"), None, None)),
    ("Precio energía 0,1500 €/kWh 😀 Precio potencia P2 4,00 P1 30,00", None,
     (D("0.15"), D("30.00"), D("4.00"))),
    ("", None, (None, None, None)),
    (None, None, (None, None, None)),
]


def test_description_prices(spark):
    rows = [(i, text, rule) for i, (text, rule, _) in enumerate(DESCRIPTIONS)]
    df = spark.createDataFrame(rows, "i int, text string, discount_rule string")
    got = {r.i: (r.e, r.p1, r.p2) for r in apply_discount_overrides(with_offer_prices(df)).collect()}
    for i, (_, _, want) in enumerate(DESCRIPTIONS):
        assert got[i] == want, (DESCRIPTIONS[i], got[i])


def _listing(offers):
    import json
    body = json.dumps({"resultadoComparador": [
        {"id": 10 + i, "comercializadora": "ACME LUZ S.A.", "oferta": name, "tipoElectricidad": "TE",
         "tienePrecioUnico": "S" if single else "N"} for i, (name, single) in enumerate(offers)]})
    return body


@pytest.mark.parametrize("offers, status, chosen", [
    ([("Basica", True), ("Plan Fijo Pyme", True), ("PLAN FIJO Hogar", True)], "ok", "PLAN FIJO Hogar"),
    ([("Basica", True), ("Verde", True)], "ok", "Basica"),
    ([("Plan Fijo", False)], "no_single_rate", None),
    ([("Plan Fijo Pyme", True)], "no_offer", None),
])
def test_offer_choice(spark, offers, status, chosen):
    lists = spark.createDataFrame([(1, 1, "u", TS, 200, _listing(offers))], OFFER_LISTS)
    text = '{"caracteristicas": "Precio energía 0,1234 €/kWh Precio potencia P1 30,00 P2 5,00"}'
    details = spark.createDataFrame([(1, 1, str(10 + i), "u", TS, 200, text) for i in range(len(offers))],
                                    OFFER_DETAILS)
    catalog = spark.createDataFrame([(7, 1, "Acme", "ACME", "Plan Fijo", "pyme", None, None)],
                                    SUPPLIER_CATALOG)
    row = regulator_prices(lists, details, catalog).collect()[0]
    assert row.status == status
    assert row.offer_name == chosen


BILLS = [
    (("0.12", "36.50", "7.30"), ("0.125", "36.50", "7.30"), 39.80, 50.614058, (False, False, False, False)),
    (("0.10", None, "6.00"), ("0.12", "30.00", "9.00"), 33.00, 41.96643, (True, False, True, False)),
    ((None, None, None), ("0.12", None, None), 25.20, 32.047092, (False, False, False, True)),
    ((None, "30.00", "6.00"), (None, None, None), None, None, (False, False, False, False)),
]


def test_bills_and_flags(spark):
    def dec(v):
        return None if v is None else Decimal(v)
    rows = [(dt.date(2024, 1, 1), i, *[dec(v) for v in reg], *[dec(v) for v in web])
            for i, (reg, web, *_rest) in enumerate(BILLS)]
    merged = spark.createDataFrame(rows, "week date, supplier_id long, e_reg decimal(18,9), "
                                   "p1_reg decimal(18,9), p2_reg decimal(18,9), e_web decimal(18,9), "
                                   "p1_web decimal(18,9), p2_web decimal(18,9)")
    catalog = spark.createDataFrame([(i, i, f"S{i}", "K", None, None, None, None) for i in range(4)],
                                    SUPPLIER_CATALOG)
    profiles = spark.createDataFrame([(1, "28003", 4.0, 210.0, [61.0, 51.0, 98.0], 0.051, 0.21)],
                                     CONSUMPTION_PROFILES)
    got = {r.supplier_id: r for r in price_snapshot(merged, catalog, profiles).collect()}
    for i, (_, _, bill, taxed, flags) in enumerate(BILLS):
        r = got[i]
        if bill is None:
            assert r.bill_month is None and r.bill_month_taxed is None
        else:
            assert r.bill_month == pytest.approx(bill) and r.bill_month_taxed == pytest.approx(taxed)
        assert (r.e_differs, r.p1_differs, r.p2_differs, r.power_missing) == flags


def test_week_pairing_and_moves(spark):
    week = dt.date(2024, 1, 1)
    rows = [
        (week, 1, D("0.10")), (week + dt.timedelta(14), 1, D("0.12")),   # gap of one week: up
        (week, 2, D("0.16")), (week + dt.timedelta(14), 2, D("0.12")),   # down
        (week, 3, D("0.125")), (week + dt.timedelta(14), 3, D("0.12")),  # no move
        (week, 4, D("0")), (week + dt.timedelta(14), 4, D("0.12")),      # previous 0
        (week + dt.timedelta(14), 5, D("0.12")),                         # new supplier
    ]
    snap = (spark.createDataFrame(rows, "week date, supplier_id long, e_reg decimal(18,9)")
            .withColumn("e_web", F.lit(None).cast("decimal(18,9)"))
            .withColumn("ord", F.col("supplier_id").cast("int")).withColumn("brand", F.lit("b")))
    pairs = previous_weeks(snap.select("week")).collect()
    assert [(p.week, p.prev_week, p.gap_weeks) for p in pairs] == [(week + dt.timedelta(14), week, 2)]
    got = {r.supplier_id: r for r in weekly_comparison(snap).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert (got[1].diff_reg, got[1].move_reg) == (D("0.02"), "up") and got[1].pct_reg == pytest.approx(20)
    assert (got[2].diff_reg, got[2].move_reg) == (D("-0.04"), "down") and got[2].pct_reg == pytest.approx(-25)
    assert (got[3].diff_reg, got[3].move_reg) == (D("-0.005"), None)
    assert (got[4].diff_reg, got[4].pct_reg, got[4].move_reg) == (None, None, None)
    assert got[5].prev_reg is None and got[5].diff_reg is None


def test_latest_run_per_week(spark):
    def ts(d, h):
        return dt.datetime(2024, 1, d, h, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame([
        (1, ts(1, 10), ts(1, 11), ts(1, 12), "scheduled"),
        (2, ts(7, 10), ts(7, 11), ts(7, 12), "manual"),
        (2, ts(7, 10), ts(7, 11), ts(7, 12), "manual"),      # repeated row
        (3, ts(7, 23), None, ts(7, 23), "manual"),           # not finished
    ], COLLECTION_RUNS)
    rows = latest_run_per_week(runs).collect()
    assert [(r.week, r.run_id, r.runs) for r in rows] == [(dt.date(2024, 1, 1), 2, 2)]


def test_legacy_headers_and_last_row_wins(spark):
    cells = []
    headers = ["Empresa", "Precio Energia", "P1", "P2", "Fuente", "Energía Web (€/kWh)", "Precio energía web"]
    values = [["Energía Sur", "0,12", "30", "5", "CNMC", "0.2", "0.3"],
              ["ENERGIA SUR ", "0,13", "", "No disponible", "x", "0.4", ""]]
    for r, vals in enumerate(values, start=1):
        for c, (h, v) in enumerate(zip(headers, vals)):
            cells.append((1, "2024-01-01", r, c, h, v))
    cells.append((1, "Resumen", 1, 0, "Empresa", "Otra"))
    legacy = spark.createDataFrame(cells, LEGACY_HISTORY)
    fields = {(r.sheet, r.col_no): r.field for r in legacy_header_map(legacy).collect()}
    assert [fields[("2024-01-01", c)] for c in range(7)] == [
        "supplier", "e_reg", "p1_reg", "p2_reg", None, "e_web", "e_web"]
    rows = import_legacy_history(legacy).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.name_key, r.name, r.row_no) == ("energia sur", "ENERGIA SUR ", 2)
    # Last row wins whole; the rightmost of two e_web columns wins even when empty.
    assert (r.e_reg, r.p1_reg, r.p2_reg, r.e_web) == (D("0.13"), None, None, None)
