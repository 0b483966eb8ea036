"""Offers, requests, statuses and report texts, worked out by hand.  All rows are made up."""

import datetime as dt
from decimal import Decimal

from wattlens.operators.dimensions import expand_by
from wattlens.operators.history import join_previous, previous_weeks
from wattlens.operators.offers import candidates, filter_fixed_offers, unmatched_suppliers
from wattlens.plans.reports import report_table
from wattlens.plans.snapshot import extraction_status
from wattlens.sources.catalog import build_requests
from wattlens.sources.legacy import dedupe_suppliers

OFFERS = ("run_id long, profile_id long, pos int, offer_id string, retailer string, name string, "
          "tariff_type string, single_rate boolean")
WEEKS = [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 22)]


def _offers(spark):
    return spark.createDataFrame([
        (1, 1, 0, "a", "Sol Energía SA", "Plan Fijo", "TE", True),
        (1, 1, 1, "b", "Sol Energía SA", "Plan Solar", "TE", True),
        (1, 1, 2, "c", "Luna SL", "Plan Noche", "TE", False),
        (1, 1, 3, "d", "Mar SL", "Indexada", "TI", True),
        (1, 1, 4, "e", None, None, None, None),
        (1, 1, 5, "f", "Río SL", "Bono Solar", "TE", True),
        (1, 1, 6, "g", "Luna SL", "Plan Día", "TE", None)], OFFERS)


def test_only_fixed_offers_stay(spark):
    fixed = filter_fixed_offers(_offers(spark))
    assert fixed.columns == ["run_id", "profile_id", "pos", "offer_id", "retailer", "name", "single_rate"]
    assert sorted(r.offer_id for r in fixed.collect()) == ["a", "b", "c", "f", "g"]
    assert sorted(r.offer_id for r in filter_fixed_offers(_offers(spark), single_rate_only=True).collect()) == ["a", "b", "f"]


def test_suppliers_without_a_usable_offer(spark):
    catalog = spark.createDataFrame(
        [(1, "SOL ENERGÍA", "solar", None), (2, "LUNA", None, None), (3, "MAR", None, None), (4, "RÍO", "solar", None)],
        "supplier_id long, legal_key string, exclude string, search string")
    listings = spark.createDataFrame([(1, 1), (2, 1)], "run_id long, profile_id long")
    got = unmatched_suppliers(listings, candidates(_offers(spark), catalog), catalog, expand_by)
    # The second listing could not be read, so no supplier has an offer in it.
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 1, 2, "no_single_rate", 2), (1, 1, 3, "no_offer", 0), (1, 1, 4, "no_offer", 0),
        *((2, 1, supplier, "no_offer", 0) for supplier in (1, 2, 3, 4))]


def test_request_parameters(spark):
    utc = dt.timezone.utc
    runs = spark.createDataFrame([(1, dt.datetime(2024, 3, 31, 23, 30, tzinfo=utc), dt.datetime(2024, 4, 1, tzinfo=utc)),
                                  (2, dt.datetime(2024, 1, 1, tzinfo=utc), None)],
                                 "run_id long, run_ts timestamp, finished_ts timestamp")
    profiles = spark.createDataFrame([(1, "08001", 4.6, 2500.0, [800.5, 700.0, 1000.0]), (2, None, 10.0, 100.0, None)],
                                     "profile_id long, postcode string, kw double, kwh double, band_kwh array<double>")
    one, two = build_requests(runs, profiles).orderBy("profile_id").collect()
    start, end = 1706745600000, 1709164800000  # 1 and 29 February 2024
    assert (one.period_start, one.period_end) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert (one.run_id, one.start_ms, one.end_ms, one.invoice_ms) == (1, start, end, end)
    common = {"dateInicio": str(start), "dateFin": str(end), "fFact": str(end), "tarifa": "4", "revisionPrecios": "1",
              "tipoSuministro": "E"}
    assert one.params == common | {"codigoPostal": "08001", "potencia": "4.6", "consumoAnualE": "2500",
                                   "consumoPrimeraFranja": "800.5", "consumoSegundaFranja": "700", "consumoTerceraFranja": "1000"}
    assert two.params == common | {"potencia": "10", "consumoAnualE": "100"}


def test_statuses_of_missing_sources(spark):
    explained = spark.createDataFrame([(5, 1, "ok", "no_rule"), (5, 2, None, None), (6, 1, "error", "ok")],
                                      "run_id long, supplier_id long, reg_status string, web_status string")
    week_runs = spark.createDataFrame([(WEEKS[0], 5)], "week date, run_id long")
    assert sorted(tuple(r) for r in extraction_status(week_runs, explained).collect()) == [
        (WEEKS[0], 1, "ok", "no_rule"), (WEEKS[0], 2, "no_offer", "not_extracted")]


def test_rows_of_the_previous_stored_week(spark):
    prices = [(WEEKS[0], 1, "0.1"), (WEEKS[1], 1, None), (WEEKS[2], 1, "0.3"), (WEEKS[1], 2, "0.2"), (WEEKS[2], 3, "0.4")]
    snapshot = spark.createDataFrame([(week, supplier, e and Decimal(e), None) for week, supplier, e in prices],
                                     "week date, supplier_id long, e_reg decimal(18,9), e_web decimal(18,9)")
    got = join_previous(snapshot, previous_weeks(snapshot.select("week"))).collect()
    assert sorted((r.week, r.supplier_id, r.prev_week, r.had_prev, r.prev_e_reg) for r in got) == [
        (WEEKS[1], 1, WEEKS[0], True, Decimal("0.1")), (WEEKS[1], 2, WEEKS[0], False, None),
        (WEEKS[2], 1, WEEKS[1], True, None), (WEEKS[2], 3, WEEKS[1], False, None)]


def test_report_texts(spark):
    prices = "e_reg p1_reg p2_reg e_web p1_web p2_web bill_month bill_month_taxed".split()
    figures = [Decimal(n) if n else None for n in ("0.12345", "30.005", "5", "", "0", "-1.005", "", "61.995")]
    snapshot = spark.createDataFrame([(WEEKS[0], 1, 7, "Sol", *figures)], "week date, supplier_id long, ord int, brand string, "
                                     + ", ".join(f"{p} decimal(18,9)" for p in prices))
    comparison = spark.createDataFrame(
        [(WEEKS[1], 1, 7, None, Decimal("0.1"), Decimal("0.125"), Decimal("-0.025"), -20.0, None, None, None, 12.345)],
        "week date, supplier_id long, ord int, brand string, cur_reg decimal(18,9), prev_reg decimal(18,9), diff_reg decimal(18,9), "
        "pct_reg double, cur_web decimal(18,9), prev_web decimal(18,9), diff_web decimal(18,9), pct_web double")
    got = {r.report: tuple(r)[1:] for r in report_table(snapshot, comparison).collect()}
    assert got == {
        "snapshot": (WEEKS[0], 1, 7, "Sol", "0.1235", "30.01", "5.00", "", "0.00", "-1.01", "No disponible", "62.00"),
        "comparison": (WEEKS[1], 1, 7, "", "0.1000", "0.1250", "-0.0250", "-20.00%", "", "", "", "12.35%")}


def test_last_row_of_a_supplier_name(spark):
    names = [(1, "Energía Sur"), (2, " ENERGIA SUR "), (3, "  "), (4, None), (5, "Norte")]
    cells = [(9, "May", row, col, name) for row, name in names for col in (0, 1)]
    legacy = spark.createDataFrame([*cells, cells[0]], "workbook_id long, sheet string, row_no long, col_no int, value string")
    got = dedupe_suppliers(legacy).orderBy("row_no").collect()
    assert [tuple(r) for r in got] == [(9, "May", "energia sur", 2, " ENERGIA SUR ", 2), (9, "May", "norte", 5, "Norte", 1)]
