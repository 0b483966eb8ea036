"""Site rules given as rows, and the audit of the catalog's hints, on rows made up here."""

import datetime as dt
from decimal import Decimal

from wattlens.operators.custom_rules import CUSTOM_SCHEMA, checked_rules, custom_prices, default_rules
from wattlens.operators.offers import catalog_hint_audit, exclude_offers

CATALOG = "supplier_id long, rule_id int, legal_key string, search string, exclude string"
OFFERS = "run_id long, profile_id long, pos int, offer_id string, retailer string, name string, tariff_type string, single_rate boolean"


def test_rejected_rules_leave_the_others(spark):
    catalog = spark.createDataFrame([(i, None, "K", None, None) for i in range(1, 6)], CATALOG)
    rules = spark.createDataFrame([
        (1, "e", "luz (24h)", "€/kWh", None), (1, "p1", "punta", "€/kW", 12), (1, "p2", "valle", None, None), (2, "e", " ", None, None),
        (3, "e", "luz", None, None), (3, "e", "gas", None, None), (4, "tax", "iva", None, 1), (9, "e", "luz", None, None), (5, None, "luz", None, None)], CUSTOM_SCHEMA)
    checked = checked_rules(rules, catalog)
    assert {(r.supplier_id, r.field, r.label): r.reason for r in checked.collect()} == {
        (1, "e", "luz (24h)"): None, (1, "p1", "punta"): None, (1, "p2", "valle"): "power without a factor", (2, "e", " "): "no label",
        (3, "e", "luz"): "several rules for one field", (3, "e", "gas"): "several rules for one field",
        (4, "tax", "iva"): "unknown field", (9, "e", "luz"): "unknown supplier", (5, None, "luz"): "unknown field"}
    texts = ["Luz (24h) 0,9 €/kWhora LUZ (24H)0,123€/kWh Punta 3,001 €/kW", "Luz (24h)  0,123 €/kWh", "luz (24h) 0,400 €/kWh punta 3,0 €/kW", None]
    pages = spark.createDataFrame([(i, s, "u", None, text) for i, text in enumerate(texts) for s in (1, 2)],
                                  "run_id long, supplier_id long, url string, fetched_ts timestamp, text string")
    got = {r.run_id: (r.e, r.p1, r.p2) for r in custom_prices(pages, checked.where("reason IS NULL")).collect()}
    assert got == {0: (Decimal("0.123"), Decimal("36.01"), None), 1: (None,) * 3, 2: (None,) * 3, 3: (None,) * 3}


def test_default_rules(spark):
    catalog = spark.createDataFrame([(1, None, "K", None, None), (2, 10, "K", None, None), (3, 4, "K", None, None)], CATALOG)
    assert sorted((r.supplier_id, r.field, r.factor) for r in default_rules(catalog).collect() if r.field != "e") == [(2, "p1", 365), (2, "p2", 365)]
    assert {r.supplier_id for r in default_rules(catalog).collect()} == {1, 2}


def test_hints_that_no_longer_work(spark):
    catalog = spark.createDataFrame([(1, None, "ACME", "plan", None), (2, None, "BETA", "solar", "("), (3, None, "GAMMA", None, "fija"),
                                     (4, None, "DELTA", None, ""), (5, None, "OMEGA", "noche", None)], CATALOG)
    offers = spark.createDataFrame([
        (1, 1, 0, "a", "Acme SL", "Plan A", "TE", True), (1, 1, 1, "b", "Beta", "(Solar)", "TE", True), (1, 1, 2, "c", "Gamma", "Fija", "TE", True),
        (1, 1, 3, "o", "Omega", "Noche", "TE", True), (2, 1, 0, "o", "Omega", "Dia", "TE", True)], OFFERS)
    days = [dt.datetime(2024, 1, day) for day in (1, 8)]
    runs = spark.createDataFrame([(1, days[0]), (1, days[0]), (2, days[1])], "run_id long, run_ts timestamp")
    got = {r.supplier_id: tuple(r)[1:] for r in catalog_hint_audit(offers, runs, catalog).collect()}
    assert got == {1: (True, 1, 1, 1, days[0], days[0], days[0], "ok"), 2: (False, 1, 1, 1, days[0], days[0], days[0], "bad_exclude"),
                   3: (True, 1, 0, 0, days[0], None, None, "no_choice"), 4: (True, 0, 0, 0, None, None, None, "no_match"),
                   5: (True, 2, 2, 1, days[1], days[1], days[0], "old_search")}
    matched = spark.createDataFrame([(2, "(solar)"), (3, "Tarifa FIJA"), (3, None)], "supplier_id long, name string")
    assert sorted(r.supplier_id for r in exclude_offers(matched, catalog).collect()) == [2, 3]
