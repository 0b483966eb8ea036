"""Core jobs compared row by row with the brute-force versions."""

import math

import pytest

from tests import brute
from wattlens.plans.regulator import regulator_prices
from wattlens.plans.site import site_prices
from wattlens.plans.snapshot import weekly_snapshot
from wattlens.sources.captures import scan_offer_details, scan_offers
from wattlens.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(data_root, request):
    """sf0.01, and the small copy with nulls, repeated rows and repeated keys."""
    return f"{data_root}/{request.param}"


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_scan_offers(spark, root):
    want = brute.scan_offers(brute.load(root, "offer_lists"))
    got = scan_offers(Tables(spark, root).offer_lists).collect()
    want_rows = {(r["run_id"], r["profile_id"], r["pos"]): r for rows in want.values() for r in rows}
    assert len(got) == len(want_rows)
    for g in got:
        w = want_rows[(g.run_id, g.profile_id, g.pos)]
        assert g.asDict() == w


def test_scan_offer_details(spark, root):
    want = brute.scan_details(brute.load(root, "offer_details"))
    got = {(r.run_id, r.profile_id, r.offer_id): r.text
           for r in scan_offer_details(Tables(spark, root).offer_details).collect()}
    assert got == want


def test_regulator_prices(spark, root):
    t = Tables(spark, root)
    want = brute.regulator_prices(brute.load(root, "offer_lists"), brute.load(root, "offer_details"),
                                  brute.load(root, "supplier_catalog"))
    got = regulator_prices(t.offer_lists, t.offer_details, t.supplier_catalog).collect()
    assert len(got) == len(want)
    diffs = []
    for g in got:
        w = want[(g.run_id, g.profile_id, g.supplier_id)]
        for c in ("status", "offer_id", "offer_name", "e", "p1", "p2"):
            if g[c] != w[c]:
                diffs.append((g.run_id, g.profile_id, g.supplier_id, c, g[c], w[c]))
    assert not diffs, diffs[:10]


def test_site_prices(spark, root):
    t = Tables(spark, root)
    want = brute.site_prices(brute.load(root, "collection_runs"), brute.load(root, "site_pages"),
                             brute.load(root, "supplier_catalog"))
    got = site_prices(t.collection_runs, t.site_pages, t.supplier_catalog).collect()
    assert len(got) == len(want)
    diffs = []
    for g in got:
        w = want[(g.run_id, g.supplier_id)]
        for c in ("status", "e", "p1", "p2"):
            if g[c] != w[c]:
                diffs.append((g.run_id, g.supplier_id, c, g[c], w[c]))
    assert not diffs, diffs[:10]


def test_weekly_snapshot(spark, root):
    t = Tables(spark, root)
    want = brute.weekly_snapshot(root)
    got = weekly_snapshot(t.collection_runs, t.supplier_catalog, t.offer_lists, t.offer_details,
                          t.site_pages, t.consumption_profiles).collect()
    assert len(got) == len(want)
    diffs = []
    for g in got:
        w = want[(g.week, g.supplier_id)]
        for c, v in w.items():
            if not _same(g[c], v):
                diffs.append((g.week, g.supplier_id, c, g[c], v))
    assert not diffs, diffs[:10]
