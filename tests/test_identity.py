"""Retailer identities equal connected components found by a plain union-find."""

from wattlens import jobs
from wattlens.plans.identity import retailer_identities


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_offer = {}
    for retailer, offer in pairs:
        find(retailer)
        if offer in by_offer:
            a, b = find(retailer), find(by_offer[offer])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_offer[offer] = retailer
    groups = {}
    for name in parent:
        groups.setdefault(find(name), []).append(name)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _got(df):
    return {r.retailer: (r.identity, r.size) for r in df.collect()}


def test_long_chain_converges(spark):
    # Names linked in a chain of 30 offers: the component spans the whole chain.
    rows = [(f"R{i:02d}", f"o{i}") for i in range(30)] + [(f"R{i + 1:02d}", f"o{i}") for i in range(30)]
    rows += [("Lone", "x1"), (None, "o1"), ("Other", None)]
    df = spark.createDataFrame(rows, "retailer string, offer_id string")
    want = _components([r for r in rows if r[0] is not None and r[1] is not None])
    assert _got(retailer_identities(df)) == want
    assert want["R30"] == ("R00", 31)


def test_matches_union_find_on_tables(spark, data_root):
    for scale in ("sf0.01", "odd"):
        root = f"{data_root}/{scale}"
        offers = jobs.scan_offers(spark, root).where("retailer IS NOT NULL AND offer_id IS NOT NULL")
        pairs = [(r.retailer, r.offer_id) for r in offers.select("retailer", "offer_id").collect()]
        assert _got(jobs.retailer_identity_resolution(spark, root)) == _components(pairs)
