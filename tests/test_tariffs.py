"""Offers over time and cheaper offers, worked out by hand.  All rows are made up."""

import datetime as dt

from wattlens.plans.analytics import profile_cheapest_changes

DAYS = [dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc) for day in (1, 2, 8, 9, 10)]


def _runs(spark):
    """Runs 1 to 5, the fourth unfinished and the first recorded twice."""
    rows = [(n, day, None if n == 4 else day) for n, day in enumerate(DAYS, 1)]
    return spark.createDataFrame([*rows, rows[0]], "run_id long, run_ts timestamp, finished_ts timestamp")


def _text(e, p1="30,00"):
    return f"Término de potencia: P1 {p1} P2 5,00 Término de energía: {e} €/kWh"


def test_cheapest_supplier_changes(spark):
    weeks = [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 22)]
    best = [(weeks[0], 1, 5), (weeks[1], 1, 5), (weeks[2], 1, 6), (weeks[0], 2, 5), (weeks[2], 2, 6)]
    cheapest = spark.createDataFrame([(*row, 40.0, False) for row in best],
                                     "week date, profile_id long, supplier_id long, bill_month_taxed double, "
                                     "power_missing boolean")
    pairs = spark.createDataFrame(list(zip(weeks[1:], weeks)), "week date, prev_week date")
    (row,) = profile_cheapest_changes(cheapest, pairs).collect()
    assert (row.week, row.profile_id, row.prev_week, row.prev_supplier_id, row.supplier_id) == (
        weeks[2], 1, weeks[1], 5, 6)
