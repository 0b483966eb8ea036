"""Reconciling the two sources and estimating bills.

Per field the regulator price wins when present, otherwise the web price; a row
may mix sources.  The monthly bill is ``e*kwh + (p1+p2)*kw/12`` with a missing
power counting as 0 (so energy-only suppliers are flagged ``power_missing``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.functions.numbers import PRICE

FIELDS = ("e", "p1", "p2")
# Disagreement thresholds between sources: energy in EUR/kWh, power in EUR/kW/year.
THRESHOLDS = {"e": "0.01", "p1": "0.05", "p2": "0.05"}
# A week-on-week energy move smaller than this (EUR/kWh) is no move.
MOVE_THRESHOLD = "0.01"


def resolved(field: str) -> Column:
    return F.coalesce(F.col(f"{field}_reg"), F.col(f"{field}_web"))


def resolve_sources(snapshot: DataFrame) -> DataFrame:
    """Add resolved e, p1, p2 and the source each came from ('reg', 'web' or null)."""
    out = snapshot
    for f in FIELDS:
        out = (out.withColumn(f, resolved(f).cast(PRICE))
               .withColumn(f"{f}_source",
                           F.when(F.col(f"{f}_reg").isNotNull(), F.lit("reg"))
                           .when(F.col(f"{f}_web").isNotNull(), F.lit("web"))))
    return out


def bill_month(e: Column, p1: Column, p2: Column, kw: Column, kwh: Column) -> Column:
    """Monthly bill before taxes; null without energy, a missing power counts as 0."""
    power = (F.coalesce(p1, F.lit(0).cast(PRICE)) + F.coalesce(p2, F.lit(0).cast(PRICE)))
    return F.when(e.isNotNull(),
                  e.cast("double") * kwh + power.cast("double") * kw / F.lit(12.0))


def with_taxes(bill: Column, excise: Column, vat: Column) -> Column:
    """Excise then VAT, compounded and unrounded; null stays null."""
    return bill * (F.lit(1.0) + excise) * (F.lit(1.0) + vat)


def power_missing(e: Column, p1: Column, p2: Column) -> Column:
    return e.isNotNull() & (p1.isNull() | p2.isNull())


def discrepancy_flags() -> list[Column]:
    """e_differs, p1_differs, p2_differs: both sources present and beyond threshold."""
    flags = []
    for f in FIELDS:
        gap = F.abs(F.col(f"{f}_reg") - F.col(f"{f}_web"))
        flags.append(F.coalesce(gap > F.lit(THRESHOLDS[f]).cast(PRICE), F.lit(False))
                     .alias(f"{f}_differs"))
    return flags


def change(cur: Column, prev: Column) -> tuple[Column, Column]:
    """(diff, pct) of a price change; both null if either side is null or prev is 0."""
    valid = cur.isNotNull() & prev.isNotNull() & (prev != 0)
    diff = F.when(valid, (cur - prev).cast(PRICE))
    pct = F.when(valid, (cur - prev).cast("double") / prev.cast("double") * F.lit(100.0))
    return diff, pct


def move(diff: Column) -> Column:
    """'up' or 'down' when the change exceeds the move threshold, else null."""
    t = F.lit(MOVE_THRESHOLD).cast(PRICE)
    return F.when(diff > t, F.lit("up")).when(diff < -t, F.lit("down"))
