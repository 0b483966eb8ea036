"""Weekly snapshot and week-on-week comparison, the two stored history tables.

Snapshot plan: the week table (latest counted run per week) restricts every
capture scan to the runs that stand for a week, and the regulator scans to the
default profile, before any parsing happens.  Regulator and web triples are then
placed side by side for every week and catalog supplier, resolved per field and
priced with the default profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.functions.numbers import PRICE
from wattlens.operators.dimensions import expand_by
from wattlens.operators.history import counted_runs, latest_run_per_week, previous_weeks
from wattlens.operators.pricing import (bill_month, change, discrepancy_flags, move,
                                        power_missing, resolved, with_taxes)
from wattlens.plans.regulator import regulator_prices
from wattlens.plans.site import site_prices

DEFAULT_PROFILE = 1
TRIPLE = ["e", "p1", "p2"]
SNAPSHOT_PRICES = ["e_reg", "p1_reg", "p2_reg", "e_web", "p1_web", "p2_web"]
SNAPSHOT_COLUMNS = ["week", "supplier_id", "ord", "brand", *SNAPSHOT_PRICES,
                    "bill_month", "bill_month_taxed", "e_differs", "p1_differs", "p2_differs",
                    "power_missing"]
COMPARISON_COLUMNS = ["week", "supplier_id", "ord", "brand", "prev_week",
                      "cur_reg", "prev_reg", "diff_reg", "pct_reg", "move_reg",
                      "cur_web", "prev_web", "diff_web", "pct_web", "move_web"]


def only_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep rows of ``df`` whose run_id is in ``runs``."""
    return df.join(runs.select("run_id").distinct(), "run_id", "left_semi")


def explained_sources(runs: DataFrame, catalog: DataFrame, offer_lists: DataFrame,
                      offer_details: DataFrame, site_pages: DataFrame,
                      expand=expand_by) -> DataFrame:
    """Regulator (default profile) and web triples for every given run and supplier, each
    with the status that explains it.

    ``runs`` holds the run_ids to report; captures are restricted to them first.
    Nothing is taken from other runs.
    """
    run_ids = runs.select("run_id").distinct()
    lists = only_runs(offer_lists.where(F.col("profile_id") == DEFAULT_PROFILE), run_ids)
    details = only_runs(offer_details.where(F.col("profile_id") == DEFAULT_PROFILE), run_ids)
    reg = (regulator_prices(lists, details, catalog, expand)
           .select("run_id", "supplier_id", F.col("status").alias("reg_status"),
                   *[F.col(c).alias(f"{c}_reg") for c in TRIPLE]))
    web = (site_prices(run_ids, only_runs(site_pages, run_ids), catalog, expand)
           .select("run_id", "supplier_id", F.col("status").alias("web_status"),
                   *[F.col(c).alias(f"{c}_web") for c in TRIPLE]))
    grid = expand(run_ids, catalog.select("supplier_id"))
    return (grid.join(reg, ["run_id", "supplier_id"], "left")
            .join(web, ["run_id", "supplier_id"], "left"))


def merge_sources(runs: DataFrame, catalog: DataFrame, offer_lists: DataFrame,
                  offer_details: DataFrame, site_pages: DataFrame,
                  expand=expand_by) -> DataFrame:
    """The prices of ``explained_sources`` alone."""
    merged = explained_sources(runs, catalog, offer_lists, offer_details, site_pages, expand)
    return merged.drop("reg_status", "web_status")


def extraction_status(week_runs: DataFrame, explained: DataFrame) -> DataFrame:
    """Per week and supplier, a status explaining each source's prices.

    A run without a listing for the default profile has no offers, and a supplier
    without pages nothing that could be extracted.
    """
    rows = explained.join(week_runs.select("week", "run_id"), "run_id")
    return rows.select("week", "supplier_id",
                       F.coalesce("reg_status", F.lit("no_offer")).alias("reg_status"),
                       F.coalesce("web_status", F.lit("not_extracted")).alias("web_status"))


def default_profile(profiles: DataFrame) -> DataFrame:
    return (profiles.where(F.col("profile_id") == DEFAULT_PROFILE)
            .select("kw", "kwh", "excise", "vat", F.lit(DEFAULT_PROFILE).cast("long").alias("_p")))


def price_snapshot(merged: DataFrame, catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add catalog fields, bills for the default profile and discrepancy flags."""
    names = catalog.select("supplier_id", "ord", "brand")
    staged = (merged.join(names, "supplier_id", "left")
              .withColumn("_p", F.lit(DEFAULT_PROFILE).cast("long"))
              .join(default_profile(profiles), "_p", "left"))
    e, p1, p2 = resolved("e"), resolved("p1"), resolved("p2")
    bill = bill_month(e, p1, p2, F.col("kw"), F.col("kwh"))
    return staged.select(
        "week", "supplier_id", "ord", "brand",
        *[F.col(c).cast(PRICE).alias(c) for c in SNAPSHOT_PRICES],
        bill.alias("bill_month"),
        with_taxes(bill, F.col("excise"), F.col("vat")).alias("bill_month_taxed"),
        *discrepancy_flags(),
        power_missing(e, p1, p2).alias("power_missing"))


def weekly_snapshot(collection_runs: DataFrame, catalog: DataFrame, offer_lists: DataFrame,
                    offer_details: DataFrame, site_pages: DataFrame, profiles: DataFrame,
                    weeks: DataFrame | None = None, expand=expand_by) -> DataFrame:
    """Per stored week and catalog supplier: both sources, bills and flags.

    ``weeks`` optionally restricts the result to some weeks (rows with ``week``).
    """
    week_runs = latest_run_per_week(collection_runs).select("week", "run_id")
    if weeks is not None:
        week_runs = week_runs.join(weeks.select("week").distinct(), "week", "left_semi")
    merged = merge_sources(week_runs, catalog, offer_lists, offer_details, site_pages, expand)
    with_week = merged.join(week_runs, "run_id", "inner").drop("run_id")
    return price_snapshot(with_week, catalog, profiles).select(*SNAPSHOT_COLUMNS)


def weekly_comparison(snapshot: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Energy changes per supplier and source against the previous stored week.

    ``pairs`` (week, prev_week) limits the result to some weeks; by default every
    stored week is compared.
    """
    pairs = previous_weeks(snapshot.select("week")) if pairs is None else pairs
    cur = snapshot.join(pairs, "week", "inner")
    prev = snapshot.select(F.col("week").alias("prev_week"), "supplier_id",
                           F.col("e_reg").alias("prev_reg"), F.col("e_web").alias("prev_web"))
    joined = cur.join(prev, ["prev_week", "supplier_id"], "left")
    cols = []
    for s in ("reg", "web"):
        cur_c, prev_c = F.col(f"e_{s}"), F.col(f"prev_{s}")
        diff, pct = change(cur_c, prev_c)
        cols += [cur_c.alias(f"cur_{s}"), prev_c.alias(f"prev_{s}"), diff.alias(f"diff_{s}"),
                 pct.alias(f"pct_{s}"), move(diff).alias(f"move_{s}")]
    return joined.select("week", "supplier_id", "ord", "brand", "prev_week", *cols)


def snapshot_runs(collection_runs: DataFrame) -> DataFrame:
    """Counted runs with their week (re-exported for jobs that need run weeks)."""
    return counted_runs(collection_runs)


# DuckDB SQL over a stored weekly snapshot table (view ``weekly_snapshot``) stating
# what weekly_comparison returns; the tests compare the two.
WEEKLY_COMPARISON_OVER_SNAPSHOT = """
WITH weeks AS (SELECT DISTINCT week FROM weekly_snapshot),
pairs AS (SELECT week, lag(week) OVER (ORDER BY week) AS prev_week FROM weeks),
j AS (
  SELECT c.week, c.supplier_id, c.ord, c.brand, pr.prev_week,
         c.e_reg AS cur_reg, p.e_reg AS prev_reg, c.e_web AS cur_web, p.e_web AS prev_web
  FROM weekly_snapshot c JOIN pairs pr ON c.week = pr.week AND pr.prev_week IS NOT NULL
  LEFT JOIN weekly_snapshot p ON p.week = pr.prev_week AND p.supplier_id = c.supplier_id)
SELECT week, supplier_id, ord, brand, prev_week,
       cur_reg, prev_reg,
       CASE WHEN prev_reg <> 0 THEN cur_reg - prev_reg END AS diff_reg,
       CASE WHEN prev_reg <> 0 THEN CAST(cur_reg - prev_reg AS DOUBLE) / CAST(prev_reg AS DOUBLE) * 100
       END AS pct_reg,
       CASE WHEN prev_reg <> 0 AND cur_reg - prev_reg > 0.01 THEN 'up'
            WHEN prev_reg <> 0 AND cur_reg - prev_reg < -0.01 THEN 'down' END AS move_reg,
       cur_web, prev_web,
       CASE WHEN prev_web <> 0 THEN cur_web - prev_web END AS diff_web,
       CASE WHEN prev_web <> 0 THEN CAST(cur_web - prev_web AS DOUBLE) / CAST(prev_web AS DOUBLE) * 100
       END AS pct_web,
       CASE WHEN prev_web <> 0 AND cur_web - prev_web > 0.01 THEN 'up'
            WHEN prev_web <> 0 AND cur_web - prev_web < -0.01 THEN 'down' END AS move_web
FROM j
"""
