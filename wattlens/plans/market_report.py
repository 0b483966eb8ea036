"""The weekly market report, read from the stored history alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.plans.analytics import coverage_summary, market_price_index


def market_report(history: DataFrame) -> DataFrame:
    """Per stored week: source coverage, the price index and the three cheapest suppliers.

    ``history`` holds weekly snapshot rows.  Ties go to the lower supplier_id; a week
    without any bill has an empty list and no cheapest bill.
    """
    coverage = coverage_summary(history).drop("with_both")
    index = market_price_index(history).drop("suppliers")
    # A week has one bill per catalog supplier, so its list is as short as the catalog.
    bill = F.when(F.col("bill_month_taxed").isNotNull(), F.struct("bill_month_taxed", "supplier_id"))
    bills = (history.groupBy("week")
             .agg(F.slice(F.array_sort(F.collect_list(bill)), 1, 3).alias("lowest")))
    return (coverage.join(index, "week").join(bills, "week")
            .select("week", "suppliers", "with_reg", "with_web", "with_either", "mean_e", "min_e",
                    "max_e", "prev_mean_e", "change_pct",
                    F.col("lowest.supplier_id").alias("cheapest"),
                    F.get("lowest", F.lit(0))["bill_month_taxed"].alias("cheapest_bill")))
