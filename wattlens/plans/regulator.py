"""Regulator source: one chosen offer and price triple per listing and supplier.

Plan shape: scan listings -> fixed offers -> match to suppliers (distinct retailer
names against the catalog) -> exclusions -> one grouped aggregation choosing the
offer -> join the chosen offers' description texts -> parse prices only for those
texts -> discount overrides.  The full listing x supplier grid is added last, so
the heavy text work never runs for suppliers without an offer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.functions.numbers import PRICE
from wattlens.operators.descriptions import apply_discount_overrides, with_offer_prices
from wattlens.operators.dimensions import expand_by
from wattlens.operators.offers import LISTING, candidate_summary, candidates
from wattlens.sources.captures import scan_offer_details, scan_offers

KEY = [*LISTING, "supplier_id"]


def chosen_offers(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Candidate counts and the chosen offer per (run_id, profile_id, supplier_id)."""
    summary = candidate_summary(candidates(offers, catalog), catalog)
    return summary.select(*KEY, "candidates", "single_rate_candidates",
                          F.col("pick.offer_id").alias("offer_id"),
                          F.col("pick.name").alias("offer_name"),
                          F.col("pick.pos").alias("pos"),
                          F.col("pick.preferred").alias("preferred"))


def attach_details(picks: DataFrame, details: DataFrame) -> DataFrame:
    """Look up each chosen offer's description; ``found`` tells whether one exists."""
    texts = details.select(*LISTING, "offer_id", "text", F.lit(True).alias("found"))
    return (picks.join(texts, [*LISTING, "offer_id"], "left")
            .withColumn("found", F.coalesce(F.col("found"), F.lit(False))))


def priced_picks(offers: DataFrame, offer_details: DataFrame, catalog: DataFrame) -> DataFrame:
    """Candidate summary per listing and supplier, with the chosen offer's prices.

    Rows without a chosen offer keep null text and prices.  ``e_parsed`` is the
    parsed energy before a discount override, ``override`` the figure found.
    """
    summary = chosen_offers(offers, catalog)
    with_text = attach_details(summary, scan_offer_details(offer_details))
    rules = catalog.select("supplier_id", "discount_rule")
    priced = with_offer_prices(with_text).join(rules, "supplier_id", "left")
    return apply_discount_overrides(priced)


def regulator_prices(offer_lists: DataFrame, offer_details: DataFrame, catalog: DataFrame,
                     expand=expand_by) -> DataFrame:
    """Every requested (run_id, profile_id) times every supplier, with offer, status, prices.

    Status: ``no_offer`` (no fixed candidate after exclusions), ``no_single_rate``
    (candidates, none single-rate), ``error`` (no usable description), ``ok`` (all
    three prices) or ``partial``.
    """
    picked = priced_picks(scan_offers(offer_lists), offer_details, catalog).select(
        *KEY, "candidates", "single_rate_candidates", "offer_id", "offer_name", "found",
        "e", "p1", "p2")

    listings = offer_lists.select(*LISTING).distinct()
    grid = expand(listings, catalog.select("supplier_id"))
    rows = grid.join(picked, KEY, "left")
    status = (F.when(F.coalesce(F.col("candidates"), F.lit(0)) == 0, F.lit("no_offer"))
              .when(F.col("single_rate_candidates") == 0, F.lit("no_single_rate"))
              .when(~F.col("found"), F.lit("error"))
              .when(F.col("e").isNotNull() & F.col("p1").isNotNull() & F.col("p2").isNotNull(),
                    F.lit("ok"))
              .otherwise(F.lit("partial")))
    has_detail = F.coalesce(F.col("found"), F.lit(False))
    return rows.select(
        *KEY, "offer_id", "offer_name", status.alias("status"),
        *[F.when(has_detail, F.col(c)).cast(PRICE).alias(c) for c in ("e", "p1", "p2")])
