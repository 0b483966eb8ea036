"""Web source: price triples read from suppliers' captured pages by their rule sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.operators.dimensions import expand_by
from wattlens.operators.site_rules import rule_table, with_rule_prices
from wattlens.sources.captures import follow_asset_links, latest_pages

ASSET_RULE = 15


def priced_pages(pages: DataFrame, site_pages: DataFrame, catalog: DataFrame,
                 rules: DataFrame | None = None, captured: bool = False) -> DataFrame:
    """Add rule_id, e, p1, p2 to page captures (run_id, supplier_id, url, body).

    Only pages whose rule reads a linked script asset are joined to the assets of
    their run; each page is decoded, stripped of tags and read in one go.
    """
    with_rule = pages.join(catalog.select("supplier_id", "rule_id"), "supplier_id", "left")
    needs_asset = with_rule.where(F.col("rule_id") == ASSET_RULE)
    others = with_rule.where(~(F.col("rule_id") == ASSET_RULE) | F.col("rule_id").isNull())
    linked = (follow_asset_links(needs_asset, site_pages)
              .drop("link", "asset_url"))
    staged = linked.unionByName(others.withColumn("asset_body", F.lit(None).cast("string")))
    priced = with_rule_prices(staged, rules, captured=captured)
    extra = [f"{c}_captured" for c in ("e", "p1", "p2")] if captured else []
    return priced.select(*[c for c in pages.columns if c != "body"], "rule_id", "e", "p1", "p2",
                         *extra)


def extract_page_prices(site_pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """One validated, annualised web price triple per distinct captured page."""
    pages = (site_pages.where(F.col("kind") == "page").distinct()
             .select("run_id", "supplier_id", "url", "fetched_ts", "body"))
    return priced_pages(pages, site_pages, catalog).select(
        "run_id", "supplier_id", "url", "fetched_ts", "rule_id", "e", "p1", "p2")


def site_prices(collection_runs: DataFrame, site_pages: DataFrame, catalog: DataFrame,
                expand=expand_by) -> DataFrame:
    """Per run and catalog supplier: the web triple of the supplier's latest page.

    Status ``no_rule`` (no rule set; prices null), ``ok`` (e or p1 found) or
    ``not_extracted`` (also without a page or with an empty capture).
    """
    chosen = latest_pages(site_pages).select("run_id", "supplier_id", "url", "body")
    priced = priced_pages(chosen, site_pages, catalog).select(
        "run_id", "supplier_id", "e", "p1", "p2")
    runs = collection_runs.select("run_id").distinct()
    grid = expand(runs, catalog.select("supplier_id", "rule_id"))
    rows = grid.join(priced, ["run_id", "supplier_id"], "left")
    has_rule = F.col("rule_id").isNotNull()
    status = (F.when(~has_rule, F.lit("no_rule"))
              .when(F.col("e").isNotNull() | F.col("p1").isNotNull(), F.lit("ok"))
              .otherwise(F.lit("not_extracted")))
    return rows.select("run_id", "supplier_id", status.alias("status"),
                       *[F.when(has_rule, F.col(c)).alias(c) for c in ("e", "p1", "p2")])


def _page_rows(site_pages: DataFrame) -> DataFrame:
    return (site_pages.where(F.col("kind") == "page").distinct()
            .select("run_id", "supplier_id", "url", "fetched_ts", "body"))


def captured_and_final(site_pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per page: the prices its rule captured (unvalidated, unscaled) and the final ones."""
    pages = _page_rows(site_pages)
    rows = priced_pages(pages, site_pages, catalog, captured=True)
    first = F.get("tiers", F.lit(0))
    rules = rule_table(site_pages.sparkSession).select("rule_id", *[first[name].alias(name) for name in ("gate", "factor", "p2_from_p1")])
    return rows.join(rules, "rule_id", "left")


def validate_prices(site_pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per page: captured energy and power, validated triple, the gate and the outcome.

    Outcome: ``no_rule``, ``nothing_captured``, ``rejected`` (a needed field
    missing, an unreadable number or energy outside 0.05-0.30 under a row gate),
    ``energy_dropped`` (field gate) or ``kept``.
    """
    rows = captured_and_final(site_pages, catalog)
    got = [F.col(f"{c}_captured").isNotNull() for c in ("e", "p1", "p2")]
    final_any = F.col("e").isNotNull() | F.col("p1").isNotNull() | F.col("p2").isNotNull()
    outcome = (F.when(F.col("rule_id").isNull(), F.lit("no_rule"))
               .when(~(got[0] | got[1] | got[2]), F.lit("nothing_captured"))
               .when(~final_any, F.lit("rejected"))
               .when(got[0] & F.col("e").isNull(), F.lit("energy_dropped"))
               .otherwise(F.lit("kept")))
    return rows.select("run_id", "supplier_id", "url", "fetched_ts", "rule_id", "gate",
                       "e_captured", "e", "p1", "p2", outcome.alias("outcome"))


def annualize_power(site_pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per page with a power capture: the captured rate, the rule's factor and EUR/kW/year."""
    rows = captured_and_final(site_pages, catalog)
    return (rows.where(F.col("p1_captured").isNotNull() | F.col("p2_captured").isNotNull())
            .select("run_id", "supplier_id", "url", "fetched_ts", "rule_id", "factor",
                    "p1_captured", "p2_captured", "p1", "p2"))


def web_offpeak_defaults(site_pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per page with a final p1: whether its p2 was copied from p1 by the rule."""
    rows = captured_and_final(site_pages, catalog).where(F.col("p1").isNotNull())
    return rows.select(
        F.lit("web").alias("source"), "run_id", F.lit(None).cast("long").alias("profile_id"),
        F.lit(None).cast("string").alias("offer_id"), "supplier_id", "url", "p1",
        F.col("p2_captured").alias("p2_found"), "p2",
        (F.col("p2_captured").isNull() & F.col("p2").isNotNull()).alias("defaulted"))
