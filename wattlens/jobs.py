"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

``root`` holds ``<table>.parquet`` for supplier_catalog, site_directory,
consumption_profiles, collection_runs, offer_lists, offer_details, site_pages and
legacy_history.  Each function returns a DataFrame; nothing is collected.  Jobs
that keep state (history, stream checkpoints) write below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.operators import custom_rules as cr
from wattlens.operators import descriptions as desc
from wattlens.operators import offers as off
from wattlens.operators import pages as pg
from wattlens.operators.dimensions import expand_by
from wattlens.operators.history import latest_run_per_week as _latest_run_per_week
from wattlens.operators.history import previous_weeks
from wattlens.operators.pricing import resolve_sources as _resolve
from wattlens.plans import analytics as an
from wattlens.plans import history_store as hs
from wattlens.plans import legacy_history as lh
from wattlens.plans import regulator as rg
from wattlens.plans import reports as rp
from wattlens.plans import site as st
from wattlens.plans import snapshot as sn
from wattlens.plans import tariffs as tf
from wattlens.session import checkpoint_root, scratch_dir
from wattlens.sources import archive as arc
from wattlens.sources import captures as cap
from wattlens.sources import catalog as cat
from wattlens.sources import legacy as lg
from wattlens.sources.tables import Tables, read_table_in_order


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ---------------------------------------------------------------- scans -----

def scan_offers(spark, root):
    """One row per offer entry of each effective listing, with its API position."""
    return cap.scan_offers(_t(spark, root).offer_lists)


def scan_offer_details(spark, root):
    """Description text per (run, profile, offer) from the effective detail response."""
    return cap.scan_offer_details(_t(spark, root).offer_details)


def clean_pages(spark, root):
    """Decoded and tag-stripped text of every captured page and asset."""
    return cap.clean_pages(_t(spark, root).site_pages)


def capture_archive(spark, root, path=None):
    """The one response that counts per request, stored by week and read back."""
    t, path = _t(spark, root), path or scratch_dir(spark, "capture-archive")
    arc.write_archive(arc.archived_captures(t.collection_runs, t.offer_lists, t.offer_details, t.site_pages), path)
    return spark.read.schema(arc.ARCHIVE_SCHEMA).parquet(path).select(*arc.COLUMNS)


def archived_snapshot(spark, root, path, weeks=None):
    """The weekly snapshot from the archive below ``path``; with ``weeks``, from their files only."""
    t, captures = _t(spark, root), arc.ArchivedTables(spark, path, weeks)
    wanted = None if weeks is None else spark.createDataFrame([(week,) for week in weeks], "week date")
    return sn.weekly_snapshot(t.collection_runs, t.supplier_catalog, captures.offer_lists, captures.offer_details,
                              captures.site_pages, t.consumption_profiles, weeks=wanted)


def scan_catalog(spark, root):
    """Supplier dimension with each supplier's site URL."""
    return cat.scan_catalog(_t(spark, root).supplier_catalog,
                            read_table_in_order(spark, root, "site_directory"))


def site_directory_audit(spark, root):
    """Directory brands missing, conflicting or unknown against the catalog."""
    return cat.site_directory_audit(_t(spark, root).supplier_catalog, _t(spark, root).site_directory)


def build_requests(spark, root):
    """Listing request parameters per counted run and consumption profile."""
    t = _t(spark, root)
    return cat.build_requests(t.collection_runs, t.consumption_profiles)


def latest_run_per_week(spark, root):
    """The run standing for each Monday-to-Sunday week."""
    return _latest_run_per_week(_t(spark, root).collection_runs)


# ------------------------------------------------------- regulator offers ---

def filter_fixed_offers(spark, root):
    """Fixed-price offers of every scanned listing."""
    return off.filter_fixed_offers(scan_offers(spark, root))


def match_suppliers(spark, root):
    """Each scanned offer paired with every supplier whose legal key its retailer contains."""
    t = _t(spark, root)
    m = off.match_suppliers(scan_offers(spark, root), t.supplier_catalog)
    return m.select("run_id", "profile_id", "pos", "supplier_id", "offer_id", "retailer", "name")


def exclude_offers(spark, root):
    """Matched offers kept after each supplier's exclusion expression."""
    t = _t(spark, root)
    m = off.match_suppliers(scan_offers(spark, root), t.supplier_catalog)
    return off.exclude_offers(m, t.supplier_catalog).select(
        "run_id", "profile_id", "pos", "supplier_id", "offer_id", "name")


def catalog_hint_audit(spark, root):
    """Catalog hints that are invalid or no longer find an offer."""
    t = _t(spark, root)
    return off.catalog_hint_audit(scan_offers(spark, root), t.collection_runs, t.supplier_catalog)


def pick_offer(spark, root):
    """One chosen offer per listing and supplier."""
    t = _t(spark, root)
    cands = off.candidates(scan_offers(spark, root), t.supplier_catalog)
    return off.pick_offer(cands, t.supplier_catalog)


def unmatched_suppliers(spark, root):
    """Suppliers without a fixed candidate in a listing, or without a single-rate one."""
    t = _t(spark, root)
    cands = off.candidates(scan_offers(spark, root), t.supplier_catalog)
    listings = t.offer_lists.select("run_id", "profile_id").distinct()
    return off.unmatched_suppliers(listings, cands, t.supplier_catalog, expand_by)


def attach_details(spark, root):
    """Description text of each chosen offer."""
    t = _t(spark, root)
    picks = pick_offer(spark, root)
    out = rg.attach_details(picks, cap.scan_offer_details(t.offer_details))
    return out.select("run_id", "profile_id", "supplier_id", "offer_id", "found", "text")


def offer_funnel(spark, root):
    """Per listing request: all offers, fixed ones and single-rate fixed ones."""
    t = _t(spark, root)
    return off.offer_funnel(t.offer_lists, cap.effective_listings(t.offer_lists))


def split_sections(spark, root):
    """Power and energy zones of every description."""
    return desc.split_sections(scan_offer_details(spark, root))


def extract_offer_prices(spark, root):
    """Price triple from every regulator offer description."""
    return desc.extract_offer_prices(scan_offer_details(spark, root))


def apply_discount_overrides(spark, root):
    """Chosen offers' prices after supplier-specific discount overrides."""
    t = _t(spark, root)
    priced = rg.priced_picks(scan_offers(spark, root), t.offer_details, t.supplier_catalog)
    return priced.where(F.col("pos").isNotNull()).select(
        "run_id", "profile_id", "supplier_id", "e", "p1", "p2")


def discount_override_audit(spark, root):
    """Regulator prices where a discount rule replaced the parsed energy price."""
    t = _t(spark, root)
    priced = rg.priced_picks(scan_offers(spark, root), t.offer_details, t.supplier_catalog)
    hit = priced.where(F.col("discount_rule").isNotNull() & F.col("override").isNotNull())
    return hit.select("run_id", "profile_id", "supplier_id", "discount_rule",
                      "e_parsed", F.col("e").alias("e_final"),
                      (F.col("e_parsed").isNull() | (F.col("e_parsed") != F.col("e"))).alias("changed"))


def regulator_prices(spark, root):
    """Chosen offer, price triple and status per listing request and supplier."""
    t = _t(spark, root)
    return rg.regulator_prices(t.offer_lists, t.offer_details, t.supplier_catalog)


def suspect_power_units(spark, root):
    """Regulator triples whose power looks daily, or whose energy was taken from power text."""
    prices = regulator_prices(spark, root).where(F.col("status").isin("ok", "partial"))
    reason = (F.when((F.col("p1") < 1) | (F.col("p2") < 1), F.lit("daily_power"))
              .when((F.col("e") == F.col("p1")) | (F.col("e") == F.col("p2")), F.lit("energy_is_power")))
    return (prices.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("run_id", "profile_id", "supplier_id", "e", "p1", "p2", "reason"))


def ambiguous_legal_keys(spark, root):
    """Supplier pairs whose legal keys both match one listed retailer name."""
    t = _t(spark, root)
    offers = scan_offers(spark, root)
    pairs = off.retailer_matches(offers, t.supplier_catalog)
    a = pairs.select("retailer", F.col("supplier_id").alias("supplier_a"))
    b = pairs.select("retailer", F.col("supplier_id").alias("supplier_b"))
    both = a.join(b, "retailer").where(F.col("supplier_a") < F.col("supplier_b"))
    counts = (offers.where(F.col("retailer").isNotNull()).groupBy("retailer")
              .agg(F.count_distinct("offer_id").alias("offers")))
    return both.join(counts, "retailer", "left").select(
        "supplier_a", "supplier_b", "retailer", F.coalesce(F.col("offers"), F.lit(0)).alias("offers"))


def retailer_identity_resolution(spark, root):
    """Retailer spellings grouped into identities through shared offer ids."""
    from wattlens.plans.identity import retailer_identities
    return retailer_identities(scan_offers(spark, root))


# ------------------------------------------------------------ web pages ---

def _page_texts(spark, root):
    return cap.clean_pages(_t(spark, root).site_pages.where(F.col("kind") == "page"))


def custom_site_rules(spark, root, rules=None):
    """Prices of pages by rules given as rows; those that fail the check are left out."""
    catalog = _t(spark, root).supplier_catalog
    checked = cr.checked_rules(cr.default_rules(catalog) if rules is None else rules, catalog)
    return cr.custom_prices(_page_texts(spark, root), checked.where("reason IS NULL"))


def extract_first_in_range(spark, root):
    """First energy price in range on every captured page."""
    return pg.extract_first_in_range(_page_texts(spark, root))


def extract_anchored_blocks(spark, root):
    """Each page narrowed to the product card after the default anchor."""
    return pg.extract_anchored_blocks(_page_texts(spark, root))


def extract_embedded_records(spark, root):
    """Product price records embedded as script data in pages and assets."""
    return pg.embedded_records(cap.clean_pages(_t(spark, root).site_pages))


def match_by_tolerance(spark, root):
    """Power prices of the first embedded record close to the visible energy price."""
    return pg.match_by_tolerance(_page_texts(spark, root))


def follow_asset_links(spark, root):
    """Each page with the body of the script asset it links."""
    sp = _t(spark, root).site_pages
    pages = (sp.where((F.col("kind") == "page") & F.col("body").isNotNull()).distinct()
             .select("run_id", "supplier_id", "url", "fetched_ts", "body"))
    return cap.follow_asset_links(pages, sp).select(
        "run_id", "supplier_id", "url", "fetched_ts", "link", "asset_url", "asset_body")


def extract_page_prices(spark, root):
    """Validated, annualised web triple per captured page by its rule set."""
    t = _t(spark, root)
    return st.extract_page_prices(t.site_pages, t.supplier_catalog)


def validate_prices(spark, root):
    """Per page: captured prices, the validated triple and what validation did."""
    t = _t(spark, root)
    return st.validate_prices(t.site_pages, t.supplier_catalog)


def annualize_power(spark, root):
    """Per page: captured power rates, the rule's unit factor and EUR/kW/year prices."""
    t = _t(spark, root)
    return st.annualize_power(t.site_pages, t.supplier_catalog)


def default_offpeak(spark, root):
    """Where P2 was copied from P1: regulator descriptions always, web pages by rule."""
    t = _t(spark, root)
    reg = desc.offpeak_defaults(scan_offer_details(spark, root))
    return reg.unionByName(st.web_offpeak_defaults(t.site_pages, t.supplier_catalog))


def site_prices(spark, root):
    """Web triple and status per run and catalog supplier."""
    t = _t(spark, root)
    return st.site_prices(t.collection_runs, t.site_pages, t.supplier_catalog)


def rule_hit_rate(spark, root):
    """Per rule set and week, how many pages yielded prices."""
    return an.rule_hit_rate(extract_page_prices(spark, root))


def page_change_detection(spark, root):
    """Runs where a supplier's web prices changed from its previous run with a page."""
    return an.page_change_detection(site_prices(spark, root), _t(spark, root).collection_runs)


# ----------------------------------------------------- snapshot history ---

def weekly_snapshot(spark, root):
    """Per week and supplier: both sources, bills and discrepancy flags."""
    t = _t(spark, root)
    return sn.weekly_snapshot(t.collection_runs, t.supplier_catalog, t.offer_lists,
                              t.offer_details, t.site_pages, t.consumption_profiles)


def _snapshot(spark, root):
    """The weekly snapshot, materialised once in the checkpoint folder.

    Jobs that read the snapshot several times (self-joins on the previous week,
    products with profiles) would otherwise rerun the whole capture pipeline per
    read.  The snapshot holds one row per week and supplier, so writing it is
    cheap, and the reliable checkpoint also survives the loss of an executor.
    """
    checkpoint_root(spark)
    return weekly_snapshot(spark, root).checkpoint(eager=True)


def merge_sources(spark, root):
    """Regulator and web triples side by side per counted run and supplier."""
    t = _t(spark, root)
    runs = t.collection_runs.where(F.col("finished_ts").isNotNull()).select("run_id").distinct()
    return sn.merge_sources(runs, t.supplier_catalog, t.offer_lists, t.offer_details, t.site_pages)


def resolve_sources(spark, root):
    """One price per field and week: the regulator's if present, else the web's."""
    return _resolve(_snapshot(spark, root)).select(
        "week", "supplier_id", "e", "p1", "p2", "e_source", "p1_source", "p2_source")


def estimate_bills(spark, root):
    """Monthly bill before taxes for the default profile."""
    return _snapshot(spark, root).select("week", "supplier_id", "bill_month", "power_missing")


def apply_taxes(spark, root):
    """Monthly bill with excise and VAT, compounded and unrounded."""
    return _snapshot(spark, root).select("week", "supplier_id", "bill_month_taxed")


def flag_discrepancies(spark, root):
    """Fields where regulator and web prices disagree beyond thresholds."""
    snap = _snapshot(spark, root)
    return snap.select("week", "supplier_id", "e_differs", "p1_differs", "p2_differs",
                       (F.col("e_differs") | F.col("p1_differs") | F.col("p2_differs")).alias("any_differs"))


def extraction_status(spark, root):
    """Per week and supplier, a status explaining each source's prices."""
    t = _t(spark, root)
    week_runs = _latest_run_per_week(t.collection_runs)
    explained = sn.explained_sources(week_runs, t.supplier_catalog, t.offer_lists, t.offer_details, t.site_pages)
    return sn.extraction_status(week_runs, explained)


def coverage_summary(spark, root):
    """Per week, suppliers with an energy price from each source."""
    return an.coverage_summary(_snapshot(spark, root))


def previous_snapshot(spark, root):
    """Each stored week paired with the latest stored week before it."""
    return previous_weeks(latest_run_per_week(spark, root).select("week"))


def join_previous(spark, root):
    """Each snapshot row with the same supplier's row of the previous stored week."""
    from wattlens.operators.history import join_previous as jp
    snap = _snapshot(spark, root)
    out = jp(snap, previous_weeks(snap.select("week")))
    return out.select("week", "supplier_id", "prev_week", "had_prev", "e_reg", "prev_e_reg",
                      "e_web", "prev_e_web")


def weekly_comparison(spark, root):
    """Energy changes per supplier and source against the previous stored week."""
    return sn.weekly_comparison(_snapshot(spark, root))


def price_changes(spark, root):
    """Week-on-week energy difference and percent change per supplier and source."""
    return weekly_comparison(spark, root).select("week", "supplier_id", "diff_reg", "pct_reg",
                                                 "diff_web", "pct_web")


def classify_moves(spark, root):
    """Each week-on-week energy change labelled up, down or none."""
    return weekly_comparison(spark, root).select("week", "supplier_id", "move_reg", "move_web")


def report_table(spark, root):
    """The snapshot and comparison text reports per week."""
    snap = _snapshot(spark, root)
    return rp.report_table(snap, sn.weekly_comparison(snap))


def weekly_supplier_report_csv(spark, root):
    """The weekly reports written as one CSV file each, and what those files hold."""
    folder = scratch_dir(spark, "reports")
    write_report_files(spark, root, folder)
    return rp.read_reports(spark, folder)


def bill_estimates(spark, root):
    """Monthly bills for every profile, supplier and stored week."""
    t = _t(spark, root)
    return an.bill_estimates(_snapshot(spark, root), t.consumption_profiles).drop("power_missing")


def cheapest_suppliers(spark, root):
    """The three cheapest suppliers per week and profile."""
    t = _t(spark, root)
    return an.cheapest_suppliers(an.bill_estimates(_snapshot(spark, root), t.consumption_profiles))


def profile_cheapest_changes(spark, root):
    """Profiles whose cheapest supplier changed since the previous stored week."""
    snap = _snapshot(spark, root)
    cheapest = an.cheapest_suppliers(an.bill_estimates(snap, _t(spark, root).consumption_profiles), k=1)
    return an.profile_cheapest_changes(cheapest, previous_weeks(snap.select("week")))


def profile_bill_quantiles(spark, root):
    """Approximate quartiles and 90th percentile of taxed bills per week."""
    t = _t(spark, root)
    return an.profile_bill_quantiles(an.bill_estimates(_snapshot(spark, root),
                                                       t.consumption_profiles))


def supplier_price_history(spark, root):
    """Span and extremes of each supplier's resolved energy price."""
    return an.supplier_price_history(_snapshot(spark, root))


def price_volatility(spark, root):
    """Spread of each supplier's regulator energy price per quarter."""
    return an.price_volatility(_snapshot(spark, root))


def move_streaks(spark, root):
    """Runs of consecutive weeks with the same regulator price move."""
    return an.move_streaks(weekly_comparison(spark, root))


def stale_supplier_alerts(spark, root):
    """Suppliers whose web price has been missing for the latest weeks."""
    return an.stale_supplier_alerts(_snapshot(spark, root), _t(spark, root).supplier_catalog)


def market_price_index(spark, root):
    """Weekly mean resolved energy price and its change."""
    return an.market_price_index(_snapshot(spark, root))


def source_agreement_by_supplier(spark, root):
    """How often each supplier's two sources exist and disagree."""
    return an.source_agreement_by_supplier(_snapshot(spark, root))


def profile_price_snapshot(spark, root):
    """Regulator offer and prices of each week's run for every profile."""
    t = _t(spark, root)
    weeks = _latest_run_per_week(t.collection_runs).select("week", "run_id")
    lists = sn.only_runs(t.offer_lists, weeks)
    details = sn.only_runs(t.offer_details, weeks)
    prices = rg.regulator_prices(lists, details, t.supplier_catalog)
    return prices.join(weeks, "run_id").select("week", "profile_id", "supplier_id", "offer_id",
                                               "status", "e", "p1", "p2")


# --------------------------------------------------------- listings stats ---

def offer_lifecycle(spark, root):
    """When each offer id was first and last listed and how it varied."""
    return an.offer_lifecycle(scan_offers(spark, root), _t(spark, root).collection_runs)


def retailer_offer_counts(spark, root):
    """Per week and retailer: distinct offers, fixed ones and single-rate fixed ones."""
    return an.retailer_offer_counts(scan_offers(spark, root), _t(spark, root).collection_runs)


def approx_distinct_offers(spark, root):
    """Approximate distinct offers and retailers listed per week."""
    return an.approx_distinct_offers(scan_offers(spark, root), _t(spark, root).collection_runs)


def postcode_offer_coverage(spark, root):
    """Per week and postcode: profiles, fixed and single-rate offers, retailers."""
    t = _t(spark, root)
    return an.postcode_offer_coverage(scan_offers(spark, root), t.collection_runs, t.consumption_profiles)


def offer_price_dispersion(spark, root):
    """How an offer's extracted energy price varies across profiles per week."""
    return an.offer_price_dispersion(extract_offer_prices(spark, root), _t(spark, root).collection_runs)


def energy_price_quantiles(spark, root):
    """Approximate median and spread of regulator energy prices per week."""
    return an.energy_price_quantiles(extract_offer_prices(spark, root), _t(spark, root).collection_runs)


def offer_detail_drift(spark, root):
    """Per offer and week, how often its description changed between runs."""
    return tf.offer_detail_drift(scan_offer_details(spark, root), _t(spark, root).collection_runs)


def tariff_price_periods(spark, root):
    """Dated price history of every offer and profile."""
    return tf.tariff_price_periods(extract_offer_prices(spark, root), _t(spark, root).collection_runs)


def missed_cheaper_offers(spark, root):
    """Listings where a supplier has a cheaper eligible offer than the chosen one."""
    t = _t(spark, root)
    return tf.missed_cheaper_offers(off.candidates(scan_offers(spark, root), t.supplier_catalog),
                                    scan_offer_details(spark, root), t.supplier_catalog, t.consumption_profiles)


def late_run_audit(spark, root):
    """Runs recorded after a run of a later week had been recorded."""
    return an.late_run_audit(_t(spark, root).collection_runs)


def run_completeness(spark, root):
    """Per run: what was captured against what its listings called for."""
    t = _t(spark, root)
    fixed = off.filter_fixed_offers(scan_offers(spark, root))
    return an.run_completeness(t.collection_runs, t.offer_lists, fixed,
                               cap.scan_offer_details(t.offer_details), t.site_pages)


def fetch_failure_summary(spark, root):
    """Failed captures per week, source and HTTP status."""
    t = _t(spark, root)
    return an.fetch_failure_summary(t.offer_lists, t.offer_details, t.site_pages)


def duplicate_capture_report(spark, root):
    """Requests captured more than once in a run."""
    t = _t(spark, root)
    return an.duplicate_capture_report(t.offer_lists, t.offer_details, t.site_pages)


# ---------------------------------------------------------------- legacy ---

def legacy_header_map(spark, root):
    """Legacy sheet column headers mapped to snapshot price fields."""
    return lg.legacy_header_map(_t(spark, root).legacy_history)


def dedupe_suppliers(spark, root):
    """Legacy sheet rows keyed by normalised supplier name, last row winning."""
    return lg.dedupe_suppliers(_t(spark, root).legacy_history)


def import_legacy_history(spark, root):
    """Legacy dated sheets in the snapshot price schema."""
    return lg.import_legacy_history(_t(spark, root).legacy_history)


def legacy_comparison(spark, root):
    """Energy changes between consecutive dated sheets of each legacy workbook."""
    return lh.legacy_comparison(import_legacy_history(spark, root))


def legacy_reconciliation(spark, root):
    """Legacy workbook prices checked one by one against the computed snapshot."""
    return lh.legacy_reconciliation(_snapshot(spark, root), import_legacy_history(spark, root),
                                    _t(spark, root).supplier_catalog)


def merge_legacy_into_history(spark, root, history_root=None):
    """Legacy rows upserted into the stored snapshot history; computed rows win.

    Weeks that ``history_root`` holds already are read from it, not from captures.
    """
    t, store = _t(spark, root), history_root or scratch_dir(spark, "merged-history")
    merged = lh.merge_legacy_into_history(hs.stored_history(spark, t, store), import_legacy_history(spark, root),
                                          t.supplier_catalog)
    return lh.store_merged_history(spark, merged, f"{store}/merged")


def year_on_year_prices(spark, root, history_root=None):
    """Each supplier's energy prices against the same week a year earlier, legacy weeks included."""
    return lh.year_on_year_prices(merge_legacy_into_history(spark, root, history_root))


# -------------------------------------------------- stateful and streams ---

def backfill_history(spark, root, first_week=None, last_week=None):
    """Rebuild snapshots and comparisons of a range of weeks in a stored history."""
    history = scratch_dir(spark, "backfill-history")
    out = hs.backfill_history(spark, _t(spark, root), history, first_week, last_week)
    return out.select("week", "supplier_id", *sn.SNAPSHOT_PRICES, "bill_month", "bill_month_taxed")


def history_market_report(spark, root, history_root=None):
    """Market index, coverage and cheapest suppliers per week, read from a stored history.

    The history below ``history_root`` is completed first, which reads captures only for
    weeks it lacks.  The three cheapest suppliers per week and profile are stored beside it.
    """
    from wattlens.plans.market_report import market_report
    from wattlens.sources.sinks import write_weeks
    store = history_root or scratch_dir(spark, "market-history")
    history = hs.stored_history(spark, _t(spark, root), store)
    bills = an.bill_estimates(history, _t(spark, root).consumption_profiles)
    write_weeks(an.cheapest_suppliers(bills), f"{store}/cheapest")
    return market_report(history)


def refresh_history(spark, root):
    """Incremental refresh of the stored history from the stream of recorded runs."""
    from wattlens.streaming.refresh import refresh_history as run
    work = scratch_dir(spark, "refresh-history")
    snap = run(spark, root, f"{work}/history", f"{work}/checkpoint")
    return snap.select(*sn.SNAPSHOT_COLUMNS)


def move_alerts_stream(spark, root):
    """Week-on-week energy move alerts kept current as runs arrive."""
    from wattlens.streaming.refresh import refresh_history as run, stored_alerts
    work = scratch_dir(spark, "move-alerts")
    run(spark, root, f"{work}/history", f"{work}/checkpoint")
    return stored_alerts(spark, f"{work}/history")


def capture_validation_stream(spark, root):
    """Captured listings and details validated as they arrive, with quarantine reasons."""
    from wattlens.streaming.validation import capture_validation_stream as run
    work = scratch_dir(spark, "capture-validation")
    return run(spark, root, f"{work}/out", f"{work}/checkpoint")


# ------------------------------------------------------- stored tables ---

def write_offers(spark, root, path):
    """Store the scanned offers below ``path``, partitioned by their run's week."""
    from wattlens.plans.stores import store_offers
    store_offers(scan_offers(spark, root), _t(spark, root).collection_runs, path)


def write_profile_price_snapshot(spark, root, path):
    """Store the per-profile regulator prices below ``path``, partitioned by week."""
    from wattlens.plans.stores import CAPTURE_SPREAD, store_by_week
    store_by_week(profile_price_snapshot(spark, root), path, spread=CAPTURE_SPREAD)


def write_legacy_history(spark, root, path):
    """Store the imported legacy rows below ``path``, partitioned by sheet week."""
    from wattlens.plans.stores import store_by_week
    store_by_week(import_legacy_history(spark, root), path)


def write_report_files(spark, root, path):
    """Write each week's two reports as CSV files with a header row, in catalog order."""
    rp.write_reports(report_table(spark, root), path)


def write_history(spark, root, history_root, first_week=None, last_week=None):
    """Build or refresh the stored snapshot and comparison history for a range of weeks."""
    return hs.backfill_history(spark, _t(spark, root), history_root, first_week, last_week)
