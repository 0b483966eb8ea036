"""Choosing each supplier's regulator offer from the scanned listings.

Offers are matched to catalog suppliers by a substring test of the supplier's
legal key in the upper-cased retailer name.  The test depends only on the
retailer text, so it runs once per distinct retailer name and is equi-joined
back to the offers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.operators.dimensions import contains_join

LISTING = ["run_id", "profile_id"]


def filter_fixed_offers(offers: DataFrame, single_rate_only: bool = False) -> DataFrame:
    """Keep fixed-price offers (``tariff_type = 'TE'``), optionally single-rate only."""
    kept = offers.where(F.col("tariff_type") == "TE")
    if single_rate_only:
        kept = kept.where(F.col("single_rate"))
    return kept.select(*LISTING, "pos", "offer_id", "retailer", "name", "single_rate")


def retailer_matches(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """(retailer, supplier_id) for every distinct retailer text and matching supplier."""
    names = (offers.select("retailer").distinct()
             .withColumn("retailer_uc", F.upper(F.coalesce(F.col("retailer"), F.lit("")))))
    keys = catalog.select("supplier_id", "legal_key")
    pairs = contains_join(names, "retailer_uc", keys, "legal_key")
    return pairs.select("retailer", "supplier_id")


def match_suppliers(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each offer paired with every supplier whose legal key its retailer contains.

    Accents matter and short keys also match inside longer words.  A null retailer
    is read as '' and so matches nothing.
    """
    pairs = retailer_matches(offers, catalog)
    # A null retailer reads as '' and contains no non-empty key, so it never
    # appears in ``pairs`` and the plain equi-join is exact.
    return offers.join(pairs, "retailer", "inner")


def valid_exclusion() -> Column:
    """Whether ``exclude`` is a regular expression; null and empty ones exclude nothing."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("exclude"))
    return F.coalesce(F.col("exclude"), F.lit("")).isin("") | compiled.isNotNull()


def exclude_offers(matched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drop matched offers whose lower-cased name the supplier's exclusion regex finds.

    An invalid expression excludes nothing; ``catalog_hint_audit`` lists it.
    """
    rules = catalog.select("supplier_id", F.when(valid_exclusion(), F.col("exclude")).alias("exclude"))
    with_rule = matched.join(rules, "supplier_id", "left")
    active = F.col("exclude").isNotNull() & (F.col("exclude") != "")
    hit = F.regexp_like(F.lower(F.coalesce(F.col("name"), F.lit(""))), F.col("exclude"))
    return with_rule.where(~(active & F.coalesce(hit, F.lit(False)))).drop("exclude")


def candidates(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fixed offers matched to a supplier and not excluded (the offer candidates)."""
    fixed = offers.where(F.col("tariff_type") == "TE")
    return exclude_offers(match_suppliers(fixed, catalog), catalog)


def candidate_summary(cands: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (run_id, profile_id, supplier_id): candidate counts and the chosen offer.

    The choice is the lowest-position single-rate candidate whose lower-cased name
    contains the lower-cased preferred text, else the lowest-position single-rate
    candidate.  Written as one grouped aggregation (partial aggregation map-side),
    not a window, so hot listings do not concentrate on one task.
    """
    search = catalog.select("supplier_id", "search")
    rows = cands.join(search, "supplier_id", "left")
    preferred = F.coalesce(
        F.lower(F.coalesce(F.col("name"), F.lit(""))).contains(F.lower(F.col("search"))),
        F.lit(False))
    rank = F.struct((~preferred).cast("int").alias("miss"), F.col("pos"),
                    F.col("offer_id"), F.col("name"), preferred.alias("preferred"))
    return (rows.groupBy(*LISTING, "supplier_id")
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.count_if(F.col("single_rate")).alias("single_rate_candidates"),
                 F.min(F.when(F.col("single_rate"), rank)).alias("pick")))


def pick_offer(cands: DataFrame, catalog: DataFrame) -> DataFrame:
    """One chosen offer per (run_id, profile_id, supplier_id) with a single-rate candidate."""
    summary = candidate_summary(cands, catalog)
    return (summary.where(F.col("pick").isNotNull())
            .select(*LISTING, "supplier_id", "pick.pos", "pick.offer_id", "pick.name",
                    "pick.preferred"))


def unmatched_suppliers(listings: DataFrame, cands: DataFrame, catalog: DataFrame,
                        expand) -> DataFrame:
    """Suppliers with no candidate in a listing, or candidates but none single-rate.

    ``listings`` holds every (run_id, profile_id) requested; ``expand`` pairs it
    with every catalog supplier.
    """
    summary = candidate_summary(cands, catalog).select(
        *LISTING, "supplier_id", "candidates", "single_rate_candidates")
    grid = expand(listings, catalog.select("supplier_id"))
    joined = grid.join(summary, [*LISTING, "supplier_id"], "left")
    reason = (F.when(F.coalesce(F.col("candidates"), F.lit(0)) == 0, F.lit("no_offer"))
              .when(F.col("single_rate_candidates") == 0, F.lit("no_single_rate")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*LISTING, "supplier_id", "reason",
                    F.coalesce(F.col("candidates"), F.lit(0)).cast("long").alias("candidates")))


def catalog_hint_audit(offers: DataFrame, collection_runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per supplier: whether its exclusion, legal key and preferred text still find offers.

    Counts are of listings, and each ``last_`` column holds the latest run among them.
    ``issue`` names the first thing that is wrong, else ``ok``.
    """
    runs = collection_runs.groupBy("run_id").agg(F.max("run_ts").alias("run_ts"))
    matched = match_suppliers(offers, catalog)
    pairs = matched.select(*LISTING, "supplier_id").distinct()
    picked = pick_offer(exclude_offers(matched.where(F.col("tariff_type") == "TE"), catalog), catalog).select(
        *LISTING, "supplier_id", F.lit(True).alias("chosen"), "preferred")
    rows = pairs.join(picked, [*LISTING, "supplier_id"], "left").join(runs, "run_id", "left")
    kinds = {"matched": F.lit(True), "chosen": F.coalesce("chosen", F.lit(False)), "preferred": F.coalesce("preferred", F.lit(False))}
    found = rows.groupBy("supplier_id").agg(*[F.count_if(cond).alias(name) for name, cond in kinds.items()],
                                            *[F.max(F.when(cond, F.col("run_ts"))).alias(f"last_{name}") for name, cond in kinds.items()])
    per_supplier = catalog.select("supplier_id", "search", valid_exclusion().alias("exclude_ok")).join(found, "supplier_id", "left")
    counts = {name: F.coalesce(name, F.lit(0)) for name in kinds}
    old = F.col("search").isNotNull() & ((counts["preferred"] == 0) | ~F.col("last_preferred").eqNullSafe(F.col("last_chosen")))
    issue = (F.when(~F.col("exclude_ok"), "bad_exclude").when(counts["matched"] == 0, "no_match")
             .when(counts["chosen"] == 0, "no_choice").when(old, "old_search").otherwise("ok"))
    return per_supplier.select("supplier_id", "exclude_ok", *[count.alias(name) for name, count in counts.items()],
                               *[f"last_{name}" for name in kinds], issue.alias("issue"))


def offer_funnel(offer_lists: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listing request: all offers, fixed ones, and single-rate ones among the fixed.

    ``listings`` are the effective listings (one entries array per request); the
    counts are array aggregates, so no offer rows are materialised.
    """
    requests = offer_lists.select(*LISTING).distinct()
    fixed = F.filter("entries", lambda e: e.getField("tipoElectricidad") == "TE")
    counts = listings.select(
        *LISTING, F.lit(True).alias("parsed"),
        F.size("entries").alias("offers"),
        F.size(fixed).alias("fixed"),
        F.size(F.filter(fixed, lambda e: e.getField("tienePrecioUnico") == "S"))
        .alias("single_rate_fixed"))
    return requests.join(counts, LISTING, "left").select(
        *LISTING,
        F.coalesce(F.col("parsed"), F.lit(False)).alias("parsed"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("offers", "fixed", "single_rate_fixed")])


# DuckDB SQL over the input tables stating what the job returns; the tests
# compare the two.  Per listing request: all offers, fixed ones and single-rate fixed ones of the
# effective listing (latest fetch whose offer list is an array).
OFFER_FUNNEL = """
WITH usable AS (
  SELECT run_id, profile_id, fetched_ts, body FROM offer_lists
  WHERE json_valid(body) AND json_type(body, '$.resultadoComparador') = 'ARRAY'),
eff AS (
  SELECT run_id, profile_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, profile_id ORDER BY fetched_ts DESC, body DESC) AS rn
    FROM usable) WHERE rn = 1),
counts AS (
  SELECT run_id, profile_id,
         json_array_length(body, '$.resultadoComparador') AS offers,
         len(list_filter(CAST(json_extract(body, '$.resultadoComparador[*]') AS JSON[]),
                         lambda x: (x ->> 'tipoElectricidad') = 'TE')) AS fixed,
         len(list_filter(CAST(json_extract(body, '$.resultadoComparador[*]') AS JSON[]),
                         lambda x: (x ->> 'tipoElectricidad') = 'TE' AND (x ->> 'tienePrecioUnico') = 'S'))
           AS single_rate_fixed
  FROM eff)
SELECT r.run_id, r.profile_id, c.run_id IS NOT NULL AS parsed,
       coalesce(c.offers, 0) AS offers, coalesce(c.fixed, 0) AS fixed,
       coalesce(c.single_rate_fixed, 0) AS single_rate_fixed
FROM (SELECT DISTINCT run_id, profile_id FROM offer_lists) r
LEFT JOIN counts c USING (run_id, profile_id)
"""
