"""Reports derived from the snapshot history, the listings and the captures.

All are grouped aggregations or windows partitioned by a bounded key (a
supplier's weeks, a week's suppliers); none collects a group into one task
beyond such a bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions.calendar import quarter_of, week_of
from wattlens.functions.numbers import PRICE
from wattlens.operators.dimensions import expand_wide
from wattlens.operators.history import counted_runs, latest_run_per_week, previous_weeks
from wattlens.plans.snapshot import WEEKLY_COMPARISON_OVER_SNAPSHOT
from wattlens.operators.pricing import bill_month, power_missing, resolve_sources, with_taxes
from wattlens.sources.captures import effective_listings

# Relative accuracy of approximate quantiles: 1/10000 of the rank, well inside 1%.
QUANTILE_ACCURACY = 10_000


def coverage_summary(snapshot: DataFrame) -> DataFrame:
    reg, web = F.col("e_reg").isNotNull(), F.col("e_web").isNotNull()
    return snapshot.groupBy("week").agg(
        F.count(F.lit(1)).alias("suppliers"), F.count_if(reg).alias("with_reg"),
        F.count_if(web).alias("with_web"), F.count_if(reg | web).alias("with_either"),
        F.count_if(reg & web).alias("with_both"))


def bill_estimates(snapshot: DataFrame, profiles: DataFrame, expand=expand_wide) -> DataFrame:
    """Monthly bill per (week, supplier, profile) from resolved prices, before and after taxes.

    A profile's bills of one week are made in one task, which can rank them before any shuffle.
    """
    res = resolve_sources(snapshot).select("week", "supplier_id", "e", "p1", "p2")
    grid = expand(res, profiles.select("profile_id", "kw", "kwh", "excise", "vat"), together=["week"])
    bill = F.when(F.col("kw").isNotNull() & F.col("kwh").isNotNull(),
                  bill_month(F.col("e"), F.col("p1"), F.col("p2"), F.col("kw"), F.col("kwh")))
    return grid.select("week", "supplier_id", "profile_id", bill.alias("bill_month"),
                       with_taxes(bill, F.col("excise"), F.col("vat")).alias("bill_month_taxed"),
                       power_missing(F.col("e"), F.col("p1"), F.col("p2")).alias("power_missing"))


def cheapest_suppliers(bills: DataFrame, k: int = 3) -> DataFrame:
    """The k lowest taxed bills per (week, profile), ties by lower supplier_id."""
    w = Window.partitionBy("week", "profile_id").orderBy("bill_month_taxed", "supplier_id")
    ranked = (bills.where(F.col("bill_month_taxed").isNotNull())
              .withColumn("rank", F.row_number().over(w)))
    return ranked.where(F.col("rank") <= k).select(
        "week", "profile_id", F.col("rank").cast("int"), "supplier_id", "bill_month_taxed",
        "power_missing")


def profile_cheapest_changes(cheapest: DataFrame, pairs: DataFrame) -> DataFrame:
    """Profiles whose cheapest supplier is not that of the previous stored week.

    ``cheapest`` has one supplier per (week, profile), ``pairs`` each week's previous one.
    """
    values = ["supplier_id", "bill_month_taxed", "power_missing"]
    before = cheapest.select(F.col("week").alias("prev_week"), "profile_id",
                             *[F.col(c).alias(f"prev_{c}") for c in values])
    both = cheapest.join(pairs.select("week", "prev_week"), "week").join(before, ["prev_week", "profile_id"])
    return both.where(F.col("supplier_id") != F.col("prev_supplier_id")).select(
        "week", "profile_id", "prev_week", *[name for c in values for name in (f"prev_{c}", c)])


def profile_bill_quantiles(bills: DataFrame) -> DataFrame:
    b = F.col("bill_month_taxed")
    q = F.percentile_approx(b, [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    return (bills.where(b.isNotNull()).groupBy("week")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("week", "n", *[F.col("q")[i].alias(n) for i, n in
                                   enumerate(["q25", "q50", "q75", "q90"])]))


def source_agreement_by_supplier(snapshot: DataFrame) -> DataFrame:
    both = F.col("e_reg").isNotNull() & F.col("e_web").isNotNull()
    gap = F.when(both, F.abs(F.col("e_reg") - F.col("e_web")).cast("double"))
    return snapshot.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("weeks"), F.count_if(both).alias("both_e"),
        F.count_if(F.col("e_differs")).alias("e_disagree"),
        F.count_if(F.col("p1_differs") | F.col("p2_differs")).alias("p_disagree"),
        F.avg(gap).alias("mean_abs_e_gap"))


def supplier_price_history(snapshot: DataFrame) -> DataFrame:
    res = resolve_sources(snapshot).where(F.col("e").isNotNull())
    mixed = (F.col("e_source") != F.col("p1_source"))
    return res.groupBy("supplier_id").agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week"),
        F.count(F.lit(1)).alias("weeks"), F.min("e").alias("min_e"), F.max("e").alias("max_e"),
        F.max_by("e", "week").alias("last_e"),
        F.count_if(F.coalesce(mixed, F.lit(False))).alias("mixed_weeks"))


def price_volatility(snapshot: DataFrame) -> DataFrame:
    rows = snapshot.where(F.col("e_reg").isNotNull()).withColumn("quarter", quarter_of(F.col("week")))
    e = F.col("e_reg")
    return rows.groupBy("supplier_id", "quarter").agg(
        F.count(F.lit(1)).alias("weeks"), F.avg(e.cast("double")).alias("mean_e"),
        F.stddev_samp(e.cast("double")).alias("std_e"),
        (F.max(e) - F.min(e)).cast(PRICE).alias("range_e"))


def market_price_index(snapshot: DataFrame) -> DataFrame:
    res = resolve_sources(snapshot)
    weekly = res.groupBy("week").agg(
        F.count("e").alias("suppliers"), F.avg(F.col("e").cast("double")).alias("mean_e"),
        F.min("e").alias("min_e"), F.max("e").alias("max_e"))
    pairs = previous_weeks(weekly.select("week"))
    prev = weekly.select(F.col("week").alias("prev_week"), F.col("mean_e").alias("prev_mean_e"))
    joined = weekly.join(pairs, "week", "left").join(prev, "prev_week", "left")
    valid = F.col("mean_e").isNotNull() & F.col("prev_mean_e").isNotNull() & (F.col("prev_mean_e") != 0)
    return joined.select(
        "week", "suppliers", "mean_e", "min_e", "max_e", "prev_mean_e",
        F.when(valid, (F.col("mean_e") - F.col("prev_mean_e")) / F.col("prev_mean_e") * 100)
        .alias("change_pct"))


def move_streaks(comparison: DataFrame) -> DataFrame:
    """Maximal runs of a supplier's consecutive comparison rows with the same move.

    Gaps-and-islands over each supplier's weeks (one row per stored week), so a
    window partition holds one supplier's history, bounded by the calendar.
    """
    w = Window.partitionBy("supplier_id").orderBy("week")
    move = F.col("move_reg")
    starts = ~move.eqNullSafe(F.lag("move_reg").over(w)) | move.isNull()
    grouped = (comparison.select("supplier_id", "week", "move_reg")
               .withColumn("_new", starts.cast("int"))
               .withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (grouped.where(move.isNotNull())
            .groupBy("supplier_id", "_grp")
            .agg(F.min("week").alias("start_week"), F.max("week").alias("end_week"),
                 F.first("move_reg").alias("direction"),
                 F.count(F.lit(1)).cast("int").alias("length"))
            .drop("_grp"))


def stale_supplier_alerts(snapshot: DataFrame, catalog: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Suppliers whose web price is missing for the latest ``min_weeks``+ stored weeks.

    Stored weeks are ranked newest first; a supplier's trailing run of misses ends
    just before the newest week in which it had a web price.
    """
    recency = (snapshot.select("week").distinct()
               .withColumn("recency", F.row_number().over(Window.orderBy(F.col("week").desc()))))
    rows = snapshot.select("supplier_id", "week", "e_web").join(recency, "week")
    seen = F.col("e_web").isNotNull()
    per_supplier = rows.groupBy("supplier_id").agg(
        F.max(F.when(seen, F.col("week"))).alias("last_seen_week"),
        F.min(F.when(seen, F.col("recency"))).alias("seen_recency"),
        F.count(F.lit(1)).alias("rows"))
    missing = F.coalesce(F.col("seen_recency") - 1, F.col("rows")).cast("int")
    rules = catalog.select("supplier_id", "rule_id")
    return (per_supplier.withColumn("missing_weeks", missing)
            .where(F.col("missing_weeks") >= min_weeks).join(rules, "supplier_id", "left")
            .select("supplier_id", "rule_id", "missing_weeks", "last_seen_week"))


def run_weeks(collection_runs: DataFrame) -> DataFrame:
    return counted_runs(collection_runs).select("run_id", "week")


def offer_lifecycle(offers: DataFrame, collection_runs: DataFrame) -> DataFrame:
    rows = offers.where(F.col("offer_id").isNotNull()).join(run_weeks(collection_runs), "run_id")
    return rows.groupBy("offer_id").agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week"),
        F.count_distinct("week").alias("weeks"),
        F.count_distinct("run_id", "profile_id").alias("listings"),
        F.count_distinct("name").alias("names"), F.count_distinct("retailer").alias("retailers"),
        F.max(F.coalesce(F.col("tariff_type") == "TE", F.lit(False))).alias("ever_fixed"))


def retailer_offer_counts(offers: DataFrame, collection_runs: DataFrame) -> DataFrame:
    rows = (offers.join(run_weeks(collection_runs), "run_id")
            .withColumn("retailer_key", F.upper(F.trim(F.coalesce(F.col("retailer"), F.lit(""))))))
    fixed = F.col("tariff_type") == "TE"
    # Offers without an id count for nothing, but their retailer keeps its row.
    per_offer = (rows.groupBy("week", "retailer_key", "offer_id")
                 .agg(F.max(F.coalesce(fixed, F.lit(False))).alias("fixed"),
                      F.max(F.col("single_rate")).alias("single")))
    return per_offer.groupBy("week", "retailer_key").agg(
        F.count("offer_id").alias("offers"),
        F.count(F.when(F.col("fixed"), F.col("offer_id"))).alias("fixed"),
        F.count(F.when(F.col("fixed") & F.col("single"), F.col("offer_id"))).alias("single_rate_fixed"))


def approx_distinct_offers(offers: DataFrame, collection_runs: DataFrame) -> DataFrame:
    rows = offers.join(run_weeks(collection_runs), "run_id")
    return rows.groupBy("week").agg(
        F.count_distinct("run_id", "profile_id").alias("listings"),
        F.approx_count_distinct("offer_id", 0.01).alias("offers"),
        F.approx_count_distinct("retailer", 0.01).alias("retailers"))


def postcode_offer_coverage(offers: DataFrame, collection_runs: DataFrame,
                            profiles: DataFrame) -> DataFrame:
    rows = (offers.join(run_weeks(collection_runs), "run_id")
            .join(profiles.select("profile_id", "postcode"), "profile_id", "left"))
    fixed = F.col("tariff_type") == "TE"
    return rows.groupBy("week", "postcode").agg(
        F.count_distinct("profile_id").alias("profiles"),
        F.count_distinct(F.when(fixed, F.col("offer_id"))).alias("fixed_offers"),
        F.count_distinct(F.when(fixed & F.col("single_rate"), F.col("offer_id"))).alias("single_rate_offers"),
        F.count_distinct(F.when(fixed, F.col("retailer"))).alias("retailers"))


def offer_price_dispersion(prices: DataFrame, collection_runs: DataFrame) -> DataFrame:
    rows = prices.where(F.col("e").isNotNull()).join(run_weeks(collection_runs), "run_id")
    return rows.groupBy("offer_id", "week").agg(
        F.count_distinct("profile_id").alias("profiles"), F.count_distinct("e").alias("prices"),
        F.min("e").alias("min_e"), F.max("e").alias("max_e"))


def energy_price_quantiles(prices: DataFrame, collection_runs: DataFrame) -> DataFrame:
    rows = prices.where(F.col("e").isNotNull()).join(run_weeks(collection_runs), "run_id")
    q = F.percentile_approx(F.col("e").cast("double"), [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("week")
            .agg(F.count(F.lit(1)).alias("n"), F.min("e").alias("min_e"), F.max("e").alias("max_e"),
                 q.alias("q"))
            .select("week", "n", "min_e", "max_e", F.col("q")[0].alias("q10"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90")))


def rule_hit_rate(page_prices: DataFrame) -> DataFrame:
    rows = page_prices.where(F.col("rule_id").isNotNull()).withColumn("week", week_of(F.col("fetched_ts")))
    e, p1, p2 = (F.col(c).isNotNull() for c in ("e", "p1", "p2"))
    return rows.groupBy("rule_id", "week").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(e).alias("with_e"),
        F.count_if(p1).alias("with_power"), F.count_if(e & p1 & p2).alias("complete"))


def page_change_detection(web: DataFrame, collection_runs: DataFrame) -> DataFrame:
    runs = collection_runs.select("run_id", "run_ts").dropDuplicates(["run_id"])
    rows = web.where(F.col("status") == "ok").join(runs, "run_id")
    w = Window.partitionBy("supplier_id").orderBy("run_ts", "run_id")
    staged = rows.select("supplier_id", "run_id", "e", "p1", "p2",
                         F.lag("run_id").over(w).alias("prev_run_id"),
                         F.lag("e").over(w).alias("prev_e"), F.lag("p1").over(w).alias("prev_p1"),
                         F.lag("p2").over(w).alias("prev_p2"))
    differs = (~F.col("e").eqNullSafe(F.col("prev_e")) | ~F.col("p1").eqNullSafe(F.col("prev_p1"))
               | ~F.col("p2").eqNullSafe(F.col("prev_p2")))
    return (staged.where(F.col("prev_run_id").isNotNull() & differs)
            .select("supplier_id", "run_id", "prev_run_id", "prev_e", "e", "prev_p1", "p1"))


def late_run_audit(collection_runs: DataFrame) -> DataFrame:
    """Runs recorded after some run of a later week had already been recorded.

    Per week only its earliest recording matters.  The weeks with theirs make one small
    array (the calendar bounds it), in which each run counts the weeks ahead of it.
    """
    runs = counted_runs(collection_runs).select("run_id", "week", "recorded_ts")
    firsts = runs.groupBy("week").agg(F.min("recorded_ts").alias("first_rec"))
    calendar = firsts.agg(F.collect_list(F.struct("week", "first_rec"))).scalar()
    ahead = F.filter("calendar", lambda other: (other["week"] > F.col("week"))
                     & (other["first_rec"] < F.col("recorded_ts")))
    behind = (runs.withColumn("calendar", calendar)
              .withColumn("weeks_behind", F.size(ahead).cast("long")).where("weeks_behind > 0"))
    latest = latest_run_per_week(collection_runs).select("run_id", F.lit(True).alias("_latest"))
    return (behind.join(latest, "run_id", "left")
            .select("run_id", "week", "recorded_ts", "weeks_behind",
                    F.coalesce(F.col("_latest"), F.lit(False)).alias("replaces_week")))


def run_completeness(collection_runs: DataFrame, offer_lists: DataFrame, offers_fixed: DataFrame,
                     details: DataFrame, site_pages: DataFrame) -> DataFrame:
    runs = (collection_runs.groupBy("run_id")
            .agg(F.max(F.col("finished_ts").isNotNull()).alias("completed")))
    lists = offer_lists.groupBy("run_id").agg(F.count_distinct("profile_id").alias("lists"))
    lists_ok = (effective_listings(offer_lists).groupBy("run_id")
                .agg(F.count_distinct("profile_id").alias("lists_ok")))
    fixed = offers_fixed.select("run_id", "profile_id", "offer_id").where(
        F.col("offer_id").isNotNull()).distinct()
    with_text = details.where(F.col("text").isNotNull()).select("run_id", "profile_id", "offer_id",
                                                                F.lit(True).alias("_t"))
    fixed_counts = (fixed.join(with_text, ["run_id", "profile_id", "offer_id"], "left")
                    .groupBy("run_id").agg(F.count(F.lit(1)).alias("fixed_offers"),
                                           F.count("_t").alias("details_ok")))
    pages = (site_pages.where(F.col("kind") == "page").groupBy("run_id")
             .agg(F.count_distinct("supplier_id").alias("pages"),
                  F.count_distinct(F.when(F.col("body").isNotNull(), F.col("supplier_id"))).alias("pages_ok")))
    out = runs
    for part in (lists, lists_ok, fixed_counts, pages):
        out = out.join(part, "run_id", "left")
    return out.select("run_id", "completed", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                               for c in ("lists", "lists_ok", "fixed_offers", "details_ok",
                                                         "pages", "pages_ok")])


def fetch_failure_summary(offer_lists: DataFrame, offer_details: DataFrame,
                          site_pages: DataFrame) -> DataFrame:
    cols = ["fetched_ts", "http_status", "body"]
    rows = (offer_lists.select(F.lit("list").alias("source"), *cols)
            .unionByName(offer_details.select(F.lit("detail").alias("source"), *cols))
            .unionByName(site_pages.select(F.col("kind").alias("source"), *cols)))
    failed = F.col("body").isNull() | ~F.col("http_status").between(200, 299)
    return (rows.withColumn("week", week_of(F.col("fetched_ts")))
            .groupBy("week", "source", "http_status")
            .agg(F.count(F.lit(1)).alias("captures"), F.count_if(failed).alias("failed"),
                 F.count_if(F.col("body").isNull()).alias("null_body")))


def duplicate_capture_report(offer_lists: DataFrame, offer_details: DataFrame,
                             site_pages: DataFrame) -> DataFrame:
    """Requests captured more than once in a run, per source."""
    def report(df: DataFrame, source: str, keys: list[str]) -> DataFrame:
        request = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
        return (df.groupBy(request.alias("request"))
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.count_distinct("body").alias("distinct_bodies"),
                     F.count_distinct(F.struct(*df.columns)).alias("_distinct_rows"))
                .where(F.col("copies") > 1)
                .select(F.lit(source).alias("source"), "request", "copies", "distinct_bodies",
                        (F.col("copies") - F.col("_distinct_rows")).alias("exact_repeats")))
    return (report(offer_lists, "list", ["run_id", "profile_id"])
            .unionByName(report(offer_details, "detail", ["run_id", "profile_id", "offer_id"]))
            .unionByName(report(site_pages, "page", ["run_id", "supplier_id", "url"])))


# DuckDB SQL over the input tables stating what the job returns; the tests
# compare the two.  Failed captures per fetch week, source and HTTP status.
FETCH_FAILURE_SUMMARY = """
WITH c AS (
  SELECT 'list' AS source, fetched_ts, http_status, body FROM offer_lists
  UNION ALL SELECT 'detail', fetched_ts, http_status, body FROM offer_details
  UNION ALL SELECT kind, fetched_ts, http_status, body FROM site_pages)
SELECT CAST(date_trunc('week', fetched_ts AT TIME ZONE 'UTC') AS DATE) AS week, source, http_status,
       count(*) AS captures,
       count(*) FILTER (WHERE body IS NULL OR http_status NOT BETWEEN 200 AND 299) AS failed,
       count(*) FILTER (WHERE body IS NULL) AS null_body
FROM c GROUP BY ALL
"""


# DuckDB SQL over the input tables stating what the job returns; the tests
# compare the two.  Requests captured more than once in a run.
DUPLICATE_CAPTURE_REPORT = """
WITH l AS (SELECT CAST(run_id AS VARCHAR) || '|' || CAST(profile_id AS VARCHAR) AS request, *
           FROM offer_lists),
d AS (SELECT CAST(run_id AS VARCHAR) || '|' || CAST(profile_id AS VARCHAR) || '|' || offer_id AS request, *
      FROM offer_details),
p AS (SELECT CAST(run_id AS VARCHAR) || '|' || CAST(supplier_id AS VARCHAR) || '|' || url AS request, *
      FROM site_pages),
lr AS (SELECT request, count(*) AS n FROM (SELECT DISTINCT * FROM l) GROUP BY request),
dr AS (SELECT request, count(*) AS n FROM (SELECT DISTINCT * FROM d) GROUP BY request),
pr AS (SELECT request, count(*) AS n FROM (SELECT DISTINCT * FROM p) GROUP BY request)
SELECT 'list' AS source, request, count(*) AS copies, count(DISTINCT body) AS distinct_bodies,
       count(*) - any_value(lr.n) AS exact_repeats
FROM l JOIN lr USING (request) GROUP BY request HAVING count(*) > 1
UNION ALL
SELECT 'detail', request, count(*), count(DISTINCT body), count(*) - any_value(dr.n)
FROM d JOIN dr USING (request) GROUP BY request HAVING count(*) > 1
UNION ALL
SELECT 'page', request, count(*), count(DISTINCT body), count(*) - any_value(pr.n)
FROM p JOIN pr USING (request) GROUP BY request HAVING count(*) > 1
"""


# DuckDB SQL over the input tables stating what the job returns; the tests
# compare the two.  Runs recorded after a counted run of a later week was.
LATE_RUN_AUDIT = """
WITH r AS (SELECT run_id, any_value(run_ts) AS run_ts, any_value(recorded_ts) AS recorded_ts
           FROM collection_runs WHERE finished_ts IS NOT NULL GROUP BY run_id),
w AS (SELECT *, CAST(date_trunc('week', run_ts AT TIME ZONE 'UTC') AS DATE) AS week FROM r),
latest AS (SELECT week, arg_max(run_id, (run_ts, run_id)) AS run_id FROM w GROUP BY week)
SELECT a.run_id, a.week, a.recorded_ts, count(DISTINCT b.week) AS weeks_behind,
       a.run_id IN (SELECT run_id FROM latest) AS replaces_week
FROM w a JOIN w b ON b.week > a.week AND b.recorded_ts < a.recorded_ts
GROUP BY a.run_id, a.week, a.recorded_ts
"""


# DuckDB SQL over the input tables: the scanned offers of each effective listing
# (latest usable fetch per run and profile) joined to their counted run's week.
# The three statements below build on it; the tests compare each with its job.
SCANNED_OFFERS_WITH_WEEK = """
WITH usable AS (
  SELECT run_id, profile_id, fetched_ts, body FROM offer_lists
  WHERE json_valid(body) AND json_type(body, '$.resultadoComparador') = 'ARRAY'),
eff AS (
  SELECT run_id, profile_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, profile_id ORDER BY fetched_ts DESC, body DESC) AS rn
    FROM usable) WHERE rn = 1),
entries AS (
  SELECT run_id, profile_id,
         unnest(CAST(json_extract(body, '$.resultadoComparador[*]') AS JSON[])) AS x FROM eff),
offers AS (
  SELECT run_id, profile_id, x ->> 'id' AS offer_id, x ->> 'comercializadora' AS retailer,
         x ->> 'oferta' AS name, x ->> 'tipoElectricidad' AS tariff_type,
         coalesce((x ->> 'tienePrecioUnico') = 'S', false) AS single_rate
  FROM entries),
weeks AS (
  SELECT run_id, CAST(date_trunc('week', any_value(run_ts) AT TIME ZONE 'UTC') AS DATE) AS week
  FROM collection_runs WHERE finished_ts IS NOT NULL GROUP BY run_id),
rows AS (SELECT * FROM offers JOIN weeks USING (run_id))
"""

# Per offer id: first and last week listed and how its listing varied.
OFFER_LIFECYCLE = SCANNED_OFFERS_WITH_WEEK + """
SELECT offer_id, min(week) AS first_week, max(week) AS last_week,
       count(DISTINCT week) AS weeks, count(DISTINCT (run_id, profile_id)) AS listings,
       count(DISTINCT name) AS names, count(DISTINCT retailer) AS retailers,
       coalesce(bool_or(tariff_type = 'TE'), false) AS ever_fixed
FROM rows WHERE offer_id IS NOT NULL GROUP BY offer_id
"""

# Per week and retailer key: distinct offers, fixed ones and single-rate fixed ones.
RETAILER_OFFER_COUNTS = SCANNED_OFFERS_WITH_WEEK + """,
per_offer AS (
  SELECT week, upper(trim(coalesce(retailer, ''))) AS retailer_key, offer_id,
         coalesce(bool_or(tariff_type = 'TE'), false) AS fixed, bool_or(single_rate) AS single
  FROM rows GROUP BY ALL)
SELECT week, retailer_key, count(offer_id) AS offers, count(offer_id) FILTER (WHERE fixed) AS fixed,
       count(offer_id) FILTER (WHERE fixed AND single) AS single_rate_fixed
FROM per_offer GROUP BY week, retailer_key
"""

# Per week and postcode: profiles, fixed and single-rate fixed offers, retailers.
POSTCODE_OFFER_COVERAGE = SCANNED_OFFERS_WITH_WEEK + """
SELECT week, p.postcode, count(DISTINCT profile_id) AS profiles,
       count(DISTINCT offer_id) FILTER (WHERE tariff_type = 'TE') AS fixed_offers,
       count(DISTINCT offer_id) FILTER (WHERE tariff_type = 'TE' AND single_rate) AS single_rate_offers,
       count(DISTINCT retailer) FILTER (WHERE tariff_type = 'TE') AS retailers
FROM rows LEFT JOIN consumption_profiles p USING (profile_id)
GROUP BY week, p.postcode
"""

# Per run: listings, effective listings, fixed offers, those with a description
# text (from the latest parseable detail fetch), pages and pages with a body.
RUN_COMPLETENESS = """
WITH usable AS (
  SELECT run_id, profile_id, fetched_ts, body FROM offer_lists
  WHERE json_valid(body) AND json_type(body, '$.resultadoComparador') = 'ARRAY'),
eff AS (
  SELECT run_id, profile_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, profile_id ORDER BY fetched_ts DESC, body DESC) AS rn
    FROM usable) WHERE rn = 1),
fixed AS (
  SELECT DISTINCT run_id, profile_id, x ->> 'id' AS offer_id FROM (
    SELECT run_id, profile_id,
           unnest(CAST(json_extract(body, '$.resultadoComparador[*]') AS JSON[])) AS x FROM eff)
  WHERE (x ->> 'tipoElectricidad') = 'TE' AND (x ->> 'id') IS NOT NULL),
det AS (
  SELECT run_id, profile_id, offer_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, profile_id, offer_id
                                 ORDER BY fetched_ts DESC, body DESC) AS rn
    FROM offer_details WHERE json_valid(body)) WHERE rn = 1),
texts AS (
  SELECT run_id, profile_id, offer_id FROM det
  WHERE json_type(body, '$.caracteristicas') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
     OR (json_type(body, '$.caracteristicas') = 'OBJECT'
         AND json_type(body, '$.caracteristicas.caracteristicas') = 'VARCHAR')),
runs AS (SELECT run_id, bool_or(finished_ts IS NOT NULL) AS completed FROM collection_runs GROUP BY run_id),
lists AS (SELECT run_id, count(DISTINCT profile_id) AS lists FROM offer_lists GROUP BY run_id),
lists_ok AS (SELECT run_id, count(DISTINCT profile_id) AS lists_ok FROM eff GROUP BY run_id),
fx AS (SELECT f.run_id, count(*) AS fixed_offers, count(t.offer_id) AS details_ok
       FROM fixed f LEFT JOIN texts t USING (run_id, profile_id, offer_id) GROUP BY f.run_id),
pg AS (SELECT run_id, count(DISTINCT supplier_id) AS pages,
              count(DISTINCT supplier_id) FILTER (WHERE body IS NOT NULL) AS pages_ok
       FROM site_pages WHERE kind = 'page' GROUP BY run_id)
SELECT run_id, completed, coalesce(lists, 0) AS lists, coalesce(lists_ok, 0) AS lists_ok,
       coalesce(fixed_offers, 0) AS fixed_offers, coalesce(details_ok, 0) AS details_ok,
       coalesce(pages, 0) AS pages, coalesce(pages_ok, 0) AS pages_ok
FROM runs LEFT JOIN lists USING (run_id) LEFT JOIN lists_ok USING (run_id)
LEFT JOIN fx USING (run_id) LEFT JOIN pg USING (run_id)
"""


# DuckDB SQL over a stored weekly snapshot table (view ``weekly_snapshot``) and
# ``consumption_profiles``, stating what the snapshot analytics return; the tests
# compare each with its job run on the same stored snapshot.
RESOLVED_OVER_SNAPSHOT = """
WITH resolved AS (
  SELECT week, supplier_id, coalesce(e_reg, e_web) AS e, coalesce(p1_reg, p1_web) AS p1,
         coalesce(p2_reg, p2_web) AS p2,
         CASE WHEN e_reg IS NOT NULL THEN 'reg' WHEN e_web IS NOT NULL THEN 'web' END AS e_source,
         CASE WHEN p1_reg IS NOT NULL THEN 'reg' WHEN p1_web IS NOT NULL THEN 'web' END AS p1_source
  FROM weekly_snapshot)
"""

# Per week: suppliers with an energy price from each source.
COVERAGE_SUMMARY_OVER_SNAPSHOT = """
SELECT week, count(*) AS suppliers, count(e_reg) AS with_reg, count(e_web) AS with_web,
       count(*) FILTER (WHERE e_reg IS NOT NULL OR e_web IS NOT NULL) AS with_either,
       count(*) FILTER (WHERE e_reg IS NOT NULL AND e_web IS NOT NULL) AS with_both
FROM weekly_snapshot GROUP BY week
"""

# Per supplier: how often both sources exist and disagree.
SOURCE_AGREEMENT_OVER_SNAPSHOT = """
SELECT supplier_id, count(*) AS weeks,
       count(*) FILTER (WHERE e_reg IS NOT NULL AND e_web IS NOT NULL) AS both_e,
       count(*) FILTER (WHERE e_differs) AS e_disagree,
       count(*) FILTER (WHERE p1_differs OR p2_differs) AS p_disagree,
       avg(abs(e_reg - e_web)) AS mean_abs_e_gap
FROM weekly_snapshot GROUP BY supplier_id
"""

# Per supplier with a resolved energy price: span, extremes, latest value, mixed weeks.
SUPPLIER_PRICE_HISTORY_OVER_SNAPSHOT = RESOLVED_OVER_SNAPSHOT + """
SELECT supplier_id, min(week) AS first_week, max(week) AS last_week, count(*) AS weeks,
       min(e) AS min_e, max(e) AS max_e, arg_max(e, week) AS last_e,
       count(*) FILTER (WHERE e_source <> p1_source) AS mixed_weeks
FROM resolved WHERE e IS NOT NULL GROUP BY supplier_id
"""

# Per week: mean resolved energy price and its change from the previous stored week.
MARKET_PRICE_INDEX_OVER_SNAPSHOT = RESOLVED_OVER_SNAPSHOT + """,
weekly AS (SELECT week, count(e) AS suppliers, avg(CAST(e AS DOUBLE)) AS mean_e,
                  min(e) AS min_e, max(e) AS max_e FROM resolved GROUP BY week),
paired AS (SELECT *, lag(mean_e) OVER (ORDER BY week) AS prev_mean_e FROM weekly)
SELECT week, suppliers, mean_e, min_e, max_e, prev_mean_e,
       CASE WHEN prev_mean_e <> 0 THEN (mean_e - prev_mean_e) / prev_mean_e * 100 END AS change_pct
FROM paired
"""

# Per week and profile: the three lowest taxed monthly bills.
CHEAPEST_SUPPLIERS_OVER_SNAPSHOT = RESOLVED_OVER_SNAPSHOT + """,
bills AS (
  SELECT r.week, r.supplier_id, p.profile_id,
         CASE WHEN r.e IS NOT NULL AND p.kw IS NOT NULL AND p.kwh IS NOT NULL
              THEN r.e * p.kwh + (coalesce(r.p1, 0) + coalesce(r.p2, 0)) * p.kw / 12 END
           * (1 + p.excise) * (1 + p.vat) AS bill_month_taxed,
         r.e IS NOT NULL AND (r.p1 IS NULL OR r.p2 IS NULL) AS power_missing
  FROM resolved r, consumption_profiles p),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week, profile_id
                               ORDER BY bill_month_taxed, supplier_id) AS rank
  FROM bills WHERE bill_month_taxed IS NOT NULL)
SELECT week, profile_id, CAST(rank AS INTEGER) AS rank, supplier_id, bill_month_taxed, power_missing
FROM ranked WHERE rank <= 3
"""

# Per supplier and quarter: spread of the regulator energy price across weeks.
PRICE_VOLATILITY_OVER_SNAPSHOT = """
SELECT supplier_id, CAST(date_trunc('quarter', week) AS DATE) AS quarter, count(*) AS weeks,
       avg(CAST(e_reg AS DOUBLE)) AS mean_e, stddev_samp(CAST(e_reg AS DOUBLE)) AS std_e,
       max(e_reg) - min(e_reg) AS range_e
FROM weekly_snapshot WHERE e_reg IS NOT NULL GROUP BY ALL
"""

# Suppliers whose web price is missing in the latest three or more stored weeks
# (view ``supplier_catalog`` for the rule set).
STALE_SUPPLIER_ALERTS_OVER_SNAPSHOT = """
WITH seen AS (
  SELECT supplier_id, max(week) FILTER (WHERE e_web IS NOT NULL) AS last_seen_week
  FROM weekly_snapshot GROUP BY supplier_id),
missing AS (
  SELECT s.supplier_id, s.last_seen_week,
         count(*) FILTER (WHERE s.last_seen_week IS NULL OR w.week > s.last_seen_week) AS missing_weeks
  FROM seen s JOIN weekly_snapshot w USING (supplier_id) GROUP BY s.supplier_id, s.last_seen_week)
SELECT supplier_id, c.rule_id, CAST(missing_weeks AS INTEGER) AS missing_weeks, last_seen_week
FROM missing JOIN supplier_catalog c USING (supplier_id) WHERE missing_weeks >= 3
"""

# Maximal runs of a supplier's comparison rows with the same regulator move.
MOVE_STREAKS_OVER_SNAPSHOT = """
WITH cmp AS (""" + WEEKLY_COMPARISON_OVER_SNAPSHOT + """),
m AS (
  SELECT supplier_id, week, move_reg,
         row_number() OVER (PARTITION BY supplier_id ORDER BY week)
         - row_number() OVER (PARTITION BY supplier_id, move_reg ORDER BY week) AS grp
  FROM cmp)
SELECT supplier_id, min(week) AS start_week, max(week) AS end_week, move_reg AS direction,
       CAST(count(*) AS INTEGER) AS length
FROM m WHERE move_reg IS NOT NULL GROUP BY supplier_id, move_reg, grp
"""
