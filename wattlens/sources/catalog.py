"""Supplier dimension and the consumption-profile request table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.functions.calendar import epoch_millis, utc_date
from wattlens.functions.text import trim_space
from wattlens.operators.dimensions import expand_wide
from wattlens.operators.history import counted_runs

CATALOG_COLUMNS = ["supplier_id", "ord", "brand", "legal_key", "search", "exclude",
                   "discount_rule", "rule_id"]


def scan_catalog(catalog: DataFrame, directory: DataFrame) -> DataFrame:
    """Catalog rows with the site URL whose trimmed directory brand equals the brand.

    ``directory`` carries its stored order as (src_file, src_row); when a brand is
    listed more than once the last listing wins.  Case and accents matter.
    """
    last = (directory.select(trim_space(F.col("brand")).alias("brand"),
                             F.struct("src_file", "src_row", "url").alias("o"))
            .groupBy("brand").agg(F.max("o").alias("o"))
            .select("brand", F.col("o.url").alias("url")))
    return catalog.join(last, "brand", "left").select(*CATALOG_COLUMNS, "url")


def site_directory_audit(catalog: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per catalog supplier (missing/conflict/ok) and per unknown directory brand."""
    urls = (directory.select(trim_space(F.col("brand")).alias("brand"), "url")
            .groupBy("brand").agg(F.count_distinct("url").alias("urls")))
    known = catalog.select("brand", "supplier_id")
    suppliers = (known.join(urls, "brand", "left")
                 .select("brand", "supplier_id",
                         F.coalesce(F.col("urls"), F.lit(0)).cast("long").alias("urls")))
    suppliers = suppliers.withColumn(
        "issue", F.when(F.col("urls") == 0, F.lit("missing"))
        .when(F.col("urls") > 1, F.lit("conflict")).otherwise(F.lit("ok")))
    unknown = (urls.join(known, "brand", "left_anti")
               .select("brand", F.lit(None).cast("long").alias("supplier_id"),
                       F.col("urls").cast("long"), F.lit("unknown_brand").alias("issue")))
    return suppliers.unionByName(unknown)


def _number_text(x):
    """A number as request text, without a trailing '.0' (4.0 -> '4', 3.45 -> '3.45')."""
    text = x.cast("decimal(38,10)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")


def build_requests(collection_runs: DataFrame, profiles: DataFrame,
                   expand=expand_wide) -> DataFrame:
    """Listing request parameters per counted run and profile.

    The billing period is the previous calendar month (UTC); its bounds are sent
    as epoch milliseconds at 00:00 UTC and the invoice date is the period end.
    Parameters with a null value are left out of the map.
    """
    start = F.add_months(F.trunc(utc_date(F.col("run_ts")), "month"), -1)
    runs = (counted_runs(collection_runs).select("run_id", start.alias("period_start"))
            .withColumn("period_end", F.last_day("period_start"))
            .withColumn("start_ms", epoch_millis(F.col("period_start")))
            .withColumn("end_ms", epoch_millis(F.col("period_end"))))
    band = F.col("band_kwh")
    of_run = _parameters(dateInicio=F.col("start_ms").cast("string"), dateFin=F.col("end_ms").cast("string"),
                         fFact=F.col("end_ms").cast("string"), tarifa=F.lit("4"), revisionPrecios=F.lit("1"),
                         tipoSuministro=F.lit("E"))
    of_profile = _parameters(codigoPostal=F.col("postcode"), potencia=_number_text(F.col("kw")),
                             consumoAnualE=_number_text(F.col("kwh")),
                             consumoPrimeraFranja=_number_text(F.get(band, 0)),
                             consumoSegundaFranja=_number_text(F.get(band, 1)),
                             consumoTerceraFranja=_number_text(F.get(band, 2)))
    # Texts are written once per run and per profile, so that the product only joins them.
    grid = expand(runs.withColumn("of_run", of_run), profiles.select("profile_id", of_profile.alias("of_profile")))
    return grid.select("run_id", "profile_id", "period_start", "period_end", "start_ms", "end_ms",
                       F.col("end_ms").alias("invoice_ms"), F.map_from_entries(F.concat("of_profile", "of_run")).alias("params"))


def _parameters(**values: Column) -> Column:
    """Request parameters as entries of a map, in the order given, without those that are null."""
    pairs = F.array(*[F.struct(F.lit(name).alias("key"), value.alias("value")) for name, value in values.items()])
    return F.filter(pairs, lambda pair: pair.getField("value").isNotNull())


# DuckDB SQL over the input tables stating what the job returns; the tests
# compare the two.  Directory brands (trimmed) against catalog brands.
SITE_DIRECTORY_AUDIT = """
WITH d AS (SELECT trim(brand) AS brand, count(DISTINCT url) AS urls FROM site_directory GROUP BY 1)
SELECT c.brand, c.supplier_id, coalesce(d.urls, 0) AS urls,
       CASE WHEN coalesce(d.urls, 0) = 0 THEN 'missing' WHEN d.urls > 1 THEN 'conflict' ELSE 'ok' END AS issue
FROM supplier_catalog c LEFT JOIN d USING (brand)
UNION ALL
SELECT d.brand, NULL, d.urls, 'unknown_brand' FROM d
WHERE d.brand NOT IN (SELECT brand FROM supplier_catalog)
"""
