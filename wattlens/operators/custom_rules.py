"""Simple site rules declared as table rows: a label, the price behind it and its unit.

They read sites that have no rule of their own yet, without a change to the code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wattlens.functions.numbers import NUMBER, PRICE, price_of
from wattlens.operators.site_rules import ENERGY_GATE, FIELDS

CUSTOM_SCHEMA = "supplier_id long, field string, label string, unit string, factor int"
_PER_RULE_10 = [("e", "Periodo las 24 h.", None, None), ("p1", "Tramo Punta", "€/kW", 365), ("p2", "Tramo Valle", "€/kW", 365)]


def default_rules(catalog: DataFrame) -> DataFrame:
    """Rules for suppliers without a site rule, and those of rule 10 in this simpler form."""
    spark = catalog.sparkSession
    plain = spark.createDataFrame([(None, "e", "tarifas desde", "€/kWh", None)] + [(10, *row) for row in _PER_RULE_10],
                                  "rule_id int, field string, label string, unit string, factor int")
    return (catalog.select("supplier_id", F.col("rule_id").alias("own"))
            .join(plain, F.col("own").eqNullSafe(F.col("rule_id")))
            .select("supplier_id", "field", "label", "unit", "factor"))


def checked_rules(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rules with a ``reason`` for those that can't be applied, null for the others."""
    known = catalog.select("supplier_id", F.lit(True).alias("known")).distinct()
    times = rules.groupBy("supplier_id", "field").agg(F.count("*").alias("times"))
    same = [rules[name].eqNullSafe(times[name]) for name in ("supplier_id", "field")]
    rows = (rules.join(times, same[0] & same[1]).select(rules["*"], "times").join(known, "supplier_id", "left"))
    reason = (F.when(F.col("known").isNull(), "unknown supplier")
              .when(F.col("field").isNull() | ~F.col("field").isin(*FIELDS), "unknown field")
              .when(F.trim(F.coalesce("label", F.lit(""))) == "", "no label")
              .when((F.col("field") != "e") & (F.coalesce("factor", F.lit(0)) <= 0), "power without a factor")
              .when(F.col("times") > 1, "several rules for one field"))
    return rows.select("supplier_id", "field", "label", "unit", "factor", reason.alias("reason"))


def _literal(text: Column) -> Column:
    return F.regexp_replace(text, r"([^\p{L}\p{N}])", r"\\$1")


def custom_prices(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Prices of cleaned pages (``text``) by rules that passed the check.

    A price is the number at the first place where label, number and unit follow each other
    with at most one space between.  Power is multiplied by its factor and rounded half-up
    to cents.  Without an energy price in the usual range all three are null.
    """
    unit = F.coalesce("unit", F.lit(""))
    behind = F.when(unit == "", "").otherwise(F.concat(F.lit(" ?"), _literal(unit), F.lit(r"(?!\p{L})")))
    pattern = F.concat(F.lit("(?iu)"), _literal(F.col("label")), F.lit(f" ?({NUMBER})"), behind)
    of_field = [F.max(F.when(F.col("field") == name, F.struct(pattern.alias("pattern"), "factor"))).alias(name) for name in FIELDS]
    found = pages.join(rules.groupBy("supplier_id").agg(*of_field), "supplier_id")
    values = {name: price_of(F.call_function("regexp_extract", F.col("text"), F.col(f"{name}.pattern"), F.lit(1))) for name in FIELDS}
    usual = values["e"].between(*[F.lit(bound).cast(PRICE) for bound in ENERGY_GATE])
    power = [F.when(usual, F.round(values[name] * F.col(f"{name}.factor"), 2).cast(PRICE)).alias(name) for name in ("p1", "p2")]
    return found.select("run_id", "supplier_id", "url", "fetched_ts", F.when(usual, values["e"]).alias("e"), *power)
