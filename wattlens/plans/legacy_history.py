"""Legacy history: week-on-week changes inside old workbooks, and merging them in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.functions.text import name_key
from wattlens.operators.pricing import THRESHOLDS, change, move
from wattlens.sources.legacy import PRICE_FIELDS
from wattlens.sources.sinks import read_weeks, write_weeks


def legacy_comparison(imported: DataFrame) -> DataFrame:
    """Per workbook, energy changes between each dated sheet and the previous one."""
    weeks = imported.select("workbook_id", "week").distinct()
    w = Window.partitionBy("workbook_id").orderBy("week")
    pairs = (weeks.withColumn("prev_week", F.lag("week").over(w))
             .where(F.col("prev_week").isNotNull()))
    cur = imported.join(pairs, ["workbook_id", "week"])
    prev = imported.select("workbook_id", F.col("week").alias("prev_week"), "name_key",
                           F.col("e_reg").alias("prev_reg"), F.col("e_web").alias("prev_web"))
    joined = cur.join(prev, ["workbook_id", "prev_week", "name_key"], "left")
    cols = []
    for s in ("reg", "web"):
        c, p = F.col(f"e_{s}"), F.col(f"prev_{s}")
        diff, pct = change(c, p)
        cols += [c.alias(f"cur_{s}"), p.alias(f"prev_{s}"), diff.alias(f"diff_{s}"),
                 pct.alias(f"pct_{s}"), move(diff).alias(f"move_{s}")]
    return joined.select("workbook_id", "week", "name_key", "prev_week", *cols)


def _supplier_keys(catalog: DataFrame) -> DataFrame:
    """The supplier that each name key stands for: the smallest id of those sharing it."""
    return (catalog.select("supplier_id", name_key(F.col("brand")).alias("name_key"))
            .groupBy("name_key").agg(F.min("supplier_id").alias("supplier_id")))


def legacy_reconciliation(snapshot: DataFrame, imported: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each price of the legacy workbooks beside the computed one of its week and supplier.

    Prices that are missing on both sides have no row; apart by the discrepancy limit or
    less, they agree.
    """
    computed = snapshot.join(_supplier_keys(catalog), "supplier_id").select(
        "week", "name_key", "supplier_id", F.struct(*PRICE_FIELDS).alias("computed"))
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("legacy"),
                                F.col(f"computed.{f}").alias("computed"),
                                F.lit(THRESHOLDS[f.split("_")[0]]).cast("decimal(18,9)").alias("limit"))
                       for f in PRICE_FIELDS])
    rows = imported.join(computed, ["week", "name_key"], "left").select(
        "workbook_id", "week", "name_key", "supplier_id", F.inline(fields))
    status = (F.when(F.col("computed").isNull(), "only_legacy").when(F.col("legacy").isNull(), "only_computed")
              .when(F.abs(F.col("legacy") - F.col("computed")) > F.col("limit"), "differs").otherwise("agrees"))
    return rows.where(F.coalesce("legacy", "computed").isNotNull()).select(
        "workbook_id", "week", "name_key", "field", "supplier_id", "legacy", "computed", status.alias("status"))


def merge_legacy_into_history(snapshot: DataFrame, imported: DataFrame,
                              catalog: DataFrame) -> DataFrame:
    """One row per (week, name_key) from either source; computed snapshot rows win.

    A catalog supplier's key is its brand's name key (smallest supplier_id when
    several share it); several legacy workbooks for one key resolve to the
    greatest workbook_id.
    """
    keys = _supplier_keys(catalog)
    snap = (snapshot.join(keys, "supplier_id", "inner")
            .groupBy("week", "name_key")
            .agg(F.min_by(F.struct(*PRICE_FIELDS), F.col("supplier_id")).alias("s")))
    legacy = (imported.groupBy("week", "name_key")
              .agg(F.max_by(F.struct(*PRICE_FIELDS), F.col("workbook_id")).alias("l")))
    both = snap.join(legacy, ["week", "name_key"], "full_outer").join(keys, "name_key", "left")
    from_snap = F.col("s").isNotNull()
    return both.select(
        "week", "name_key", "supplier_id",
        F.when(from_snap, F.lit("snapshot")).otherwise(F.lit("legacy")).alias("origin"),
        *[F.when(from_snap, F.col(f"s.{f}")).otherwise(F.col(f"l.{f}")).alias(f)
          for f in PRICE_FIELDS])


def store_merged_history(spark: SparkSession, merged: DataFrame, path: str) -> DataFrame:
    """Upsert merged rows into the table at ``path``, keyed by week and name_key.

    Stored keys that ``merged`` lacks stay.  A computed row replaces any stored one, a
    legacy row only a legacy one, so storing the same rows again changes nothing.  Only
    the weeks of ``merged`` are rewritten; the stored table is returned.
    """
    key, columns = ["week", "name_key"], merged.columns
    stored = (read_weeks(spark, path, merged.schema).select(*columns)
              .join(merged.select("week").distinct(), "week", "left_semi"))
    rows = (merged.withColumn("incoming", F.lit(1))
            .unionByName(stored.withColumn("incoming", F.lit(0))))
    wins = F.struct(F.col("origin") == "snapshot", "incoming")
    kept = (rows.groupBy(*key)
            .agg(F.max_by(F.struct(*[c for c in columns if c not in key]), wins).alias("row"))
            .select(*key, "row.*"))
    write_weeks(kept.select(*columns), path)
    return read_weeks(spark, path, merged.schema).select(*columns)


def year_on_year_prices(merged: DataFrame) -> DataFrame:
    """Energy prices of a stored merged history against those 364 days earlier, by source."""
    prices = merged.select("week", "name_key", "supplier_id", "origin",
                           F.inline(F.array(*[F.struct(F.lit(s).alias("source"), F.col(f"e_{s}").alias("e")) for s in ("reg", "web")]))
                           ).where(F.col("e").isNotNull())
    earlier = prices.select(F.date_add("week", 364).alias("week"), "name_key", "source",
                            F.col("origin").alias("prev_origin"), F.col("e").alias("prev_e"))
    diff, pct = change(F.col("e"), F.col("prev_e"))
    return (prices.join(earlier, ["week", "name_key", "source"])
            .select("week", "name_key", "source", "supplier_id", "origin", "prev_origin", "e", "prev_e", diff.alias("diff"), pct.alias("pct")))
