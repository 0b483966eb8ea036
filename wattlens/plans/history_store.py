"""Maintaining the stored snapshot and comparison history.

Layout below a history root:

* ``snapshots/``   weekly_snapshot rows, partitioned by week;
* ``comparisons/`` weekly_comparison rows, partitioned by week;
* ``alerts/``      comparison rows per source (move may be null), by week;
* ``built/``       the run that each stored week was built from;
* ``runs/``        the collection runs seen so far (incremental refresh only).

Rebuilding a week recomputes it from captured data and rewrites only its
partition; its comparison and the comparison of the next stored week follow.  A week
that holds no rows any more keeps one row without a supplier in its partition, which
``read_history`` leaves out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.functions.numbers import PRICE
from wattlens.operators.history import latest_run_per_week, previous_weeks
from wattlens.plans.snapshot import weekly_comparison, weekly_snapshot
from wattlens.session import checkpoint_root
from wattlens.sources.sinks import read_weeks, write_weeks
from wattlens.sources.tables import COLLECTION_RUNS

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("week", T.DateType()), T.StructField("supplier_id", T.LongType()),
     T.StructField("ord", T.IntegerType()), T.StructField("brand", T.StringType())]
    + [T.StructField(c, PRICE) for c in ("e_reg", "p1_reg", "p2_reg", "e_web", "p1_web", "p2_web")]
    + [T.StructField("bill_month", T.DoubleType()), T.StructField("bill_month_taxed", T.DoubleType())]
    + [T.StructField(c, T.BooleanType()) for c in ("e_differs", "p1_differs", "p2_differs",
                                                   "power_missing")])
COMPARISON_SCHEMA = T.StructType(
    [T.StructField("week", T.DateType()), T.StructField("supplier_id", T.LongType()),
     T.StructField("ord", T.IntegerType()), T.StructField("brand", T.StringType()),
     T.StructField("prev_week", T.DateType())]
    + [f for s in ("reg", "web") for f in (
        T.StructField(f"cur_{s}", PRICE), T.StructField(f"prev_{s}", PRICE),
        T.StructField(f"diff_{s}", PRICE), T.StructField(f"pct_{s}", T.DoubleType()),
        T.StructField(f"move_{s}", T.StringType()))])
ALERT_SCHEMA = T.StructType([
    T.StructField("week", T.DateType()), T.StructField("supplier_id", T.LongType()),
    T.StructField("source", T.StringType()), T.StructField("diff", PRICE),
    T.StructField("move", T.StringType())])


def alert_rows(comparison: DataFrame) -> DataFrame:
    """One row per comparison row and source; ``move`` is null where nothing moved."""
    parts = [comparison.select("week", "supplier_id", F.lit(s).alias("source"),
                               F.col(f"diff_{s}").alias("diff"), F.col(f"move_{s}").alias("move"))
             for s in ("reg", "web")]
    return parts[0].unionByName(parts[1])


def read_history(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """Rows of one stored history table, without the marks of emptied weeks."""
    return read_weeks(spark, f"{root}/{table}", schema).where(F.col("supplier_id").isNotNull())


def _replace_weeks(rows: DataFrame, emptied: DataFrame, path: str, schema: T.StructType) -> None:
    """Replace the weeks of ``rows``, and leave those of ``emptied`` with a mark only."""
    marks = emptied.select(*[F.col("week") if f.name == "week" else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in schema])
    write_weeks(rows.select(*schema.fieldNames()).unionByName(marks), path)


def affected_comparison_weeks(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """The changed weeks plus, for each, the next stored week after it.

    One ordered window over the list of weeks, which the calendar bounds.
    """
    known = (stored.select("week", F.lit(False).alias("changed"))
             .unionByName(changed.select("week", F.lit(True).alias("changed")))
             .groupBy("week").agg(F.max("changed").alias("changed")))
    before = F.lag("changed", 1, False).over(Window.orderBy("week"))
    return known.select("week", (F.col("changed") | before).alias("hit")).where("hit").select("week")


def rebuild_weeks(spark: SparkSession, root: str, weeks: DataFrame, snapshot: DataFrame,
                  emptied: DataFrame | None = None) -> None:
    """Write ``snapshot`` (rows of ``weeks``) and refresh affected comparisons and alerts.

    ``emptied`` names stored weeks that have no rows any more.
    """
    checkpoint_root(spark)
    emptied = weeks.select("week").limit(0) if emptied is None else emptied.select("week")
    # Both week lists are read from tables that are rewritten below, so they are kept.
    emptied = emptied.checkpoint()
    _replace_weeks(snapshot, emptied, f"{root}/snapshots", SNAPSHOT_SCHEMA)
    stored = read_history(spark, root, "snapshots", SNAPSHOT_SCHEMA)
    stored_weeks = stored.select("week").distinct()
    targets = affected_comparison_weeks(stored_weeks, weeks.select("week").unionByName(emptied))
    pairs = previous_weeks(stored_weeks).join(targets, "week", "left_semi").checkpoint()
    # Weeks compared before that now have no week before them, or no rows.
    compared = read_history(spark, root, "comparisons", COMPARISON_SCHEMA).select("week").distinct()
    alone = (compared.join(targets, "week", "left_semi").join(pairs, "week", "left_anti").checkpoint())
    comparison = weekly_comparison(stored, pairs)
    _replace_weeks(comparison, alone, f"{root}/comparisons", COMPARISON_SCHEMA)
    _replace_weeks(alert_rows(comparison), alone, f"{root}/alerts", ALERT_SCHEMA)


def backfill_history(spark: SparkSession, t, history_root: str, first_week=None,
                     last_week=None) -> DataFrame:
    """Rebuild snapshots and comparisons for weeks in [first_week, last_week].

    Only the week partitions of the range are overwritten (dynamic partition
    overwrite), plus the comparison of the first stored week after the range;
    every other stored week keeps its files.  A stored week of the range whose runs are
    gone is emptied.  Rerunning with the same inputs rewrites the same rows.  The
    snapshot rows of the range are returned, read back from the stored table.
    """
    def in_range(col):
        cond = F.lit(True)
        if first_week is not None:
            cond = cond & (col >= F.lit(first_week).cast("date"))
        if last_week is not None:
            cond = cond & (col <= F.lit(last_week).cast("date"))
        return cond

    weeks = latest_run_per_week(t.collection_runs).select("week").where(in_range(F.col("week")))
    rebuilt = weekly_snapshot(t.collection_runs, t.supplier_catalog, t.offer_lists,
                              t.offer_details, t.site_pages, t.consumption_profiles, weeks=weeks)
    emptied = (read_history(spark, history_root, "snapshots", SNAPSHOT_SCHEMA).select("week").distinct()
               .where(in_range(F.col("week"))).join(weeks, "week", "left_anti"))
    rebuild_weeks(spark, history_root, weeks, rebuilt, emptied)
    write_weeks(latest_run_per_week(t.collection_runs).select("week", "run_id").where(in_range(F.col("week"))), f"{history_root}/built")
    stored = read_history(spark, history_root, "snapshots", SNAPSHOT_SCHEMA)
    return stored.where(in_range(F.col("week")))


def stored_history(spark: SparkSession, t, history_root: str) -> DataFrame:
    """The stored snapshots, once every week that needs it has been built.

    A week is built if it is missing or if another run stands for it than the one it was
    built from, and emptied if no run stands for it any more.  Where neither is so, no
    capture is read.
    """
    checkpoint_root(spark)
    standing = latest_run_per_week(t.collection_runs).select("week", "run_id")
    built = read_weeks(spark, f"{history_root}/built", "run_id long, week date")
    stale = standing.join(built, ["week", "run_id"], "left_anti").checkpoint()
    stored = read_history(spark, history_root, "snapshots", SNAPSHOT_SCHEMA)
    gone = stored.select("week").distinct().join(standing, "week", "left_anti").checkpoint()
    if not (stale.isEmpty() and gone.isEmpty()):
        rebuilt = weekly_snapshot(t.collection_runs, t.supplier_catalog, t.offer_lists, t.offer_details, t.site_pages,
                                  t.consumption_profiles, weeks=stale.select("week"))
        rebuild_weeks(spark, history_root, stale, rebuilt, gone)
        write_weeks(stale, f"{history_root}/built")
    return read_history(spark, history_root, "snapshots", SNAPSHOT_SCHEMA)


def runs_seen(spark: SparkSession, root: str) -> DataFrame:
    return read_weeks(spark, f"{root}/runs", COLLECTION_RUNS)
