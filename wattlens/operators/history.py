"""Weeks, runs and week-on-week pairing.

A run counts once it has finished; repeated run rows count once.  Its week is the
Monday on or before the UTC date of ``run_ts`` and the latest run of a week stands
for the whole week.  Stored weeks are paired with the latest stored week strictly
before them, across gaps, for the whole table at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions.calendar import week_of


def counted_runs(collection_runs: DataFrame) -> DataFrame:
    """Finished runs, one row per run_id, with their week."""
    return (collection_runs.where(F.col("finished_ts").isNotNull())
            .dropDuplicates(["run_id"])
            .withColumn("week", week_of(F.col("run_ts"))))


def latest_run_per_week(collection_runs: DataFrame) -> DataFrame:
    """week, run_id (greatest run_ts, then run_id), run_ts and the week's run count."""
    runs = counted_runs(collection_runs)
    return (runs.groupBy("week")
            .agg(F.max(F.struct("run_ts", "run_id")).alias("last"),
                 F.count_distinct("run_id").alias("runs"))
            .select("week", "last.run_id", "last.run_ts", "runs"))


def previous_weeks(weeks: DataFrame) -> DataFrame:
    """week, prev_week, gap_weeks for every stored week that has an earlier one.

    The input is the distinct set of stored weeks (a calendar-bounded dimension,
    a few dozen rows a year), so one ordered window over it is cheap.
    """
    distinct = weeks.select("week").distinct()
    w = Window.orderBy("week")
    paired = distinct.withColumn("prev_week", F.lag("week").over(w))
    return (paired.where(F.col("prev_week").isNotNull())
            .select("week", "prev_week",
                    (F.datediff("week", "prev_week") / 7).cast("int").alias("gap_weeks")))


def join_previous(snapshot: DataFrame, pairs: DataFrame, key: str = "supplier_id",
                  cols=("e_reg", "e_web")) -> DataFrame:
    """Attach each row's values from the previous stored week (null when absent)."""
    cur = snapshot.join(pairs.select("week", "prev_week"), "week", "inner")
    prev = snapshot.select(F.col("week").alias("prev_week"), key,
                           *[F.col(c).alias(f"prev_{c}") for c in cols],
                           F.lit(True).alias("had_prev"))
    return (cur.join(prev, ["prev_week", key], "left")
            .withColumn("had_prev", F.coalesce(F.col("had_prev"), F.lit(False))))


# DuckDB SQL over the input tables stating what the job returns; the tests
# compare the two.  The run standing for each Monday-to-Sunday week (UTC), with
# the week's run count.
LATEST_RUN_PER_WEEK = """
WITH r AS (SELECT DISTINCT run_id, run_ts FROM collection_runs WHERE finished_ts IS NOT NULL),
w AS (SELECT run_id, run_ts,
             CAST(date_trunc('week', run_ts AT TIME ZONE 'UTC') AS DATE) AS week FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY run_ts DESC, run_id DESC) AS rn,
             count(*) OVER (PARTITION BY week) AS runs FROM w)
SELECT week, run_id, run_ts, runs FROM k WHERE rn = 1
"""
