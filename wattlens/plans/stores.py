"""Stored tables partitioned by week: parsed offers, per-profile prices, legacy rows.

Each writer replaces only the week partitions present in its input (dynamic
partition overwrite) and keeps every other stored week, so rebuilding some weeks
or rerunning the same input leaves the rest of the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.functions.calendar import week_of
from wattlens.sources.sinks import write_weeks

# Writer tasks per week for capture-sized tables (offers): a busy week is split
# over this many files instead of one task.
CAPTURE_SPREAD = 16


def offers_with_week(offers: DataFrame, collection_runs: DataFrame) -> DataFrame:
    """Scanned offers with the week of their run (null for a run not in the run list)."""
    weeks = (collection_runs.dropDuplicates(["run_id"])
             .select("run_id", week_of(F.col("run_ts")).alias("week")))
    return offers.join(weeks, "run_id", "left")


def store_offers(offers: DataFrame, collection_runs: DataFrame, path: str) -> None:
    """Write scanned offers below ``path``, partitioned by their run's week."""
    write_weeks(offers_with_week(offers, collection_runs), path, spread=CAPTURE_SPREAD)


def store_by_week(df: DataFrame, path: str, spread: int = 1) -> None:
    """Write a table that has a ``week`` column, replacing only its weeks."""
    write_weeks(df, path, spread=spread)
