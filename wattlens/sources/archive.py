"""A stored archive of captures: the one response that counts per request, by week.

Jobs that need some weeks read only those weeks' files, and nothing is parsed or chosen
among repeated fetches again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wattlens.functions.calendar import week_of
from wattlens.sources.captures import json_value, listing_entries
from wattlens.sources.sinks import read_weeks, write_weeks

ARCHIVE_SCHEMA = ("source string, run_id long, profile_id long, offer_id string, supplier_id long, url string, "
                  "week date, fetched_ts timestamp, usable boolean, body string")
COLUMNS = [field.split()[0] for field in ARCHIVE_SCHEMA.split(", ")]
# Files per week: a busy week is written by this many tasks.
SPREAD = 16


def _kept(captures: DataFrame, source: Column, key: list[str], usable: Column, usable_first: bool) -> DataFrame:
    """The capture kept per request: usable ones first where asked, then the latest."""
    order = (["usable"] if usable_first else []) + ["fetched_ts", "body"]
    best = (captures.select(source.alias("source"), *key, "fetched_ts", "body", usable.alias("usable"))
            .groupBy("source", *key).agg(F.max(F.struct(*order, *([] if usable_first else ["usable"]))).alias("best")))
    kinds = dict(part.split() for part in ARCHIVE_SCHEMA.split(", "))
    absent = [F.lit(None).cast(kinds[name]).alias(name) for name in ("profile_id", "offer_id", "supplier_id", "url") if name not in key]
    return best.select("source", *key, *absent, "best.fetched_ts", "best.usable", "best.body")


def archived_captures(collection_runs: DataFrame, offer_lists: DataFrame, offer_details: DataFrame, site_pages: DataFrame) -> DataFrame:
    """One row per source (``list``, ``detail``, ``page``, ``asset``) and request.

    A listing is usable if its offers are an array, a detail if it is valid JSON, a page or
    asset if it has a body.  ``week`` is that of the run, null for an unknown one.
    """
    body = F.col("body")
    rows = (_kept(offer_lists, F.lit("list"), ["run_id", "profile_id"], listing_entries(body).isNotNull(), True)
            .unionByName(_kept(offer_details, F.lit("detail"), ["run_id", "profile_id", "offer_id"], json_value(body).isNotNull(), True))
            .unionByName(_kept(site_pages, F.col("kind"), ["run_id", "supplier_id", "url"], body.isNotNull(), False)))
    weeks = collection_runs.groupBy("run_id").agg(week_of(F.min("run_ts")).alias("week"))
    return rows.join(weeks, "run_id", "left").select(*COLUMNS)


def write_archive(archived: DataFrame, path: str) -> None:
    """Store archived captures below ``path``, replacing only the weeks they belong to."""
    write_weeks(archived, path, spread=SPREAD)


@dataclass
class ArchivedTables:
    """The archive below ``path`` in the shape of the capture tables, for some weeks or all."""

    spark: SparkSession
    path: str
    weeks: list | None = None

    def _rows(self, *sources: str) -> DataFrame:
        rows = read_weeks(self.spark, self.path, ARCHIVE_SCHEMA).filter(F.col("source").isin(*sources))
        return rows if self.weeks is None else rows.filter(F.col("week").isin(*self.weeks))

    @property
    def offer_lists(self) -> DataFrame:
        return self._rows("list").select("run_id", "profile_id", "fetched_ts", "body")

    @property
    def offer_details(self) -> DataFrame:
        return self._rows("detail").select("run_id", "profile_id", "offer_id", "fetched_ts", "body")

    @property
    def site_pages(self) -> DataFrame:
        return self._rows("page", "asset").select("run_id", "supplier_id", "url", F.col("source").alias("kind"), "fetched_ts", "body")
