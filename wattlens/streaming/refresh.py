"""Incremental history refresh driven by a stream of recorded collection runs.

``collection_runs`` is read as a file stream with a checkpoint; each micro-batch
appends its runs to the stored run list and rebuilds only the weeks those runs
belong to, from all runs seen so far, plus the comparison of the next stored
week.  Nothing is dropped as late: a run for an old week simply rebuilds that
week.  Replaying a batch rewrites the same week partitions with the same rows,
so restarts after a failure neither lose nor double-count anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.operators.history import counted_runs
from wattlens.plans.history_store import (ALERT_SCHEMA, SNAPSHOT_SCHEMA, read_history, rebuild_weeks,
                                          runs_seen)
from wattlens.plans.snapshot import weekly_snapshot
from wattlens.sources.tables import COLLECTION_RUNS, Tables, read_table_stream


def _refresh_batch(spark: SparkSession, t: Tables, root: str, batch: DataFrame,
                   batch_id: int) -> None:
    new_runs = batch.select(*COLLECTION_RUNS.fieldNames())
    # The run list keeps one partition per micro-batch; a replayed batch rewrites
    # its own partition, and repeated run rows collapse when the list is read.
    (new_runs.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
     .parquet(f"{root}/runs"))
    all_runs = runs_seen(spark, root).dropDuplicates(["run_id"])
    weeks = counted_runs(new_runs).select("week").distinct()
    if weeks.limit(1).count() == 0:
        return
    snapshot = weekly_snapshot(all_runs, t.supplier_catalog, t.offer_lists, t.offer_details,
                               t.site_pages, t.consumption_profiles, weeks=weeks)
    rebuild_weeks(spark, root, weeks, snapshot)


def refresh_history(spark: SparkSession, data_root: str, history_root: str,
                    checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the run stream (available-now trigger) into the history; return snapshots."""
    t = Tables(spark, data_root)
    stream = read_table_stream(spark, data_root, "collection_runs", max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda batch, batch_id: _refresh_batch(spark, t, history_root, batch,
                                                                  batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_history(spark, history_root, "snapshots", SNAPSHOT_SCHEMA)


def stored_alerts(spark: SparkSession, history_root: str) -> DataFrame:
    """Week-on-week move alerts of the refreshed history (one per week, supplier, source)."""
    alerts = read_history(spark, history_root, "alerts", ALERT_SCHEMA)
    return (alerts.where(F.col("move").isNotNull())
            .select("week", "supplier_id", "source", "diff", "move"))
