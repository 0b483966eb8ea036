"""Stored history tables: Parquet partitioned by week, rewritten a week at a time.

Writes use dynamic partition overwrite, so writing a set of weeks replaces those
week folders and leaves every other stored week untouched; rewriting the same
input gives the same content, so reruns are idempotent.  Nothing is ever deleted
by the library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_weeks(df: DataFrame, path: str, partition: str = "week", spread: int = 1) -> None:
    """Replace the partitions present in ``df`` below ``path``; keep all others.

    Rows are shuffled so that each week is written by ``spread`` tasks (one file
    each): 1 for per-week summaries, more for capture-sized tables, where one busy
    week would otherwise land whole on a single task.
    """
    if spread > 1:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(spread))
        shuffled = df.repartition(F.col(partition), salt)
    else:
        shuffled = df.repartition(partition)
    (shuffled.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_weeks(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a week-partitioned table, or an empty frame with ``schema`` if absent."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
