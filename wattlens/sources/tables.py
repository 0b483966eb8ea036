"""Declared schemas of the stored input tables and their readers.

Every table is read with its declared schema, never inferred, so that a drifting
file cannot silently change a column type.  Each table lives at
``<root>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUPPLIER_CATALOG = T.StructType([
    T.StructField("supplier_id", T.LongType()),
    T.StructField("ord", T.IntegerType()),
    T.StructField("brand", T.StringType()),
    T.StructField("legal_key", T.StringType()),
    T.StructField("search", T.StringType()),
    T.StructField("exclude", T.StringType()),
    T.StructField("discount_rule", T.StringType()),
    T.StructField("rule_id", T.IntegerType()),
])

SITE_DIRECTORY = T.StructType([
    T.StructField("brand", T.StringType()),
    T.StructField("url", T.StringType()),
])

CONSUMPTION_PROFILES = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("kw", T.DoubleType()),
    T.StructField("kwh", T.DoubleType()),
    T.StructField("band_kwh", T.ArrayType(T.DoubleType())),
    T.StructField("excise", T.DoubleType()),
    T.StructField("vat", T.DoubleType()),
])

COLLECTION_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("finished_ts", T.TimestampType()),
    T.StructField("recorded_ts", T.TimestampType()),
    T.StructField("run_trigger", T.StringType()),
])

OFFER_LISTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("profile_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_ts", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

OFFER_DETAILS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("profile_id", T.LongType()),
    T.StructField("offer_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_ts", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SITE_PAGES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fetched_ts", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LEGACY_HISTORY = T.StructType([
    T.StructField("workbook_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("col_no", T.IntegerType()),
    T.StructField("header", T.StringType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "supplier_catalog": SUPPLIER_CATALOG,
    "site_directory": SITE_DIRECTORY,
    "consumption_profiles": CONSUMPTION_PROFILES,
    "collection_runs": COLLECTION_RUNS,
    "offer_lists": OFFER_LISTS,
    "offer_details": OFFER_DETAILS,
    "site_pages": SITE_PAGES,
    "legacy_history": LEGACY_HISTORY,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_table_in_order(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table keeping its stored row order as ``(src_file, src_row)``.

    Used where "the last row as stored" decides a tie, such as the site directory.
    """
    from pyspark.sql import functions as F
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select("*", F.col("_metadata.file_path").alias("src_file"),
                     F.col("_metadata.row_index").alias("src_row"))


class Tables:
    """Lazy accessors for the input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    A table stored as a folder of part files is streamed as that folder; a table
    stored as one file is streamed from its parent folder, filtered to its name,
    so files added later under either layout arrive as new micro-batches.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
