"""Validating captured API responses as they arrive.

Listing and detail captures are read as file streams.  Each row gets the first
reason that applies (``no_body``, ``bad_json``, ``no_list`` / ``no_text``) or none;
valid rows go to the ``valid`` table and the rest to ``quarantine``, each with the
captured url, status and body, so that later jobs can read them.  Each
micro-batch writes its own partition, so a replay after a restart rewrites the
same rows instead of adding them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.sources.captures import json_value, listing_entries
from wattlens.sources.sinks import table_exists
from wattlens.sources.tables import OFFER_DETAILS, OFFER_LISTS, read_table_stream

RESULT = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("run_id", T.LongType()),
    T.StructField("profile_id", T.LongType()), T.StructField("offer_id", T.StringType()),
    T.StructField("fetched_ts", T.TimestampType()), T.StructField("valid", T.BooleanType()),
    T.StructField("reason", T.StringType())])


def validate_lists(lists: DataFrame) -> DataFrame:
    parses = json_value(F.col("body")).isNotNull()
    entries = listing_entries(F.col("body"))
    reason = (F.when(F.col("body").isNull(), F.lit("no_body"))
              .when(~parses, F.lit("bad_json"))
              .when(entries.isNull(), F.lit("no_list")))
    return lists.select(F.lit("list").alias("source"), "run_id", "profile_id",
                        F.lit(None).cast("string").alias("offer_id"), "fetched_ts",
                        reason.isNull().alias("valid"), reason.alias("reason"),
                        "url", "http_status", "body")


def validate_details(details: DataFrame) -> DataFrame:
    document = json_value(F.col("body"))
    # Text is a string, or an object holding one; a bare number is not text.
    value = F.try_variant_get(document, "$.caracteristicas", "variant")
    inner = F.try_variant_get(value, "$.caracteristicas", "variant")
    kinds = [F.coalesce(F.schema_of_variant(v), F.lit("")) for v in (value, inner)]
    has_text = (kinds[0] == "STRING") | (kinds[0].startswith("OBJECT") & (kinds[1] == "STRING"))
    reason = (F.when(F.col("body").isNull(), F.lit("no_body"))
              .when(document.isNull(), F.lit("bad_json"))
              .when(~has_text, F.lit("no_text")))
    return details.select(F.lit("detail").alias("source"), "run_id", "profile_id", "offer_id",
                          "fetched_ts", reason.isNull().alias("valid"), reason.alias("reason"),
                          "url", "http_status", "body")


def _write_batch(batch: DataFrame, batch_id: int, out_root: str, kind: str) -> None:
    # Both tables read the tagged batch; keep it so bodies are parsed once.  A lost
    # cached block is recomputed from the batch's source files.
    rows = batch.withColumn("batch_id", F.lit(batch_id)).persist()
    try:
        for table, cond in (("valid", F.col("valid")), ("quarantine", ~F.col("valid"))):
            (rows.where(cond).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{out_root}/{table}/{kind}"))
    finally:
        rows.unpersist()


def capture_validation_stream(spark: SparkSession, data_root: str, out_root: str,
                              checkpoint_root: str) -> DataFrame:
    """Run both validation streams to completion and return all tagged rows."""
    specs = [("list", OFFER_LISTS, "offer_lists", validate_lists),
             ("detail", OFFER_DETAILS, "offer_details", validate_details)]
    for kind, schema, name, validate in specs:
        stream = read_table_stream(spark, data_root, name)
        query = (validate(stream).writeStream
                 .foreachBatch(lambda b, i, k=kind: _write_batch(b, i, out_root, k))
                 .option("checkpointLocation", f"{checkpoint_root}/{kind}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    parts = [spark.read.schema(RESULT).parquet(path).select(*RESULT.fieldNames())
             for path in (f"{out_root}/{table}/{kind}" for table in ("valid", "quarantine")
                          for kind, *_ in specs)
             if table_exists(spark, path)]
    out = spark.createDataFrame([], RESULT)
    for part in parts:
        out = out.unionByName(part)
    return out
