"""The two nine-column text reports per week, in catalog order.

Energy prices and differences have 4 decimals, powers and bills 2, percents 2
followed by '%'; rounding is half-up and the decimal mark is a point.  A missing
bill reads 'No disponible'; any other missing value is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MISSING_BILL = "No disponible"


def fixed(value: Column, places: int) -> Column:
    """Half-up rounded text with exactly ``places`` decimals."""
    return F.round(value.try_cast(f"decimal(38,{max(places, 10)})"), places) \
        .cast(f"decimal(38,{places})").cast("string")


def _text(value: Column, places: int, suffix: str = "", missing: str = "") -> Column:
    return F.coalesce(F.concat(fixed(value, places), F.lit(suffix)), F.lit(missing))


def report_table(snapshot: DataFrame, comparison: DataFrame) -> DataFrame:
    snap = snapshot.select(
        F.lit("snapshot").alias("report"), "week", "supplier_id", "ord",
        F.coalesce(F.col("brand"), F.lit("")).alias("c1"),
        _text(F.col("e_reg"), 4).alias("c2"), _text(F.col("p1_reg"), 2).alias("c3"),
        _text(F.col("p2_reg"), 2).alias("c4"), _text(F.col("e_web"), 4).alias("c5"),
        _text(F.col("p1_web"), 2).alias("c6"), _text(F.col("p2_web"), 2).alias("c7"),
        _text(F.col("bill_month"), 2, missing=MISSING_BILL).alias("c8"),
        _text(F.col("bill_month_taxed"), 2, missing=MISSING_BILL).alias("c9"))
    comp = comparison.select(
        F.lit("comparison").alias("report"), "week", "supplier_id", "ord",
        F.coalesce(F.col("brand"), F.lit("")).alias("c1"),
        _text(F.col("cur_reg"), 4).alias("c2"), _text(F.col("prev_reg"), 4).alias("c3"),
        _text(F.col("diff_reg"), 4).alias("c4"), _text(F.col("pct_reg"), 2, "%").alias("c5"),
        _text(F.col("cur_web"), 4).alias("c6"), _text(F.col("prev_web"), 4).alias("c7"),
        _text(F.col("diff_web"), 4).alias("c8"), _text(F.col("pct_web"), 2, "%").alias("c9"))
    return snap.unionByName(comp)


# Quotes are doubled and every field is quoted, so texts with commas, backslashes, line
# breaks or outer spaces come back as they were.
CSV = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
       "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
FIELDS = [f"c{n}" for n in range(1, 10)]


def write_reports(reports: DataFrame, path: str) -> None:
    """One CSV file with a header row per (report, week): the nine fields in catalog order.

    Reports of weeks that ``reports`` does not hold stay as they are.
    """
    (reports.repartition("report", "week").sortWithinPartitions("report", "week", "ord", "supplier_id")
     .select("report", "week", *FIELDS).write.mode("overwrite").options(quoteAll=True, **CSV)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("report", "week").csv(path))


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The records of the report files, numbered from 1 in each file."""
    schema = ", ".join(f"{c} string" for c in FIELDS) + ", report string, week date"
    # A file is read by one task in its own order, which the growing ids keep.
    rows = (spark.read.schema(schema).options(multiLine=True, **CSV).csv(path)
            .withColumn("place", F.monotonically_increasing_id()))
    line = F.row_number().over(Window.partitionBy("report", "week").orderBy("place"))
    return rows.select("report", "week", line.alias("line"),
                       *[F.coalesce(c, F.lit("")).alias(c) for c in FIELDS])
