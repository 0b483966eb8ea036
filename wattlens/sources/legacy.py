"""Import of legacy history workbooks exported cell by cell.

Each sheet has its own header row, and headers drifted between layouts.  A header
maps to a snapshot price field by keywords; sheets named as ISO dates are weeks.
Within a sheet a supplier is keyed by its normalised name and the last row wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.functions.numbers import PRICE
from wattlens.functions.text import name_key, trim_space

PRICE_FIELDS = ["e_reg", "p1_reg", "p2_reg", "e_web", "p1_web", "p2_web"]
SHEET = ["workbook_id", "sheet"]


def header_field(col_no, header):
    """The snapshot field a column header maps to, 'supplier' for column 0, else null."""
    h = F.lower(header)
    skipped = h.contains("fuente") | ~(h.contains("energ") | h.contains("p1")
                                       | h.contains("p2") | h.contains("precio"))
    source = F.when(h.contains("web"), F.lit("web")).otherwise(F.lit("reg"))
    metric = (F.when(h.contains("p1"), F.lit("p1")).when(h.contains("p2"), F.lit("p2"))
              .otherwise(F.lit("e")))
    return (F.when(col_no == 0, F.lit("supplier"))
            .when(~skipped, F.concat(metric, F.lit("_"), source)))


def legacy_header_map(legacy: DataFrame) -> DataFrame:
    """One row per distinct (workbook, sheet, column, header) with its field."""
    cols = legacy.select(*SHEET, "col_no", "header").distinct()
    return cols.withColumn("field", header_field(F.col("col_no"), F.col("header")))


def sheet_rows(legacy: DataFrame) -> DataFrame:
    """Distinct sheet rows with their supplier cell (column 0) as ``name``."""
    cells = legacy.dropDuplicates([*SHEET, "row_no", "col_no"])
    names = (cells.where(F.col("col_no") == 0)
             .select(*SHEET, "row_no", F.col("value").alias("name")))
    return names.where(trim_space(F.coalesce(F.col("name"), F.lit(""))) != "")


def dedupe_suppliers(legacy: DataFrame) -> DataFrame:
    """One row per (workbook, sheet, name_key): the last row, its name and the copy count."""
    rows = sheet_rows(legacy).withColumn("name_key", name_key(F.col("name")))
    return (rows.groupBy(*SHEET, "name_key")
            .agg(F.max(F.struct("row_no", "name")).alias("last"),
                 F.count(F.lit(1)).alias("copies"))
            .select(*SHEET, "name_key", "last.row_no", "last.name", "copies"))


def to_price(value):
    """Cell text as a price: trimmed, comma as decimal mark; anything else is null."""
    return F.regexp_replace(trim_space(value), ",", ".").try_cast(PRICE)


def import_legacy_history(legacy: DataFrame) -> DataFrame:
    """Dated sheets in the snapshot price schema, one row per workbook, week and name key.

    When two columns map to one field the greater column number wins, even if its
    cell is empty.  The row with the greatest row number wins whole per name key.
    """
    dated = (legacy.where(F.col("sheet").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
             .where(F.col("sheet").try_cast("date").isNotNull()))
    cells = (dated.dropDuplicates([*SHEET, "row_no", "col_no"])
             .withColumn("field", header_field(F.col("col_no"), F.col("header"))))
    # Per sheet, the winning column of each field.
    winners = (cells.where(F.col("field").isNotNull() & (F.col("field") != "supplier"))
               .select(*SHEET, "field", "col_no").distinct()
               .groupBy(*SHEET, "field").agg(F.max("col_no").alias("col_no")))
    values = (cells.join(winners, [*SHEET, "field", "col_no"], "inner")
              .select(*SHEET, "row_no", "field", to_price(F.col("value")).alias("v")))
    wide = (values.groupBy(*SHEET, "row_no")
            .pivot("field", PRICE_FIELDS).agg(F.first("v")))
    rows = sheet_rows(dated)
    full = rows.join(wide, [*SHEET, "row_no"], "left")
    keyed = full.withColumn("name_key", name_key(F.col("name")))
    best = (keyed.groupBy(*SHEET, "name_key")
            .agg(F.max(F.struct("row_no", "name", *PRICE_FIELDS)).alias("r")))
    return best.select(
        "workbook_id", F.col("sheet").try_cast("date").alias("week"), "name_key", "r.name", "r.row_no",
        *[F.col(f"r.{f}").cast(PRICE).alias(f) for f in PRICE_FIELDS])


# DuckDB SQL over the input tables stating what the job returns; the tests
# compare the two.  Legacy sheet headers mapped to snapshot price fields by keyword.
LEGACY_HEADER_MAP = """
SELECT DISTINCT workbook_id, sheet, col_no, header,
  CASE WHEN col_no = 0 THEN 'supplier'
       WHEN contains(lower(header), 'fuente')
            OR NOT (contains(lower(header), 'energ') OR contains(lower(header), 'p1')
                    OR contains(lower(header), 'p2') OR contains(lower(header), 'precio')) THEN NULL
       ELSE (CASE WHEN contains(lower(header), 'p1') THEN 'p1'
                  WHEN contains(lower(header), 'p2') THEN 'p2' ELSE 'e' END)
            || '_' || (CASE WHEN contains(lower(header), 'web') THEN 'web' ELSE 'reg' END)
  END AS field
FROM legacy_history
"""
