"""Embedded records, anchored blocks, tolerance matching and asset links on made-up pages."""

from decimal import Decimal

from pyspark.sql import functions as F
from wattlens.sources.captures import follow_asset_links

D = Decimal
BODY = ('<script>{"price":"0.120"} var p=[{"powerPrice":{"p1":0.1,"p2":0.02},"energyPrice":{},'
        '"uniqueEnergyPrice":0.1203},{"powerPrice":{"p1":0.2,"p2":0.2},"energyPrice":{},'
        '"uniqueEnergyPrice":0.12}]; T=[{name:"x",energyPrices:[.199],powerPrices:[.109,.008]}]</script>'
        '<p>sin mirar el reloj 0,120 €/kWh</p>')


def _page(spark, body, text=None):
    return spark.createDataFrame([(1, 2, "https://a.example/x", None, body, text or body)],
                                 "run_id long, supplier_id long, url string, fetched_ts timestamp, "
                                 "raw string, text string")


def test_asset_link_resolved_against_page_origin(spark):
    pages = spark.createDataFrame(
        [(1, 2, "https://a.example/tarifa", '<script src="/assets/index-9f.js"></script>')],
        "run_id long, supplier_id long, url string, body string")
    captures = spark.createDataFrame(
        [(1, 2, "https://a.example/assets/index-9f.js", "asset", "old"),
         (1, 2, "https://a.example/assets/index-9f.js", "asset", "new"),
         (2, 2, "https://a.example/assets/index-9f.js", "asset", "other run")],
        "run_id long, supplier_id long, url string, kind string, body string")
    captures = captures.withColumn("fetched_ts", F.when(F.col("body") == "new", F.lit("2024-01-02"))
                                   .otherwise(F.lit("2024-01-01")).cast("timestamp"))
    r = follow_asset_links(pages, captures).first()
    assert (r.link, r.asset_url, r.asset_body) == (
        "/assets/index-9f.js", "https://a.example/assets/index-9f.js", "new")
