"""Week-partitioned stores: written rows read back equal the jobs' rows; reruns change nothing."""

import csv
import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from wattlens import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _weeks(path):
    return sorted(d for d in os.listdir(path) if d.startswith("week="))


def test_offer_store_round_trip(spark, data_root):
    root = f"{data_root}/sf0.01"
    path = f"{tempfile.mkdtemp(prefix='wattlens-offers-')}/offers"
    jobs.write_offers(spark, root, path)
    stored = spark.read.parquet(path)
    cols = jobs.scan_offers(spark, root).columns
    assert _rows(stored.select(*cols)) == _rows(jobs.scan_offers(spark, root))
    first, count = _weeks(path), stored.count()
    assert first
    jobs.write_offers(spark, root, path)
    assert _weeks(path) == first
    assert spark.read.parquet(path).count() == count


def test_profile_and_legacy_stores(spark, data_root):
    root = f"{data_root}/odd"
    work = tempfile.mkdtemp(prefix="wattlens-stores-")
    jobs.write_profile_price_snapshot(spark, root, f"{work}/profiles")
    want = jobs.profile_price_snapshot(spark, root)
    got = spark.read.parquet(f"{work}/profiles").select(*want.columns)
    assert _rows(got) == _rows(want)
    jobs.write_legacy_history(spark, root, f"{work}/legacy")
    want = jobs.import_legacy_history(spark, root).where(F.col("week").isNotNull())
    got = spark.read.parquet(f"{work}/legacy").where(F.col("week").isNotNull())
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_report_files(spark, data_root):
    root = f"{data_root}/sf0.01"
    path = f"{tempfile.mkdtemp(prefix='wattlens-reports-')}/reports"
    jobs.write_report_files(spark, root, path)
    week_dirs = sorted(os.listdir(f"{path}/report=snapshot"))
    assert week_dirs
    folder = f"{path}/report=snapshot/{week_dirs[0]}"
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files) == 1
    with open(f"{folder}/{files[0]}", encoding="utf-8", newline="") as lines:
        header, *rows = csv.reader(lines)
    assert header == [f"c{k}" for k in range(1, 10)]
    week = dt.date.fromisoformat(week_dirs[0].split("=")[1])
    want = jobs.weekly_snapshot(spark, root).where(F.col("week") == week).orderBy("ord", "supplier_id")
    assert [row[0] for row in rows] == [r.brand for r in want.collect()]
