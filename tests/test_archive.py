"""The capture archive: what it keeps, what it replaces, and snapshots read from it."""

import datetime as dt

from pyspark.sql import functions as F

from wattlens import jobs
from wattlens.sources import archive

T = [dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) for hour in range(6)]
GOOD, CUT = '{"resultadoComparador":[]}', '{"resultadoComparador":['


def _tables(spark, page_body="b"):
    runs = spark.createDataFrame([(1, T[0]), (1, T[0]), (2, dt.datetime(2024, 1, 10))], "run_id long, run_ts timestamp")
    lists = spark.createDataFrame([(1, 1, T[0], GOOD), (1, 1, T[1], GOOD + " "), (1, 1, T[2], CUT), (1, 1, T[3], None),
                                   (1, 2, T[0], CUT), (1, 2, T[1], None), (9, 1, T[0], GOOD)],
                                  "run_id long, profile_id long, fetched_ts timestamp, body string")
    details = spark.createDataFrame([(2, 1, "7", T[0], "3"), (2, 1, "7", T[0], "4"), (2, 1, "7", T[1], "{")],
                                    "run_id long, profile_id long, offer_id string, fetched_ts timestamp, body string")
    pages = spark.createDataFrame([(1, 5, "u", "page", T[0], "a"), (1, 5, "u", "page", T[1], None), (1, 5, "u", "asset", T[0], "a"),
                                   (2, 5, "u", "page", T[1], "a"), (2, 5, "u", "page", T[1], page_body)],
                                  "run_id long, supplier_id long, url string, kind string, fetched_ts timestamp, body string")
    return runs, lists, details, pages


def test_what_is_kept(spark):
    rows = archive.archived_captures(*_tables(spark)).collect()
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    assert sorted(((r.source, r.run_id, r.profile_id, r.offer_id, r.supplier_id, r.url, r.week, r.usable, r.body) for r in rows), key=str) == sorted([
        ("list", 1, 1, None, None, None, first, True, GOOD + " "), ("list", 1, 2, None, None, None, first, False, None),
        ("list", 9, 1, None, None, None, None, True, GOOD), ("detail", 2, 1, "7", None, None, second, True, "4"),
        ("page", 1, None, None, 5, "u", first, False, None), ("asset", 1, None, None, 5, "u", first, True, "a"),
        ("page", 2, None, None, 5, "u", second, True, "b")], key=str)


def test_a_week_replaces_itself_only(spark, tmp_path):
    path = str(tmp_path / "archive")
    archive.write_archive(archive.archived_captures(*_tables(spark)), path)
    later = archive.archived_captures(*_tables(spark, "c")).where("week = DATE'2024-01-08'")
    for _ in range(2):
        archive.write_archive(later, path)
        bodies = {(r.source, r.run_id): r.body for r in spark.read.parquet(path).where("source = 'page' OR run_id = 9").collect()}
        assert bodies == {("page", 1): None, ("page", 2): "c", ("list", 9): GOOD}


def test_snapshot_from_the_archive(spark, data_root, tmp_path):
    root, path = f"{data_root}/sf0.01", str(tmp_path / "archive")
    jobs.capture_archive(spark, root, path)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    want = jobs.weekly_snapshot(spark, root).cache()
    assert rows(jobs.archived_snapshot(spark, root, path)) == rows(want)
    week = want.select(F.max("week")).first()[0]
    one = jobs.archived_snapshot(spark, root, path, [week])
    assert rows(one) == rows(want.where(F.col("week") == week))
    # Every read of the archive is cut down to the week's own files.
    plan = one._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "archive" in line]
    assert scans and all(f"PartitionFilters: [isnotnull(week" in line and str((week - dt.date(1970, 1, 1)).days) in line or str(week) in line for line in scans)
