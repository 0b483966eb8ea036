"""Report files: their order, their exact texts and the weeks that a write leaves alone."""

import datetime as dt

from wattlens.plans.reports import FIELDS, read_reports, write_reports

WEEKS = [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
COLUMNS = "report string, week date, supplier_id long, ord int, " + ", ".join(f"{c} string" for c in FIELDS)


def _row(week, supplier, place, name):
    return ("snapshot", week, supplier, place, name, *[""] * 7, "No disponible")


def test_other_weeks_stay(spark, tmp_path):
    path = str(tmp_path / "reports")
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        write_reports(spark.createDataFrame([_row(week, 1, 1, str(week)) for week in WEEKS], COLUMNS), path)
        write_reports(spark.createDataFrame([_row(WEEKS[1], 1, 1, "new")], COLUMNS), path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    assert sorted(r.c1 for r in read_reports(spark, path).collect()) == ["2024-01-01", "new"]


def test_records_come_back_in_order_and_unchanged(spark, tmp_path):
    path = str(tmp_path / "reports")
    names = ['Luz, "Sol" y Más', " outer spaces ", "back\\slash\\", "two\nlines", "", '\\"', "#1", "a\r\nb"]
    rows = [_row(WEEKS[0], 100 - n, n // 2, name) for n, name in enumerate(names)]
    write_reports(spark.createDataFrame(rows[::-1], COLUMNS), path)
    # Of two suppliers with the same place, the one with the lower id comes first.
    want = [names[n] for n in (1, 0, 3, 2, 5, 4, 7, 6)]
    got = read_reports(spark, path).orderBy("line").collect()
    assert [(r.line, r.c1, r.c2, r.c9) for r in got] == [
        (n, name, "", "No disponible") for n, name in enumerate(want, 1)]
    (file,) = (tmp_path / "reports" / "report=snapshot" / "week=2024-01-01").glob("*.csv")
    assert len(file.read_text().splitlines()[0].split(",")) == 9
