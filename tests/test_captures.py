"""Which captured bodies count as JSON, and what becomes of odd listing elements."""

import datetime as dt

from pyspark.sql import functions as F

from wattlens.sources.captures import json_value, scan_offers
from wattlens.streaming.validation import validate_lists

LISTS = "run_id long, profile_id long, url string, fetched_ts timestamp, http_status int, body string"


def test_only_whole_json_bodies_are_valid(spark):
    # Bodies are made up for this test.
    valid = ['{}', ' {"a": 1} ', '[1, 2]', '{"a": "x } ]"}']
    broken = ['', '{', "{'a': 1}", '{} trailing', '{}}', '{}]', '{}, 1', '{}, null', None]
    rows = spark.createDataFrame([(b,) for b in valid + broken], "body string")
    got = [r.body for r in rows.where(json_value(F.col("body")).isNotNull()).collect()]
    assert got == valid


def test_every_listing_element_keeps_its_place(spark):
    # Made-up responses: the second fetch is later, the third is later still but broken.
    bodies = ['{"resultadoComparador": []}',
              '{"resultadoComparador": [{"id": 7, "comercializadora": " Luz SA", "oferta": "A", '
              '"tipoElectricidad": "TE", "tienePrecioUnico": "S"}, 5, null, {"id": "x8"}]}',
              '{"resultadoComparador": [{"id": 9}]} extra']
    rows = [(1, 1, "u", dt.datetime(2024, 1, 1, hour), 200, b) for hour, b in enumerate(bodies)]
    lists = spark.createDataFrame(rows, LISTS)
    got = sorted(tuple(r)[2:] for r in scan_offers(lists).collect())
    assert got == [(0, "7", " Luz SA", "A", "TE", True), (1, None, None, None, None, False),
                   (2, None, None, None, None, False), (3, "x8", None, None, None, False)]
    assert [r.reason for r in validate_lists(lists).orderBy("fetched_ts").collect()] == [None, None, "bad_json"]
