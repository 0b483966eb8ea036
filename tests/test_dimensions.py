"""Products and substring joins, whichever side Spark broadcasts, or none."""

import pytest
from pyspark.sql import functions as F

from wattlens.operators.dimensions import contains_join, expand_by, expand_wide
from wattlens.plans.analytics import bill_estimates
from wattlens.sources.catalog import build_requests


@pytest.fixture(params=["10MB", "-1"])
def threshold(spark, request):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield
    spark.conf.set(key, before)


def test_expand_by(spark, threshold):
    facts = spark.createDataFrame([(i // 2, "r") for i in range(6)], "f long, tag string")
    dim = spark.createDataFrame([(j, None if j % 7 == 0 else j * 2) for j in range(50)],
                                "d long, v long")
    out = expand_by(facts, dim)
    assert out.columns == ["f", "tag", "d", "v"]
    want = sorted((i // 2, "r", d, d * 2) for i in range(6) for d in range(50))
    assert sorted((r.f, r.tag, r.d, r.v if r.v is not None else r.d * 2) for r in out.collect()) == want


def test_contains_join(spark, threshold):
    names = spark.createDataFrame([("IBERDROLA CLIENTES",), ("NATURGY",), ("",), (None,),
                                   ("ENERGIA XXI ENERGIA",)], "name string")
    keys = spark.createDataFrame([(1, "IBERDROLA"), (2, "ENERGIA"), (3, "GY"), (4, ""), (5, None),
                                  (6, "IBERIA"), (7, "Y")], "k long, key string")
    got = sorted((r.name, r.k) for r in contains_join(names, "name", keys, "key").collect())
    assert got == [("ENERGIA XXI ENERGIA", 2), ("IBERDROLA CLIENTES", 1), ("NATURGY", 3), ("NATURGY", 7)]


def test_a_large_product_of_small_sides_uses_many_tasks(spark):
    out = expand_wide(spark.range(100).toDF("a"), spark.range(200).toDF("b")).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in out) == 20_000
    assert len(out) > 100 and max(r["count"] for r in out) < 1000


def test_bills_of_a_week_and_profile_are_made_in_one_task(spark):
    prices = [f"CAST(0.1 AS decimal(18,9)) AS {name}_{source}" for name in ("e", "p1", "p2") for source in ("reg", "web")]
    snapshot = spark.range(300).selectExpr("date_add(date'2024-01-01', CAST(7 * (id % 3) AS int)) AS week", "id AS supplier_id", *prices)
    profiles = spark.range(40).selectExpr("id AS profile_id", "3.45D AS kw", "200D AS kwh", "0.05D AS excise", "0.21D AS vat")
    groups = bill_estimates(snapshot, profiles).groupBy("week", "profile_id", F.spark_partition_id()).count().collect()
    assert [r["count"] for r in groups] == [100] * 120


def test_requests_of_many_runs_and_profiles_use_many_tasks(spark):
    runs = spark.range(100).selectExpr("id AS run_id", "timestamp'2024-03-05' AS run_ts", "timestamp'2024-03-05' AS finished_ts")
    profiles = spark.range(50).selectExpr("id AS profile_id", "'08001' AS postcode", "3.45D AS kw", "CAST(NULL AS DOUBLE) AS kwh",
                                          "array(1.0D, 2.5D) AS band_kwh")
    requests = build_requests(runs, profiles)
    assert requests.groupBy(F.spark_partition_id()).count().count() > 100
    assert requests.first().params == {
        "codigoPostal": "08001", "potencia": "3.45", "consumoPrimeraFranja": "1", "consumoSegundaFranja": "2.5",
        "dateInicio": "1706745600000", "dateFin": "1709164800000", "fFact": "1709164800000", "tarifa": "4",
        "revisionPrecios": "1", "tipoSuministro": "E"}
