"""Golden cases for the site rule sets, one page snippet per layout.

"Standard" is e 0.12, p1 36.50, p2 7.30: a daily 0.100 and 0.020 EUR/kW times 365.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wattlens.functions.text import strip_tags
from wattlens.operators.site_rules import RULES_SCHEMA, rule_table, search, step, tier, with_rule_prices

STD = ("0.12", "36.50", "7.30")
NONE = (None, None, None)

CASES = [
    (1, "Tarifa Clásica Precio 24 horas 0,120 €/kWh P1 0,100 P2 0,020", STD),
    (1, "0,450 €/kWh 0,120 €/kWh 0,100 €/kW día", ("0.12", "36.50", "36.50")),
    (2, "Energía 24h 0,120 €/kWh Potencia P1 0,100 €/kW día P2 0,020", STD),
    (3, "0,450 €/kWh y 0,100 €/kW día", ("0.45", "36.50", "36.50")),
    (4, "24 horas del día 0,120 €/kWh Periodo Punta 0,100 €/kW Periodo Valle 0,020 €/kW", STD),
    (4, "24 horas del día 0,120 €/kWh Periodo Punta 0,100 €/kW", NONE),
    (5, "precio fijo a 0,120 €/kWh Potencia P1 0,100 €/kW", ("0.12", "36.50", "36.50")),
    (6, "Precio especial: 0,120 €/kWh POTENCIA Sin impuestos 0,100 0,020", STD),
    (7, "0,120 €/kWh 10% dto Potencia Punta (P1) 0,100 Valle (P2) 0,020", STD),
    (8, "Precio Energía 24 Horas: 0,120 Precio Potencia P1: 0,100 €/kW P2: 0,020", STD),
    (9, "Precio energía PUNTA 0,120 LLANO 0,120 VALLE 0,120 Precio potencia PUNTA 3,000 VALLE 1,000",
     ("0.12", "36.00", "12.00")),
    (9, "Precio energía PUNTA 0,120 LLANO 0,110 VALLE 0,120 Precio potencia PUNTA 3,000 VALLE 1,000",
     NONE),
    # A shared prefix is not a repeat of the same figure.
    (9, "Precio energía PUNTA 0,125 LLANO 0,121 VALLE 0,129 Precio potencia PUNTA 3,000 VALLE 1,000",
     NONE),
    (10, "Periodo las 24 h. 0,120 Tramo Punta 0,100 €/kW Tramo Valle 0,020 €/kW", STD),
    (11, "Término de energía P1 0,120 Término de potencia P1 0,100 P2 0,020", STD),
    (12, "SIN DTO 0,100 0,020 0,120", STD),
    (12, "SIN DTO 0,100 0,020 0,450", NONE),
    (13, "Precio 0,200 €/kWh Plan Ilumina Dúo Promo Viviendas Precio 0,120 €/kWh Punta 0,100 €/kW",
     ("0.12", "36.50", None)),
    (14, '{"price":"0.120"}', ("0.12", None, None)),
    (16, "Precio único 24 horas 0,150 0,120 P1(Punta): 36,504 P2(Valle): 7,30", STD),
    (17, '"name":"Plan Ahorro 3 meses","products":{"energia_p1":0.12,"potencia_p1":0.1,"potencia_p2":0.02}',
     STD),
    (18, "Precio 24h 0,120 €/kWh Potencia Valle 0,020 €/kW día Punta 0,100", STD),
    (19, "Término de energía 0,120 €/kWh Término de potencia P1 0,100 €/kW*día P2 0,020", STD),
    (20, "Punta P1 36,50 €/kW Valle P2 7,30 €/kW Lineal 0,450 €/kWh", (None, "36.50", "7.30")),
    (21, "Ahora 20%: 0,120 €/kWh Valle: 0,020 €/kW Punta: 0,100", STD),
    (21, "0,120 €/kWh Ahora 20%: 0,450", NONE),
    (22, 'sin mirar el reloj 0,120 €/kWh "powerPrice":{"p1":0.1,"p2":0.02},"energyPrice":{},'
         '"uniqueEnergyPrice":0.1203 "powerPrice":{"p1":0.2,"p2":0.2},"energyPrice":{},'
         '"uniqueEnergyPrice":0.12', STD),
    (23, "Precio Energía Las 24 horas : 0,450 €/kWh Precio Potencia P1: 0,100 €/kW/día P2: 0,020",
     (None, "36.50", "7.30")),
    (24, "kWh que consumas al mes. 0,120 0,150 €/kWh potencia hora valle Es el precio por kW "
         "1,000 €/kW potencia hora punta-llano Es el precio por kW 3,000 €/kW",
     ("0.12", "36.00", "12.00")),
    (3, "0,120 /kWh y 1.234,5 €/kW día", NONE),  # an unreadable number nulls the row
    (7, None, NONE),
    (None, "Tarifa Clásica Precio 24 horas 0,120 €/kWh P1 0,100 P2 0,020", NONE),
]

# Before the prices stand hours, other products and figures of other kinds, made up here.
HOURS = "10.00-14.00 h "
DECOYS = [
    (1, f"Tarifa Clásica Precio 24 horas {HOURS}Precio 24 horas 0,120 €/kWh P1 {HOURS}P1 0,100 P2 {HOURS}P2 0,020", STD),
    (1, "0,1 €/kWh 0,5 €/kW 0,120 €/kWh 0,100 €/kW día", ("0.12", "36.50", "36.50")),
    (2, f"Energía 24h {HOURS}Energía 24h 0,120 €/kWh Potencia P1 0,100 €/kW día P2 0,020", STD),
    (3, "0,20 €/kWh y 0,450 €/kWh y 0,3 € por /kW día 0,100 €/kW day", ("0.45", "36.50", "36.50")),
    (4, f"24 horas del día {HOURS}Periodo Punta {HOURS}Periodo Valle 14.00-18.00 h 24 horas del día 0,120 €/kWh "
        "Periodo Punta 0,100 €/kW Periodo Valle 0,020 €/kW", STD),
    (5, f"precio fijo a 12.00 precio fijo a 0,120 €/kWh Potencia P1 {HOURS}P2 {HOURS}Potencia P1 0,100 €/kW P2 0,020 €/kW", STD),
    (6, "Precio especial: 12.00 Precio especial: 0,120 €/kWh POTENCIA Sin impuestos 10.00 14.00 POTENCIA Sin impuestos 0,100 0,020", STD),
    (7, "0,1 €/kWh 10% dto Potencia Punta (P1) 0,3 Valle (P2) 0,3 0,120 €/kWh 10% dto Potencia Punta (P1) 0,100 Valle (P2) 0,020", STD),
    (8, f"Precio Energía 24 Horas: {HOURS}Precio Potencia P1: {HOURS}P2: {HOURS}"
        "Precio Energía 24 Horas: 0,120 Precio Potencia P1: 0,100 €/kW P2: 0,020", STD),
    (9, "Precio energía PUNTA 10.00 LLANO 10.00 VALLE 10.00 "
        "Precio energía PUNTA 0,120 LLANO 0,120 VALLE 0,120 Precio potencia PUNTA 3,000 VALLE 1,000", ("0.12", "36.00", "12.00")),
    (10, f"Periodo las 24 h. {HOURS}Tramo Punta {HOURS}Tramo Valle {HOURS}"
         "Periodo las 24 h. 0,120 Tramo Punta 0,100 €/kW Tramo Valle 0,020 €/kW", STD),
    (11, f"Término de energía P1 {HOURS}Término de potencia P1 {HOURS}P2 {HOURS}"
         "Término de energía P1 0,120 Término de potencia P1 0,100 P2 0,020", STD),
    (12, "SIN DTO 10.00 14.00 22.00 SIN DTO 0,100 0,020 0,120", STD),
    (13, "Plan Ilumina Dúo Promo Viviendas Precio 12.00 €/kWh Punta 10.00 €/kW Valle 8.00 €/kW "
         "Precio 0,120 €/kWh Punta 0,100 €/kW Valle 0,020 €/kW", STD),
    (14, '{"price":"12.50"},{"price":"0.120"}', ("0.12", None, None)),
    (16, "Precio único 24 horas 10.00 14.00 Precio único 24 horas 0,150 0,120 P1(Punta): 9.0 P2(Valle): 9.0 "
         "P1(Punta): 36,504 P2(Valle): 7,30", STD),
    (17, '"name":"Plan Ahorro 3 meses","text":"' + "x" * 90 + '","products":{"energia_p1":0.2,"potencia_p1":0.2,"potencia_p2":0.2},'
         '"name":"Plan Ahorro 3 meses","products":{"energia_p1":0.12,"potencia_p1":0.1,"potencia_p2":0.02}', STD),
    (18, f"Precio 24h {HOURS}Potencia Valle {HOURS}Punta {HOURS}Precio 24h 0,120 €/kWh Potencia Valle 0,020 €/kW día Punta 0,100", STD),
    (19, f"Término de energía {HOURS}Término de potencia P1 {HOURS}P2 {HOURS}"
         "Término de energía 0,120 €/kWh Término de potencia P1 0,100 €/kW*día P2 0,020", STD),
    (20, f"Punta P1 {HOURS}Valle P2 {HOURS}Lineal {HOURS}Punta P1 36,50 €/kW Valle P2 7,30 €/kW Lineal 0,120 €/kWh", STD),
    (21, f"Ahora 20%: 12.00 Ahora 20%: 0,120 €/kWh Valle: {HOURS}Punta: {HOURS}Valle: 0,020 €/kW Punta: 0,100", STD),
    (22, "sin mirar el reloj 0,2 €/kWh o 0,120 €/kWh", ("0.12", None, None)),
    (23, f"Precio Energía Las 24 horas: {HOURS}Precio Potencia P1: {HOURS}P2: {HOURS}"
         "Precio Energía Las 24 horas: 0,120 €/kWh Precio Potencia P1: 0,100 €/kW/día P2: 0,020", STD),
    (24, "kWh que consumas al mes. 10.00 14.00 kWh que consumas al mes. 0,120 0,150 €/kWh potencia hora valle Es el precio por kW "
         f"{HOURS}5,00 €/kW 1,000 €/kW potencia hora punta-llano Es el precio por kW {HOURS}5,00 €/kW 3,000 €/kW", ("0.12", "36.00", "12.00")),
]


def _dec(v):
    return None if v is None else Decimal(v)


@pytest.mark.parametrize("cases", [CASES, DECOYS], ids=["plain", "decoys"])
def test_rule_golden_cases(spark, cases):
    rows = [(i, rid, body) for i, (rid, body, _) in enumerate(cases)]
    df = (spark.createDataFrame(rows, "i int, rule_id int, body string")
          .select("i", "rule_id", strip_tags(F.col("body")).alias("text"), F.col("body").alias("raw"),
                  F.lit(None).cast("string").alias("asset")))
    got = {r.i: (r.e, r.p1, r.p2) for r in with_rule_prices(df).collect()}
    for i, (rid, body, want) in enumerate(cases):
        assert got[i] == tuple(_dec(v) for v in want), (rid, body, got[i])


def test_rule_reading_linked_asset(spark):
    # The first energy price stands too far from any power prices to belong to them.
    asset = ('"Tarifa Plana.Lanzamiento",energyPrices:[.2],text:"' + "x" * 70 + '",'
             'energyPrices:[.12],powerPrices:[.1,.02]')
    df = spark.createDataFrame([(15, "<script src=\"/assets/index-a1.js\">", asset)],
                               "rule_id int, raw string, asset string")
    t = with_rule_prices(df.withColumn("text", strip_tags(F.col("raw")))).first()
    assert (t.e, t.p1, t.p2) == tuple(_dec(v) for v in STD)


@pytest.mark.parametrize("rule_id", [1, 2, 4, 6, 8])
def test_empty_page_gives_nulls(spark, rule_id):
    df = spark.createDataFrame([(rule_id, "", "", None)], "rule_id int, text string, raw string, asset string")
    t = with_rule_prices(df).first()
    assert (t.e, t.p1, t.p2) == NONE


def test_a_site_is_added_by_a_row(spark):
    row = (99, [tier(search(step("e", "Luz desde", unit="kWh", unit_gap=4), step("p1", "potencia", 20)), needs=("e",), factor=12)])
    rules = rule_table(spark).unionByName(spark.createDataFrame([row], RULES_SCHEMA))
    body = "Luz desde 12.00 h. Luz desde 0,130 €/kWh y potencia 3,100 al mes"
    df = spark.createDataFrame([(99, body, body, None), (2, body, body, None)], "rule_id int, text string, raw string, asset string")
    got = {r.rule_id: (r.e, r.p1, r.p2) for r in with_rule_prices(df, rules).collect()}
    assert got == {99: (Decimal("0.13"), Decimal("37.20"), None), 2: NONE}
