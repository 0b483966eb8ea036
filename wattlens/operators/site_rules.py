"""Site rules: how each supplier's captured page yields a web price triple.

Rules are rows of a table.  A rule has one or more tiers, the first that succeeds wins, and
a tier has searches.  A search is a list of steps, read in turn along the page: find a
label, then the figure behind it, then the figure's unit.  Hours, dates and discounts stand
near the prices, so each step says how many digits its figure has and how far it may look.
A page's figures are found once, and the steps pick among them.

After the search, in this order:

* a needed field that was not found nulls the triple, and so does a figure that is no number;
* gate ``row`` nulls the triple unless 0.05 <= e <= 0.30, gate ``field`` nulls only e, gate
  ``none`` skips the check;
* power is multiplied by ``factor`` (365 daily, 12 monthly, 1 yearly) and rounded half-up to
  cents; p2 copies p1 where the rule says; e is never rounded.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.functions import arrow_udf

from wattlens.functions.numbers import PRICE, price_of
from wattlens.functions.text import PAGES_AT_A_TIME, page_text

FIELDS = ("e", "p1", "p2")
ENERGY_GATE = (0.05, 0.30)
_STEP = ("field:string,label:string,reach:int,gap:int,whole:int,least:int,most:int,unit:string,unit_gap:int,"
         "number:string,low:double,high:double,until:string")
RULES_SCHEMA = ("rule_id int, tiers array<struct<needs:array<string>,gate:string,factor:int,p2_from_p1:boolean,tolerance:double,"
                f"searches:array<struct<source:string,exact_case:boolean,steps:array<struct<{_STEP}>>>>>>")


def step(field: str | None, label: str = "", reach: int = 0, gap: int = 0, digits: tuple = (3, 6), unit: str = "", unit_gap: int = 0,
         whole: int = 1, number: str = "price", within: tuple = (None, None), until: str = "") -> tuple:
    """One row of a search: ``label``, at most ``reach`` characters behind the step before.

    The figure follows within ``gap`` characters, has up to ``whole`` digits before its mark
    and ``digits`` (least, most) behind it, and ``unit`` follows within ``unit_gap``.
    ``number`` is ``price``, ``script`` (no comma), ``any`` or, for a label alone, ``none``.
    """
    return (field, label, reach, gap, whole, *digits, unit, unit_gap, number, *within, until)


def search(*steps: tuple, source: str = "text", exact_case: bool = False) -> tuple:
    """Steps through the page's ``text``, its ``raw`` markup or the script ``asset`` it links."""
    return source, exact_case, list(steps)


def tier(*searches: tuple, needs: tuple = FIELDS, gate: str = "row", factor: int = 365, p2_from_p1: bool = False,
         tolerance: float | None = None) -> tuple:
    """With ``tolerance``, power comes from the first record in the page's scripts whose
    energy price is less than that away from e."""
    return list(needs), gate, factor, p2_from_p1, tolerance, list(searches)


def label(text: str, reach: int = 0, until: str = "") -> tuple:
    return step(None, text, reach, number="none", until=until)


KWH, KW = "kWh", "kW"
TWO, SCRIPT = (2, 6), {"number": "script", "digits": (0, 9), "whole": 9}
# Rules by number, as the catalog's rule_id names them.
RULES = [
    (1, [tier(search(label("Tarifa Clásica"), step("e", "Precio 24 horas", 120, digits=TWO), step("p1", "P1", 40, digits=TWO), step("p2", "P2", 30, digits=TWO))),
         tier(search(step("e", unit=KWH, unit_gap=6, digits=TWO, within=ENERGY_GATE)), search(step("p1", unit=KW, unit_gap=6, digits=TWO, within=(0.01, 0.60))),
              needs=("e", "p1"), p2_from_p1=True)]),
    (2, [tier(search(step("e", "Energía 24h", unit=KWH, unit_gap=6, digits=TWO), step("p1", "Potencia P1", unit=KW, unit_gap=10, digits=TWO), step("p2", "día P2", 4, digits=TWO)))]),
    (3, [tier(search(step("e", unit="/kWh", unit_gap=3, digits=(3, 4)), source="raw", exact_case=True),
              search(step("p1", unit="/kW día", unit_gap=3, number="any"), source="raw"), search(step("p1", unit="/kW day", unit_gap=3, number="any"), source="raw"),
              needs=("e", "p1"), gate="none", p2_from_p1=True)]),
    (4, [tier(search(step("e", "24 horas del día", unit=KWH, unit_gap=4)), search(step("p1", "Periodo Punta", unit=KW, unit_gap=6)), search(step("p2", "Periodo Valle", unit=KW, unit_gap=6)))]),
    (5, [tier(search(step("e", "precio fijo a", unit=KWH, unit_gap=5, digits=TWO)), search(step("p1", "Potencia P1", unit=KW, unit_gap=5)), search(step("p2", "P2", unit=KW, unit_gap=5)),
              needs=("e", "p1"), p2_from_p1=True)]),
    (6, [tier(search(step("e", "Precio especial:", unit=KWH, unit_gap=5, digits=TWO)), search(label("POTENCIA"), step("p1", "Sin impuestos", 80), step("p2")))]),
    (7, [tier(search(step("e", unit="kWh 10% dto", unit_gap=5, digits=TWO), step("p1", "Potencia Punta (P1)", 80, digits=TWO), step("p2", "Valle (P2)", 40, digits=TWO)))]),
    (8, [tier(search(step("e", "Precio Energía 24 Horas:", digits=TWO)), search(label("Precio"), step("p1", "Potencia P1:", 2, unit=KW, unit_gap=6, digits=TWO), step("p2", "P2:", 25, digits=TWO)))]),
    # All three periods must state the same energy price.
    (9, [tier(search(step("e", "Precio energía PUNTA", digits=TWO), step("e", "LLANO", 80, digits=TWO), step("e", "VALLE", 80, digits=TWO),
                     step("p1", "Precio potencia PUNTA", 140, digits=TWO), step("p2", "VALLE", 90, digits=TWO)), factor=12)]),
    (10, [tier(search(step("e", "Periodo las 24 h", gap=2)), search(step("p1", "Tramo Punta", unit=KW, unit_gap=5)), search(step("p2", "Tramo Valle", unit=KW, unit_gap=5)),
               needs=("e", "p1"), p2_from_p1=True)]),
    (11, [tier(search(step("e", "Término de energía P1")), search(step("p1", "Término de potencia P1")), search(label("Término de potencia P1"), step("p2", "P2", 60)),
               needs=("e", "p1"), p2_from_p1=True)]),
    (12, [tier(search(step("p1", "SIN DTO"), step("p2"), step("e")))]),
    (13, [tier(*[search(label("Plan Ilumina Dúo Promo Viviendas"), step(field, name, 650, unit=unit), exact_case=True)
                 for field, name, unit in (("e", "Precio", " €/kWh"), ("p1", "Punta", " €/kW"), ("p2", "Valle", " €/kW"))], needs=("e",))]),
    (14, [tier(search(step("e", 'price":"', number="script", digits=TWO), source="raw"), needs=("e",))]),
    (15, [tier(search(label("Tarifa Plana.Lanzamiento"), step("e", "energyPrices:[", 300, **SCRIPT), step("p1", "powerPrices:[", 60, **SCRIPT), step("p2", ",", **SCRIPT),
                      source="asset", exact_case=True))]),
    # The second figure is the discounted one.
    (16, [tier(search(step(None, "Precio único 24 horas"), step("e")), search(step("p1", "P1(Punta):", digits=TWO, whole=3), step("p2", "P2(Valle):", 30, digits=TWO, whole=3)),
               needs=("e",), factor=1)]),
    (17, [tier(*[search(label('"name":"Plan Ahorro 3 meses"'), label('"products":{', 80), step(field, name, 2000, until="}", **SCRIPT), source="raw", exact_case=True)
                 for field, name in (("e", '"energia_p1":'), ("p1", '"potencia_p1":'), ("p2", '"potencia_p2":'))], needs=("e",))]),
    (18, [tier(search(step("e", "Precio 24h", unit=KWH, unit_gap=4, digits=TWO)), search(step("p2", "Potencia Valle", unit=KW, unit_gap=8, digits=TWO), step("p1", "día Punta", 6, digits=TWO)), needs=("e",))]),
    (19, [tier(search(step("e", "Término de energía", unit=KWH, unit_gap=3)), search(label("Término de potencia"), step("p1", "P1", 40, unit=KW, unit_gap=6), step("p2", "día P2", 6)), needs=("e",))]),
    (20, [tier(search(step("p1", "Punta P1", unit=KW, unit_gap=3, digits=(1, 4), whole=2)), search(step("p2", "Valle P2", unit=KW, unit_gap=3, digits=(1, 4), whole=2)),
               search(step("e", "Lineal", unit=KWH, unit_gap=3)), needs=(), gate="field", factor=1)]),
    (21, [tier(search(label("Ahora"), step("e", "%", 4, gap=2, digits=TWO)), search(step("e", unit=KWH, unit_gap=4, digits=TWO), exact_case=True),
               search(step("p2", "Valle:", unit=KW, unit_gap=4, digits=TWO), step("p1", "Punta:", digits=TWO)), needs=("e",))]),
    (22, [tier(search(step("e", "sin mirar el reloj", gap=90, unit=KWH, unit_gap=6, digits=(2, 4))), needs=("e",), tolerance=0.0005)]),
    (23, [tier(search(step("e", "Precio Energía Las 24 horas:", unit=KWH, unit_gap=4)), search(step("p1", "Precio Potencia P1:", unit=KW, unit_gap=6), step("p2", "día P2:", 6)),
               needs=(), gate="field")]),
    # An example with other figures stands before the prices; only these have the sentence.
    (24, [tier(search(step("e", "kWh que consumas al mes."), step(None, unit=KWH, unit_gap=3)), search(step("p1", "potencia hora punta-llano Es el precio por kW", gap=320, unit=KW, unit_gap=2)),
               search(step("p2", "potencia hora valle Es el precio por kW", gap=320, unit=KW, unit_gap=2)), needs=("e",), factor=12)]),
]

# Product records in page scripts: two power prices, then the energy price they go with.
POWER_BLOCK = (r'\\?"powerPrice\\?"\s*:\s*\{\s*\\?"p1\\?"\s*:\s*([0-9.]+)\s*,\s*\\?"p2\\?"\s*:\s*([0-9.]+)[^}]*\}\s*,'
               r'\s*\\?"energyPrice\\?"\s*:\s*\{[^}]*\}\s*,\s*\\?"uniqueEnergyPrice\\?"\s*:\s*([0-9.]+)')
NUMBERS = {"price": "[0-9]+[.,][0-9]+", "script": "[0-9.]+", "any": "[0-9.,]+"}


def rule_table(spark: SparkSession) -> DataFrame:
    """The rules as a table; add rows to it to read further sites."""
    return spark.createDataFrame(RULES, RULES_SCHEMA)


@lru_cache(maxsize=4096)
def _words(text: str, exact_case: bool) -> re.Pattern:
    """The words of a label: spacing may vary, an accented letter may be any, and quotes may
    be missing or have a backslash."""
    flexible = {" ": r"\s*", '"': r'(?:\\?")?', ":": r"\s*:\s*", **dict.fromkeys("áéíóúÁÉÍÓÚ", ".")}
    begins = r"(?<!\w)" if text[:1].isalnum() else ""
    # kW is no part of kWh.
    ends = "(?!h)" if text.endswith("kW") else ""
    return re.compile(begins * (text not in (KW, KWH)) + "".join(flexible.get(c) or re.escape(c) for c in text) + ends, 0 if exact_case else re.IGNORECASE)


class _Page:
    """A text with its figures, each kind of figure found once."""

    def __init__(self, text: str):
        self.text, self.known = text, {}

    def figures(self, number: str, start: int, end: int) -> Iterator[re.Match]:
        """Figures that start from ``start`` to ``end``."""
        if number not in self.known:
            found = list(re.finditer(NUMBERS[number], self.text))
            self.known[number] = found, [m.start() for m in found]
        found, starts = self.known[number]
        for m in found[bisect_left(starts, start):]:
            if m.start() > end:
                return
            yield m

    def _fits(self, row: dict, figure: str, exact_case: bool, end: int) -> int | None:
        """Where to read on behind a figure, or None if it isn't what ``row`` asks for."""
        whole, _, decimals = figure.replace(",", ".").partition(".")
        if row["number"] != "any" and not (len(whole) <= row["whole"] and row["least"] <= len(decimals) <= row["most"]):
            return None
        if row.get("low") is not None and not row["low"] <= float(figure.replace(",", ".")) <= row["high"]:
            return None
        if row["unit"]:
            behind = _words(row["unit"], exact_case).search(self.text, self._skip(end), end + row["unit_gap"] + 2 * len(row["unit"]) + 2)
            if behind is None or behind.start() > self._skip(end) + row["unit_gap"] or re.search("[0-9]", self.text[end:behind.start()]):
                return None
            return behind.end()
        return end

    def _skip(self, at: int) -> int:
        while at < len(self.text) and self.text[at].isspace():
            at += 1
        return at

    def follow(self, rows: list[dict], exact_case: bool, at: int = 0, found: dict | None = None) -> dict | None:
        """The figures of the first place where all ``rows`` hold, by field."""
        if not rows:
            return found or {}
        row, begun = rows[0], found is not None
        limit = self.text.find(row["until"], at) if row["until"] else -1
        limit = len(self.text) if limit < 0 else limit
        if row["label"]:
            furthest = self._skip(at) + row["reach"] if begun else limit
            places = (m.end() for m in _words(row["label"], exact_case).finditer(self.text, at, limit) if m.start() <= furthest)
        else:
            places = iter([at])
        for place in places:
            if row["number"] == "none":
                result = self.follow(rows[1:], exact_case, place, found or {})
                if result is not None:
                    return result
                continue
            start = self._skip(place)
            last = start + row["gap"] if begun or row["label"] else limit
            for m in self.figures(row["number"], start, last):
                figure, behind = m[0], self._fits(row, m[0], exact_case, m.end())
                known = (found or {}).get(row.get("field"), figure)
                if behind is None or known != figure:
                    continue
                result = self.follow(rows[1:], exact_case, behind, {**(found or {}), **({row["field"]: figure} if row.get("field") else {})})
                if result is not None:
                    return result
        return None


def _nearby_powers(raw: str, e: str | None, tolerance: float) -> dict:
    try:
        for p1, p2, energy in re.findall(POWER_BLOCK, raw) if e else ():
            if abs(Decimal(energy) - Decimal(e.replace(",", "."))) < Decimal(str(tolerance)):
                return {"p1": p1, "p2": p2}
    except InvalidOperation:
        pass
    return {}


FOUND = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in FIELDS]))
_FOUND = pa.list_(pa.struct([(name, pa.string()) for name in FIELDS]))
_tiers = lru_cache(maxsize=1024)(json.loads)


def _figures(text: str, raw: str, asset: str, tiers: str) -> list[dict]:
    """The figures that each tier of a page's rule finds, as they stand on the page."""
    pages = {"text": _Page(text), "raw": _Page(raw), "asset": _Page(asset)}
    found = []
    for tier in _tiers(tiers):
        fields: dict = {}
        for search in tier["searches"]:
            rows = search["steps"]
            if not {row.get("field") for row in rows} - {None} <= fields.keys():
                fields = (pages[search["source"]].follow(rows, search["exact_case"]) or {}) | fields
        if tier.get("tolerance"):
            fields |= _nearby_powers(raw, fields.get("e"), tier["tolerance"])
        found.append({name: fields.get(name) for name in FIELDS})
    return found


def _each_page(read, *columns: pa.Array) -> pa.Array:
    """``read`` of every row; only a few pages are Python text at a time."""
    parts = [pa.array([read(*row) for row in zip(*[column.slice(start, PAGES_AT_A_TIME).to_pylist() for column in columns])], _FOUND)
             for start in range(0, len(columns[0]), PAGES_AT_A_TIME)]
    return pa.concat_arrays(parts) if parts else pa.array([], _FOUND)


@arrow_udf(FOUND)
def _read(text: pa.Array, raw: pa.Array, asset: pa.Array, tiers: pa.Array) -> pa.Array:
    return _each_page(lambda text, raw, asset, tiers: None if tiers is None or raw is None else _figures(text or "", raw, asset or "", tiers),
                      text, raw, asset, tiers)


@arrow_udf(FOUND)
def _read_capture(body: pa.Array, asset_body: pa.Array, tiers: pa.Array) -> pa.Array:
    """``_read`` of pages as captured: decoded and stripped of tags where they are read."""

    def read(body, asset_body, tiers):
        if tiers is None or body is None:
            return None
        raw = html.unescape(body)
        return _figures(page_text(raw), raw, html.unescape(asset_body or ""), tiers)

    return _each_page(read, body, asset_body, tiers)


def _priced(tier: Column, found: Column) -> Column:
    """The prices of one tier, and whether it stands, from the figures it found."""
    values = {name: price_of(found[name]) for name in FIELDS}
    readable = F.lit(True)
    for name in FIELDS:
        readable = readable & (found[name].isNull() | values[name].isNotNull())
    anything = F.coalesce(*[found[name] for name in FIELDS]).isNotNull()
    complete = F.lit(True)
    for name in FIELDS:
        complete = complete & (found[name].isNotNull() | ~F.array_contains(tier["needs"], name))
    in_gate = F.coalesce(values["e"].between(*[F.lit(bound).cast(PRICE) for bound in ENERGY_GATE]), F.lit(False))
    p1, p2 = (F.round(values[name] * tier["factor"], 2).cast(PRICE) for name in ("p1", "p2"))
    return F.struct(
        F.when((tier["gate"] != "field") | in_gate, values["e"]).alias("e"), p1.alias("p1"),
        F.when(tier["p2_from_p1"], F.coalesce(p2, p1)).otherwise(p2).alias("p2"),
        *[values[name].alias(f"{name}_captured") for name in FIELDS],
        (anything & readable).alias("captured"), (anything & readable & complete & ((tier["gate"] != "row") | in_gate)).alias("stands"))


def with_rule_prices(df: DataFrame, rules: DataFrame | None = None, captured: bool = False) -> DataFrame:
    """Add e, p1, p2 to pages from each row's rule.

    Pages have ``rule_id`` and either ``text, raw, asset`` or, as captured, ``body, asset_body``.
    ``rules`` is a table like that of ``rule_table``.  Pages without a rule or a body have
    nulls.  With ``captured`` also add e_captured, p1_captured, p2_captured: what the first
    tier with readable figures found, before needs, gate, unit factor and p2 default.
    """
    rules = (rule_table(df.sparkSession) if rules is None else rules).select(F.col("rule_id").alias("_rule"), F.col("tiers").alias("_tiers"))
    tiers = F.to_json("_tiers")
    figures = _read("text", "raw", "asset", tiers) if "raw" in df.columns else _read_capture("body", "asset_body", tiers)
    found = df.join(rules, F.col("rule_id") == F.col("_rule"), "left").withColumn("_found", figures)
    priced = found.withColumn("_priced", F.transform("_found", lambda one, i: _priced(F.get("_tiers", i), one)))
    chosen = F.get(F.filter("_priced", lambda one: one["stands"]), 0)
    first = F.get(F.filter("_priced", lambda one: one["captured"]), 0)
    prices = F.struct(*[chosen[name].alias(name) for name in FIELDS],
                      *([first[f"{name}_captured"].alias(f"{name}_captured") for name in FIELDS] if captured else []))
    # Filters on the prices can't pass a generator; below it they would read every page again.
    return priced.select(*df.columns, F.inline(F.array(prices)))
