"""Extracting the price triple from a regulator offer description.

A description mixes an energy section (EUR/kWh) and a power section (EUR/kW and
year, sometimes per day) in any order.  The text is cut into a power zone and an
energy zone at their headers, then each price is the first in-range number found
by an ordered list of patterns.  Everything is JVM-side regex and array work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.functions.numbers import NUMBER, PRICE, first_in_range, price_of, regex
from wattlens.functions.once import with_once

# A section starts at a header that names its subject, close before a number.  Words are
# separated by any white space; an accented letter may be any character but a line feed.
_PRICE_OF = r"precios?\s+(?:del\s+)?(?:t[^\n]rmino\s+)?(?:de\s+)?"
_TERM_OF = r"t[^\n]rminos?\s+(?:de\s+(?:la\s+)?)?"
_NUMBER_NEAR = r"(?=[\s\S]{0,32}" + NUMBER + ")"
POWER_HEADER = f"(?:{_PRICE_OF}|{_TERM_OF})potencia{_NUMBER_NEAR}"
ENERGY_HEADER = f"(?:{_PRICE_OF}|{_TERM_OF})energ[^\\n]a{_NUMBER_NEAR}"


def _after(label: str, number: str = NUMBER) -> str:
    """The first number after ``label`` on the same line."""
    return rf"{label}[^\n]*?({number})"


def _period(name: str) -> str:
    """A period's short name as a word of its own."""
    return rf"(?<![A-Za-z]){name}(?![^\W_])"


# Per price, its patterns in priority order.  Energy prices have 3 to 6 decimals; without
# an off-peak price (P2) the peak price (P1) stands for it.
_ENERGY_NUMBER = "[0-9]+[.,][0-9]{3,6}"
ENERGY_PATTERNS = [_after("sin descuentos?", _ENERGY_NUMBER),
                   rf"({_ENERGY_NUMBER})\s*[^0-9]{{0,4}}kWh",
                   f"({_ENERGY_NUMBER})"]
P1_PATTERNS = [_after(_period("P1")), _after("punta"), _after(r"periodo\s+1")]
P2_PATTERNS = [_after(_period("P2")), _after("valle"), _after(_period("P3")), _after(r"periodo\s+2")]
ENERGY_RANGE = (0.05, 0.30)
POWER_RANGE = (0, 75)

# Supplier-specific discounted energy figures that replace the parsed one.
PERCENT_OFF = r"con\s+[0-9]+\s*%\s*descuento.{0,45}?(" + NUMBER + ")"
PROMOTION = r"promoci[oó]n[\s\S]{0,140}?(" + NUMBER + r") ?€?/?kWh"
DISCOUNT_PATTERNS = {"percent_off": PERCENT_OFF, "promotion": PROMOTION}


def _suffix_from(text: Column, header: str) -> Column:
    """Text from the first counting header to the end, null when there is none."""
    return F.nullif(F.regexp_extract(text, regex(header + "(?s:.*)"), 0), F.lit(""))


def with_zones(details: DataFrame, text_col: str = "text") -> DataFrame:
    """Add _power and _energy, the power and energy zone of each description.

    Both headers: the earlier zone runs up to the later header, the later to the
    end.  One header: its zone runs to the end and the other is the whole text.
    None: both are the whole text.  Lengths are in characters, so the cut is taken
    from suffix lengths rather than match offsets.  Text, suffixes and zones are columns
    of their own, so that each header pattern runs once per description.
    """
    plain = F.replace(F.col(text_col), F.lit("\u00a0"), F.lit(" "))
    found = with_once(details, _t=F.nullif(plain, F.lit("")))
    found = with_once(found, _pot=_suffix_from(F.col("_t"), POWER_HEADER), _ene=_suffix_from(F.col("_t"), ENERGY_HEADER))
    power, energy = _zones(F.col("_t"), F.col("_pot"), F.col("_ene"))
    return with_once(found, _power=power, _energy=energy).drop("_t", "_pot", "_ene")


def _zones(t: Column, pot: Column, ene: Column) -> tuple[Column, Column]:
    """Zones from the two header suffixes (null when a header is absent)."""
    n_pot, n_ene = F.length(pot), F.length(ene)
    power = (F.when(pot.isNull(), t)
             .when(ene.isNull() | (n_pot <= n_ene), pot)
             .otherwise(F.substring(pot, 1, n_pot - n_ene)))
    energy = (F.when(ene.isNull(), t)
              .when(pot.isNull() | (n_ene <= n_pot), ene)
              .otherwise(F.substring(ene, 1, n_ene - n_pot)))
    return power, energy


def split_sections(details: DataFrame) -> DataFrame:
    """Power and energy zones of each description (null for empty text)."""
    return with_zones(details).select("run_id", "profile_id", "offer_id",
                                      F.col("_power").alias("power_zone"), F.col("_energy").alias("energy_zone"))


def price_triple(power_zone: Column, energy_zone: Column) -> tuple[Column, Column, Column]:
    """(e, p1, p2) from the two zones; p2 falls back to p1, never the reverse."""
    e = first_in_range(energy_zone, ENERGY_PATTERNS, *ENERGY_RANGE)
    p1 = first_in_range(power_zone, P1_PATTERNS, *POWER_RANGE)
    p2 = first_in_range(power_zone, P2_PATTERNS, *POWER_RANGE)
    return e, p1, F.coalesce(p2, p1)


def with_offer_prices(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add e, p1, p2 parsed from ``text_col`` (three nulls for empty or null text)."""
    e, p1, p2 = price_triple(F.col("_power"), F.col("_energy"))
    staged = with_zones(df.drop("e", "p1", "p2"), text_col)
    return with_once(staged, e=e, p1=p1, p2=p2).drop("_power", "_energy")


def extract_offer_prices(details: DataFrame) -> DataFrame:
    """Price triple per (run_id, profile_id, offer_id) description."""
    return with_offer_prices(details).select("run_id", "profile_id", "offer_id", "e", "p1", "p2")


def discount_override(text: Column, rule: Column) -> Column:
    """The discounted energy figure named by the supplier's discount rule, or null.

    No range check applies to it.
    """
    found = None
    for name, pattern in DISCOUNT_PATTERNS.items():
        value = price_of(F.regexp_extract(text, regex(pattern), 1))
        branch = (rule == name) & text.rlike(regex(pattern))
        found = (F.when(branch, value) if found is None else found.when(branch, value))
    return found


def apply_discount_overrides(priced: DataFrame) -> DataFrame:
    """Replace e by the discounted figure where the rule's pattern is found.

    ``priced`` has text, e, p1, p2 and the supplier's discount_rule.  Adds
    ``e_parsed`` (before) and ``override`` (the figure found, if any).
    """
    override = discount_override(F.col("text"), F.col("discount_rule"))
    return (priced.withColumn("override", override)
            .withColumn("e_parsed", F.col("e"))
            .withColumn("e", F.coalesce(F.col("override"), F.col("e")).cast(PRICE)))


def offpeak_defaults(details: DataFrame) -> DataFrame:
    """Per description with a P1 price: the P2 found, the P2 used and whether it was copied."""
    p1 = first_in_range(F.col("_power"), P1_PATTERNS, *POWER_RANGE)
    p2 = first_in_range(F.col("_power"), P2_PATTERNS, *POWER_RANGE)
    return (with_once(with_zones(details), p1=p1, p2_found=p2).where(F.col("p1").isNotNull())
            .select(F.lit("reg").alias("source"), "run_id", "profile_id", "offer_id",
                    F.lit(None).cast("long").alias("supplier_id"), F.lit(None).cast("string").alias("url"),
                    "p1", "p2_found", F.coalesce("p2_found", "p1").alias("p2"),
                    F.col("p2_found").isNull().alias("defaulted")))
