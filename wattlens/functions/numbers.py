"""Reading prices out of text, exactly, as decimals.

Prices are ``decimal(18,9)`` throughout: binary doubles would make threshold
comparisons and half-up rounding depend on representation error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE = T.DecimalType(18, 9)

# A number in captured text: digits, a decimal comma or point, digits.  There are
# no thousands separators in the sources.
NUMBER = r"[0-9]+[.,][0-9]+"


def regex(pattern: str, ignore_case: bool = True) -> str:
    """Prefix a pattern with the flags that give the text semantics we need.

    ``U`` makes ``\\s``, ``\\b`` and case folding Unicode-aware (so a no-break
    space is white space and accented capitals fold), ``d`` makes ``.`` stop only
    at ``\\n`` instead of at every Unicode line terminator.
    """
    return ("(?iUd)" if ignore_case else "(?Ud)") + pattern


def price_of(text: Column) -> Column:
    """Parse captured number text as a price; a comma is a decimal mark.

    Anything that is not a number (empty, two points, out of range) is null.
    """
    return F.regexp_replace(text, ",", ".").try_cast(PRICE)


def capture(text: Column, pattern: str, group: int = 1, ignore_case: bool = True) -> Column:
    """Text of ``group`` in the first match of ``pattern``, null when nothing matches."""
    rx = regex(pattern, ignore_case)
    return F.when(text.rlike(rx), F.regexp_extract(text, rx, group))


def first_in_range(text: Column, patterns: Sequence[str], lo, hi,
                   ignore_case: bool = True, group: int = 1) -> Column:
    """The first number inside ``[lo, hi]``, by pattern priority and then position.

    Each pattern has one capture group holding the number.  Every match of the
    first pattern is tried in order; only when none is in range does the next
    pattern get a turn.  Out-of-range numbers are skipped, never clipped.
    """
    lo_c = F.lit(lo).cast(PRICE)
    hi_c = F.lit(hi).cast(PRICE)
    picks = []
    for pattern in patterns:
        found = F.regexp_extract_all(text, F.lit(regex(pattern, ignore_case)), group)
        values = F.transform(found, lambda s: price_of(s))
        in_range = F.filter(values, lambda v: v.between(lo_c, hi_c))
        picks.append(F.get(in_range, 0))
    return F.coalesce(*picks) if len(picks) > 1 else picks[0]
