"""Values that are worked out once per row, however often later steps use them.

Spark puts a column's expression in place of each use of it, so a costly one, such as a
parse or a search through a text, may run many times for each row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def using(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def with_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator, which neither filters nor later columns pass."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
