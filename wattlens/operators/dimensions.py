"""Products and substring joins, written as equi-joins.

Both joins have one plan shape at every size.  Whether a side is broadcast is left to
Spark, which compares measured bytes with ``spark.sql.autoBroadcastJoinThreshold`` each
time a query runs; beyond it the same join is spread over the cluster by its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A product is laid out on a grid of this many slices of each side.
GRID_SIDE = 8
# A product far larger than its sides has this many slices of each side and this many tasks.
WIDE_SIDE = 32
WIDE_TASKS = 512
# Keys are looked up by their first characters, at most this many.
ANCHOR_CHARS = 3


def expand_by(facts: DataFrame, dim: DataFrame, side: int = GRID_SIDE, tasks: int | None = None,
              together: list[str] | None = None) -> DataFrame:
    """Every fact row paired with every dimension row, repeated rows included.

    Used only where the result is defined as such a product (for example every
    listing times every catalog supplier).  Each side is cut into ``side``
    slices and meets every slice of the other in a cell of its own, so that no task
    holds a whole side.  With ``tasks`` the cells are dealt to that many tasks.  Facts that
    are equal in the columns ``together`` meet a dimension row in the same task.
    """
    slices = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))

    def slice_of(columns):
        return F.pmod(F.xxhash64(*columns), F.lit(side)).cast("int")

    left = facts.withColumn("_row", slice_of(together or facts.columns)).withColumn("_col", slices)
    right = dim.withColumn("_col", slice_of(dim.columns)).withColumn("_row", slices)
    if tasks:
        left, right = (df.repartition(tasks, "_row", "_col") for df in (left, right))
    return left.join(right, ["_row", "_col"]).select(*facts.columns, *dim.columns)


def expand_wide(facts: DataFrame, dim: DataFrame, together: list[str] | None = None) -> DataFrame:
    """``expand_by`` for two sides that both grow.

    Spark sizes tasks by what they read.  Two small sides would meet in one task, however
    many rows it then makes, so the number of tasks is given here.
    """
    return expand_by(facts, dim, WIDE_SIDE, WIDE_TASKS, together)


def contains_join(names: DataFrame, name_col: str, keys: DataFrame, key_col: str) -> DataFrame:
    """Pairs (name row, key row) where the name contains the key as a substring.

    A key can only occur where its first characters do, so each name is joined on the
    distinct short pieces it holds and the pairs found are then tested in full.  A key
    that occurs twice in a name gives one pair; null or empty keys match nothing.
    """
    keys = (keys.where(F.length(key_col) > 0)
            .withColumn("_piece", F.substring(F.col(key_col), 1, ANCHOR_CHARS)))
    starts = F.sequence(F.lit(1), F.length(name_col))
    pieces = F.array_distinct(F.flatten(F.transform(starts, lambda at: F.array(
        *[F.substring(F.col(name_col), at, F.lit(n)) for n in range(1, ANCHOR_CHARS + 1)]))))
    cut = names.where(F.length(name_col) > 0).withColumn("_piece", F.explode(pieces))
    return (cut.join(keys, "_piece").where(F.col(name_col).contains(F.col(key_col)))
            .drop("_piece"))
