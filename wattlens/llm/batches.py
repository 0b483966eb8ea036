"""Helpers shared by the text jobs: table readers and bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Rows handed to a function at a time.  Texts may be long, so batches stay small.
BATCH_ROWS = 512


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The input table ``name`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str, rows: int = BATCH_ROWS) -> DataFrame:
    """``df.mapInArrow`` whose function sees at most ``rows`` rows at a time.

    Batches are cut inside the task, whatever size the session sends them in.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(batch.slice(start, rows) for batch in batches for start in range(0, batch.num_rows, rows))

    return df.mapInArrow(run, schema)
