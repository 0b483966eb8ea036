"""Text normalisation used by the page and history jobs.

Two steps have no Spark built-in with the required semantics and run as
Arrow-batched pandas UDFs inside otherwise JVM-side plans:

* HTML5 character-reference decoding (named references with and without the
  trailing semicolon, decimal and hexadecimal references);
* supplier-name keys (Unicode NFD, combining marks removed, trimmed, lower-cased).
"""

from __future__ import annotations

import html
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Python's notion of white space (str.isspace), written for the JVM regex engine:
# the Unicode White_Space set plus the four information separators U+001C-U+001F.
WHITE_SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
TAG = r"<[^>]+>"


# Pages held as Python text at a time.  Spark may send a task many thousands at once.
PAGES_AT_A_TIME = 128


def decode_entities(pages: DataFrame, column: str) -> DataFrame:
    """Decode HTML character references in ``column`` once, as an HTML5 parser would.

    Rows go back in small batches, so a task's memory doesn't grow with its pages.
    """
    at = pages.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_A_TIME):
                part = batch.slice(start, PAGES_AT_A_TIME)
                decoded = [None if body is None else html.unescape(body) for body in part.column(at).to_pylist()]
                yield part.set_column(at, column, pa.array(decoded, pa.string()))

    return pages.mapInArrow(run, pages.schema)


def strip_tags(raw: Column) -> Column:
    """Replace each tag by one space and collapse white-space runs to one space.

    Script and style contents stay (prices often live there); nothing is trimmed.
    """
    no_tags = F.regexp_replace(raw, TAG, " ")
    return F.regexp_replace(no_tags, WHITE_SPACE_RUN, " ")


def page_text(raw: str) -> str:
    """``strip_tags`` for a page that a task already holds."""
    return re.sub(r"\s+", " ", re.sub(TAG, " ", raw))


def _name_key(text) -> str:
    if not isinstance(text, str) or not text:
        return ""
    decomposed = unicodedata.normalize("NFD", text)
    bare = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
    return bare.strip().lower()


@pandas_udf(T.StringType())
def _name_keys(names: pd.Series) -> pd.Series:
    return names.map(_name_key)


def name_key(name: Column) -> Column:
    """Accent-, case- and padding-insensitive key of a supplier name ('' for null)."""
    return _name_keys(name)


def trim_space(text: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(text, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
