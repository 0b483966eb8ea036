"""Pages are read once, a few at a time, whatever a task is sent."""

import pyarrow as pa
from pyspark.sql import functions as F

from wattlens.functions.text import PAGES_AT_A_TIME, page_text, strip_tags
from wattlens.operators.site_rules import _each_page
from wattlens.plans.site import annualize_power
from wattlens.sources.captures import clean_pages

PAGES = "run_id long, supplier_id long, url string, kind string, fetched_ts timestamp, http_status int, body string"


def test_a_filter_on_prices_does_not_read_pages_again(spark):
    prices = annualize_power(spark.createDataFrame([], PAGES), spark.createDataFrame([], "supplier_id long, rule_id int"))
    assert prices._jdf.queryExecution().optimizedPlan().toString().count("_read") == 1


def test_few_pages_are_text_at_a_time():
    sizes = []

    class Column:
        def __len__(self):
            return 1000

        def slice(self, start, rows):
            sizes.append(rows)
            return pa.array(["x"] * min(rows, 1000 - start))

    assert len(_each_page(lambda body: None, Column())) == 1000
    assert set(sizes) == {PAGES_AT_A_TIME}


def test_pages_are_decoded_in_order_across_batches(spark):
    # Made-up bodies, more than are decoded at a time.
    rows = [(i, 1, "u", "page", None, 200, None if i % 5 == 0 else f"<b>{i}</b>&euro;") for i in range(3 * PAGES_AT_A_TIME + 1)]
    got = {r.run_id: (r.raw, r.text) for r in clean_pages(spark.createDataFrame(rows, PAGES).coalesce(1)).collect()}
    assert got == {i: (None, None) if i % 5 == 0 else (f"<b>{i}</b>€", f" {i} €") for i in range(len(rows))}


def test_both_ways_to_strip_tags_agree(spark):
    spaces = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    texts = ["<a\nhref='x'>1</a>  2<>3 < 4", *[f"a{c}b{c}{c}c" for c in spaces], "a​b᠎c", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_tags(F.col("t")).alias("s")).collect()
    assert [r.s for r in rows] == [page_text(r.t) for r in rows]
