"""Scans of captured API responses and supplier pages.

A collection run may fetch the same request several times (retries, failed
fetches).  The *effective* response of a request is the latest fetch whose body
is usable, ties broken by the greater body; it is chosen with a grouped
maximum so that duplicates collapse map-side before any shuffle, which keeps a
hot request from landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.functions.once import using
from wattlens.functions.text import decode_entities, strip_tags

# The members of a listing's offers that the jobs read, all as text.
OFFER_MEMBERS = ["id", "comercializadora", "oferta", "tipoElectricidad", "tienePrecioUnico"]

LIST_KEY = ["run_id", "profile_id"]
DETAIL_KEY = ["run_id", "profile_id", "offer_id"]


def json_value(body) -> Column:
    """The JSON value that ``body`` consists of, null when it is not valid JSON.

    The parser stops after the first value and ignores what follows, so the body is
    read as the only element of a list inside a larger object: text after its end
    breaks that object or adds an element.
    """
    boxed = F.try_parse_json(F.concat(F.lit('{"body":['), body, F.lit('],"end":0}')))

    def only_element(box: Column) -> Column:
        alone = (F.try_variant_get(box, "$.end", "int").isNotNull()
                 & F.try_variant_get(box, "$.body[1]", "variant").isNull())
        return F.when(alone, F.try_variant_get(box, "$.body[0]", "variant"))

    return using(boxed, only_element)


def listing_entries(body) -> Column:
    """The offers of a listing body in API order, null unless they are an array.

    An element that is not an object keeps its place, with null members.
    """
    elements = F.try_variant_get(json_value(body), "$.resultadoComparador", "array<variant>")
    return F.transform(elements, lambda offer: F.struct(
        *[F.try_variant_get(offer, f"$.{name}", "string").alias(name) for name in OFFER_MEMBERS]))


def effective_bodies(captures: DataFrame, key: list[str], usable: Column) -> DataFrame:
    """Per request, the body of its latest usable fetch (ties: the greater body).

    Usability is tested inside the aggregation, after any filter on runs, and only
    fetch time and body are shuffled; callers parse the one body that is kept.
    """
    latest = F.max(F.when(usable, F.struct("fetched_ts", "body")))
    return (captures.groupBy(*key).agg(latest.alias("latest")).where(F.col("latest").isNotNull())
            .select(*key, "latest.body"))


def effective_listings(offer_lists: DataFrame) -> DataFrame:
    """One row per (run_id, profile_id) that has a usable listing, with its entries."""
    bodies = effective_bodies(offer_lists, LIST_KEY, listing_entries(F.col("body")).isNotNull())
    return bodies.select(*LIST_KEY, listing_entries(F.col("body")).alias("entries"))


def scan_offers(offer_lists: DataFrame) -> DataFrame:
    """One row per offer entry of each effective listing, with its 0-based API position."""
    listings = effective_listings(offer_lists)
    entry = F.col("entry")
    return (listings.select(*LIST_KEY, F.posexplode("entries").alias("pos", "entry"))
            .select(*LIST_KEY,
                    F.col("pos").cast("int").alias("pos"),
                    entry.getField("id").alias("offer_id"),
                    entry.getField("comercializadora").alias("retailer"),
                    entry.getField("oferta").alias("name"),
                    entry.getField("tipoElectricidad").alias("tariff_type"),
                    F.coalesce(entry.getField("tienePrecioUnico") == F.lit("S"),
                               F.lit(False)).alias("single_rate")))


_SCALAR_TYPES = ("BOOLEAN", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def description_text(body) -> tuple:
    """(parses, text) of a detail body: the description inside ``caracteristicas``.

    ``caracteristicas`` is either an object holding a same-named text member or
    the value itself; a bare number or boolean becomes its JSON text.
    """
    def text_of(value: Column) -> Column:
        kind = F.schema_of_variant(value)
        inner = F.try_variant_get(value, "$.caracteristicas", "variant")
        return (F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
                .when(kind.startswith("OBJECT") & (F.schema_of_variant(inner) == "STRING"),
                      F.try_variant_get(inner, "$", "string"))
                .when(kind.isin(*_SCALAR_TYPES) | kind.startswith("DECIMAL"), F.to_json(value)))

    doc = json_value(body)
    return doc.isNotNull(), using(F.try_variant_get(doc, "$.caracteristicas", "variant"), text_of)


def scan_offer_details(offer_details: DataFrame) -> DataFrame:
    """Description text per (run_id, profile_id, offer_id) from the effective detail."""
    parses, text = description_text(F.col("body"))
    return effective_bodies(offer_details, DETAIL_KEY, parses).select(*DETAIL_KEY, text.alias("text"))


PAGE_COLUMNS = ["run_id", "supplier_id", "url", "kind", "fetched_ts"]


def clean_pages(site_pages: DataFrame) -> DataFrame:
    """Decoded (``raw``) and tag-stripped (``text``) body of every distinct capture."""
    distinct = site_pages.select(*PAGE_COLUMNS, F.col("body").alias("raw")).distinct()
    decoded = decode_entities(distinct, "raw")
    return decoded.select(*PAGE_COLUMNS, "raw", strip_tags(F.col("raw")).alias("text"))


def latest_pages(site_pages: DataFrame) -> DataFrame:
    """Per (run_id, supplier_id), the page capture with the greatest fetched_ts.

    Ties go to the greater body.  HTTP status plays no part: an error page with a
    body is still read.
    """
    pages = site_pages.where(F.col("kind") == "page")
    best = F.max(F.struct("fetched_ts", "body", "url"))
    return (pages.groupBy("run_id", "supplier_id").agg(best.alias("b"))
            .select("run_id", "supplier_id", "b.url", "b.fetched_ts", "b.body"))


ASSET_LINK = r"/assets/index-[^\"' >]+\.js"


def follow_asset_links(pages: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Attach to each page the body of the script asset it links, from the same run.

    ``pages`` has run_id and body (raw HTML); the link is the first
    ``/assets/index-*.js`` path, resolved against the page's scheme and host.  The
    asset is the greatest-fetched_ts ``asset`` capture of that URL in the run.
    """
    link = F.regexp_extract("body", ASSET_LINK, 0)
    origin = F.regexp_extract("url", r"^([^/]*//[^/]*)", 1)
    linked = (pages
              .withColumn("link", F.when(link != "", link))
              .withColumn("asset_url", F.when(F.col("link").isNotNull(),
                                              F.concat(origin, F.col("link")))))
    assets = (site_pages.where(F.col("kind") == "asset")
              .groupBy("run_id", F.col("url").alias("asset_url"))
              .agg(F.max_by("body", F.struct("fetched_ts", "body")).alias("asset_body")))
    return linked.join(assets, ["run_id", "asset_url"], "left")
