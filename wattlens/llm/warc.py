"""Web pages as WARC archives, written and read as a table of bounded chunks.

A payload larger than a chunk becomes several records, as the WARC standard provides for:
the first carries segment number 1, the others continue it.  So a row never holds more
than one chunk, whatever the record's size, in writing and in reading.  Equal payloads are
stored once: the other records are revisits that refer to it.

Archives are text files to Spark, one row per record, so any storage that Spark reaches
will do.  They are packed with gzip, as archives usually are; written with
``compression="none"``, a large file can also be read by several tasks.  Reading splits
files at the line that opens a record; a payload that holds this line is cut inside it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wattlens.llm.batches import map_batches

CHUNK_BYTES = 1 << 20
_VERSION = "WARC/1.1\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The payload's SHA-1 in upper-case base 32, as archives write it."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four digits in base 32.
    fives = [F.lpad(F.conv(F.substring(digest, 1 + 5 * n, 5), 16, 32), 4, "0") for n in range(8)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def payload_records(pages: DataFrame, id_column: str = "page_id", text_column: str = "html",
                    least_revisit_bytes: int = 0) -> DataFrame:
    """``(id, digest, size, refers_to)``: which records are stored and which refer to one.

    Of records with equal payloads of at least ``least_revisit_bytes``, that with the
    largest id is stored (``refers_to`` null), and so are rows that repeat its id.  A null
    id is smaller than any other.
    """
    payload = F.encode(F.coalesce(text_column, F.lit("")), "UTF-8")
    records = pages.select(F.col(id_column).cast("long").alias("id"), base32_sha1(payload).alias("digest"),
                           F.octet_length(payload).cast("long").alias("size"))
    largest = (records.filter(F.col("size") >= least_revisit_bytes).groupBy("digest", "size")
               .agg(F.max("id").alias("kept"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    other = F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept"))
    return (records.join(largest, ["digest", "size"], "left")
            .select("id", "digest", "size", F.when(other, F.col("kept")).alias("refers_to")).distinct())


def _cuts(payload: str, chunk_bytes: int) -> Column:
    """Where to cut a binary column: an array of ``(at, length)``, one at least.

    Cuts lie a chunk apart, and also inside every line that opens a record.
    """

    def steps(at: Column, length: Column) -> Column:
        last = F.floor((F.greatest(length, F.lit(1)) - 1) / chunk_bytes).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda n: F.struct(
            (at + n * chunk_bytes).alias("at"), F.least(length - n * chunk_bytes, F.lit(chunk_bytes)).alias("length")))

    text = F.col(payload).cast("string")
    lengths = F.transform(F.split(text, "(?<=WARC)(?=/1[.]1\r\n)"), F.octet_length)
    pieces = F.transform(lengths, lambda length, n: F.struct(
        F.aggregate(F.slice(lengths, 1, n), F.lit(0), lambda a, b: a + b).alias("at"), length.alias("length")))
    inside = F.flatten(F.transform(pieces, lambda piece: steps(piece["at"], piece["length"])))
    return F.when(text.contains(_VERSION), inside).otherwise(steps(F.lit(0), F.octet_length(payload)))


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", text_column: str = "html",
                   url_column: str = "url", chunk_bytes: int = CHUNK_BYTES, least_revisit_bytes: int = 0,
                   compression: str = "gzip") -> None:
    """Write one record for every row of ``pages`` to WARC files below ``folder``.

    A null text is an empty payload and a null url an empty target.  Repeated rows are
    written each.  Records in several segments lie in a folder of their own.
    """
    records = payload_records(pages, id_column, text_column, least_revisit_bytes)
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.expr("uuid()").alias("record"),
                        F.regexp_replace(F.coalesce(F.col(url_column).cast("string"), F.lit("")), r"[\r\n]+", " ").alias("url"),
                        F.encode(F.coalesce(text_column, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload"))).alias("r").join(
        records.withColumnRenamed("id", "known").alias("k"),
        F.col("r.id").eqNullSafe(F.col("known")) & (F.col("r.digest") == F.col("k.digest"))
        & (F.octet_length("payload") == F.col("k.size"))).select("r.*", "size", "refers_to")
    revisit = F.col("refers_to").isNotNull()
    rows = rows.withColumn("payload", F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload")))
    chunks = (rows.withColumn("cuts", _cuts("payload", chunk_bytes)).withColumn("segments", F.size("cuts"))
              .select("*", F.posexplode("cuts").alias("n", "cut")).drop("cuts")
              .withColumn("chunk", F.expr("substring(payload, cut.at + 1, cut.length)")).drop("payload"))
    first, several = F.col("n") == 0, F.col("segments") > 1
    head = F.when(first, F.lit(_HTTP)).otherwise(F.lit(""))
    kind = F.when(revisit, "revisit").when(first, "response").otherwise("continuation")
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", F.format_string("<urn:uuid:%s%s>", "record", F.when(first, "").otherwise(F.concat(F.lit(":"), "n")))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), ("X-Page-ID", F.col("id").cast("string")),
        ("X-Payload-Length", F.col("size").cast("string")), ("X-Refers-To-Page-ID", F.col("refers_to").cast("string")),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Segment-Number", F.when(several, (F.col("n") + 1).cast("string"))),
        ("WARC-Segment-Origin-ID", F.when(several & ~first, F.format_string("<urn:uuid:%s>", "record"))),
        ("WARC-Segment-Total-Length", F.when(several & (F.col("n") == F.col("segments") - 1),
                                             (F.col("size") + len(_HTTP)).cast("string"))),
        ("Content-Type", F.when(first, "application/http;msgtype=response")),
        ("Content-Length", (F.octet_length("chunk") + F.octet_length(head)).cast("string"))]
    lines = F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    text = F.concat(F.lit(_VERSION), lines, F.lit("\r\n\r\n"), head, F.col("chunk").cast("string"))
    (chunks.select(text.alias("value"), several.alias("segmented")).write.partitionBy("segmented")
     .option("lineSep", "\r\n\r\n").option("compression", compression).mode("errorifexists").text(folder))


def read_chunks(spark: SparkSession, folder: str, segmented: bool | None = None) -> DataFrame:
    """The chunk table: ``(record, page_id, record_type, digest, size, refers_to,
    chunk_number, chunk)``, one row per WARC record."""
    files = spark.read.option("lineSep", _VERSION).text(folder)
    if segmented is not None and "segmented" in files.columns:
        files = files.filter(F.col("segmented") == segmented)
    head = F.substring_index("value", "\r\n\r\n", 1)

    def value(name: str) -> Column:
        found = F.regexp_extract("head", rf"(?m)^{name}: ([^\r\n]*)", 1)
        return F.when(found != "", found)

    skipped = F.when(F.col("kind") == "continuation", 0).otherwise(len(_HTTP))
    return (files.filter(F.length("value") > 0).withColumn("head", head).withColumn("kind", value("WARC-Type"))
            .select(F.regexp_extract(F.coalesce(value("WARC-Segment-Origin-ID"), value("WARC-Record-ID")), "uuid:([^>]*)", 1).alias("record"),
                    value("X-Page-ID").cast("long").alias("page_id"),
                    F.when(F.col("kind") == "continuation", "response").otherwise(F.col("kind")).alias("record_type"),
                    F.substring(value("WARC-Payload-Digest"), 6, 32).alias("digest"),
                    value("X-Payload-Length").cast("long").alias("size"),
                    value("X-Refers-To-Page-ID").cast("long").alias("refers_to"),
                    F.coalesce(value("WARC-Segment-Number").cast("int"), F.lit(1)).alias("chunk_number"),
                    F.col("value").cast("binary").substr(F.octet_length("head") + 5 + skipped,
                                                         value("Content-Length").cast("int") - skipped).alias("chunk")))


def record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of the records in
    the archives below ``folder``, worked out from the payloads read back.

    A revisit has the figures of the payload it refers to, as its header states them.
    """
    single = read_chunks(spark, folder, segmented=False)
    revisit = F.col("record_type") == "revisit"
    whole = single.select("page_id", F.when(revisit, F.col("size")).otherwise(F.octet_length("chunk")).cast("long").alias("payload_bytes"),
                          F.when(revisit, F.col("digest")).otherwise(base32_sha1(F.col("chunk"))).alias("payload_digest"),
                          "record_type", "refers_to")
    several = read_chunks(spark, folder, segmented=True)
    ordered = (several.select("record", "chunk_number", "page_id", "chunk").repartition("record")
               .sortWithinPartitions("record", "chunk_number"))
    grown = map_batches(ordered, _running_digests, "page_id long, payload_bytes long, payload_digest string", rows=16)
    return whole.unionByName(grown.select("*", F.lit("response").alias("record_type"),
                                          F.lit(None).cast("long").alias("refers_to")))


def _running_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and size of each record from its chunks in order, holding one chunk at a time."""
    from base64 import b32encode
    record, page_id, size, digest = None, None, 0, hashlib.sha1()

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([page_id], pa.int64()), pa.array([size], pa.int64()), pa.array([b32encode(digest.digest()).decode()])],
            ["page_id", "payload_bytes", "payload_digest"])

    for batch in batches:
        for current, _, page, chunk in zip(*batch.columns):
            if current.as_py() != record:
                if record is not None:
                    yield done()
                record, page_id, size, digest = current.as_py(), page.as_py(), 0, hashlib.sha1()
            digest.update(chunk.as_buffer())
            size += len(chunk.as_buffer())
    if record is not None:
        yield done()
