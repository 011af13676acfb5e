"""A content-addressed web archive in WARC records.

An archive is a folder of two tables.  ``payloads`` stores the bytes of every different payload
once, under their SHA-256 digest.  ``headers`` keeps the exact header of every record.  Joining the
two on the digest gives the original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.plans.workspace import run_folder
from loglens.sources.tables import read_table

REVISIT_FROM = 100
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n"


def _payload(html: str) -> Column:
    return F.coalesce(F.col(html), F.lit("")).cast("binary")


def _header() -> Column:
    """The header block of one record; fields without a value are left out."""
    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_END))

    revisit = F.col("record_type") == "revisit"
    return F.concat_ws(
        "", F.lit(f"WARC/1.1{_END}"), field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.col("record"), F.lit(">"))),
        field("WARC-Date", F.col("captured")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        field("WARC-Page-ID", F.col("page_id")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, field("WARC-Profile", F.lit(_SAME_PAYLOAD))),
        F.when(revisit, field("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"), F.col("first.record"), F.lit(">")))),
        F.when(revisit, field("WARC-Refers-To-Page-ID", F.col("first.page_id"))),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))), F.lit(_END))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) in the new folder ``path``, one record per row.

    A NULL html is an empty payload.  Of the records with one payload of at least 100 bytes, that
    with the smallest page_id (NULL comes last, one of equal ids is taken) is the response, and the
    others revisit it.  All smaller payloads are responses.  Other columns are ignored.
    """
    spark, payload = pages.sparkSession, _payload("html")
    (pages.select("page_id", "url", F.sha2(payload, 256).alias("digest"), F.length(payload).alias("size"),
                  F.uuid().alias("record"))
     .write.parquet(f"{path}/captures"))
    captures = spark.read.parquet(f"{path}/captures")
    order = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "record")
    firsts = captures.where(F.col("size") >= REVISIT_FROM).groupBy("digest").agg(F.min(order).alias("first"))
    kind = F.when(F.col("first.record") != F.col("record"), "revisit").otherwise("response")
    (captures.join(firsts, "digest", "left").withColumn("record_type", kind).withColumn("captured", F.lit(date))
     .select("digest", _header().alias("header")).write.parquet(f"{path}/headers"))
    # A digest stands for one payload: a second checksum would differ if two payloads shared it.
    check = F.xxhash64("payload")
    (pages.select(payload.alias("payload")).groupBy(F.sha2("payload", 256).alias("digest"))
     .agg(F.first("payload").alias("payload"), F.min(check).alias("least"), F.max(check).alias("most"))
     .select("digest", F.when(F.col("least") == F.col("most"), F.col("payload"))
             .otherwise(F.raise_error(F.lit("two payloads share a digest"))).alias("payload"))
     .write.parquet(f"{path}/payloads"))


def _field(name: str) -> Column:
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The original records of an archive: page_id, record_type, refers_to, digest, header, the stored
    ``payload``, and ``record``, the bytes of header and block as a WARC file holds them."""
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    stored = spark.read.parquet(f"{path}/payloads")
    return read_headers(spark, path).join(stored, "digest").select(
        "page_id", "record_type", "refers_to", "digest", "header", "payload",
        F.concat(F.col("header").cast("binary"), block, F.lit(_END * 2).cast("binary")).alias("record"))


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """The parsed header of every record: page_id, record_type, refers_to, digest, header."""
    return spark.read.parquet(f"{path}/headers").select(
        _field("WARC-Page-ID").cast("long").alias("page_id"), _field("WARC-Type").alias("record_type"),
        _field("WARC-Refers-To-Page-ID").cast("long").alias("refers_to"),
        F.substring(_field("WARC-Payload-Digest"), 8, 64).alias("digest"), "header")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """page_id, record_type, refers_to and html (bytes) of every page, cut from its rebuilt record; a
    revisit has an empty block and takes the stored payload."""
    size = _field("Content-Length").cast("int")
    block = F.substring("record", F.length("record") - len(_END * 2) - size + 1, size)
    return read_records(spark, path).select(
        "page_id", "record_type", "refers_to",
        F.when(F.col("record_type") == "revisit", F.col("payload")).otherwise(block).alias("html"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the pages, rebuild every record, and report the size and digest of the page it gives back."""
    path = f"{run_folder(spark, 'web-archive')}/archive"
    write_archive(read_table(spark, root, "pages"), path)
    return read_pages(spark, path).select(
        "page_id", F.length("html").cast("long").alias("payload_bytes"), F.sha2("html", 256).alias("payload_digest"),
        "record_type", "refers_to")
