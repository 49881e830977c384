"""A content-addressed WARC archive.

The archive is a folder with two tables. ``payloads`` stores the bytes of every
different payload once, under their SHA-256 digest. ``records`` keeps the exact
WARC and HTTP header of every record and the digest of its payload. A join gives back the
original WARC records, byte for byte, and reading verifies every payload against
its digest. Everything runs on Spark's built-in expressions.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.sources.store import new_run_dir

EMPTY_LINE = "\r\n\r\n"


def _sha1_base32(data: Column) -> Column:
    """The SHA-1 digest in base 32: each 5 hexadecimal digits are 4 digits of 5 bits."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(kind: Column, date: str) -> Column:
    """The WARC header of a page's record and the HTTP header of the response in it, each with its empty line."""
    revisit = kind == "revisit"

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value)

    def record(page_id: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")))

    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK"),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit(EMPTY_LINE),
    )
    return F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.concat(F.lit("<"), record("page_id"), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.when(uri == "", record("page_id")).otherwise(uri)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<"), record("first"), F.lit(">")))).otherwise(""),
        F.when(revisit, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))).cast("string")),
        F.lit(EMPTY_LINE),
        http,
    )


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: datetime | None = None) -> None:
    """Writes one record per row of ``pages`` (page_id, url, html) to a new folder.

    All records carry ``date``, when the pages were captured; without it, the current time.
    A page without url is its own target.

    Of the records with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest page_id is a response and the others revisit it; shorter payloads are
    all responses. A null html is an empty payload. Rows that repeat a page_id are
    records each: those with the response's page_id are responses too. Without a page_id
    a record is a response. Other columns are ignored.
    """
    captured = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", body.alias("payload"))
    digests = rows.select("page_id", "url", F.sha2("payload", 256).alias("digest"), _sha1_base32(F.col("payload")).alias("sha1"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"))
    kind = F.when((F.col("payload_bytes") >= least_bytes) & (F.col("page_id") > F.col("first")), "revisit").otherwise("response")
    records = digests.join(firsts, "digest").withColumn("record_type", kind)
    records.select("page_id", _header(F.col("record_type"), captured).alias("header"), "digest").write.parquet(f"{folder}/records")

    # Payloads with one digest are equal, so any copy serves; copies in one task merge before they move.
    payloads = rows.select(F.sha2("payload", 256).alias("digest"), "payload").dropDuplicates(["digest"])
    payloads.write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, header, payload, record)``: every record's exact headers, the full payload
    it stands for, and the bytes of the WARC record. A payload that is missing or
    differs from its digest fails the read."""
    records, payloads = spark.read.parquet(f"{folder}/records"), spark.read.parquet(f"{folder}/payloads")
    sound = F.sha2("payload", 256) == F.col("digest")
    verified = F.when(F.coalesce(sound, F.lit(False)), F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
    full = records.join(payloads, "digest", "left").select("page_id", "header", verified.alias("payload"))
    block = F.when(F.col("header").contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col("payload"))
    return full.withColumn("record", F.concat(F.encode("header", "UTF-8"), block, F.encode(F.lit(EMPTY_LINE), "UTF-8")))


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, reads the archive back and lists its records."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    folder = new_run_dir(spark, "web_archive")
    write_archive(pages, folder)

    def field(name: str) -> Column:
        return F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)

    refers = F.regexp_extract(field("WARC-Refers-To"), "<urn:page:(.*)>", 1)
    return read_archive(spark, folder).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        _sha1_base32(F.col("payload")).alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        F.when(refers != "", refers).cast(pages.schema["page_id"].dataType).alias("refers_to"),
    )
