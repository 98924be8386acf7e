"""A content-addressed archive of WARC records.

Every distinct payload is stored once, under its SHA-256 digest. The exact header
of each record is kept in a second table, and a join puts the records together
again. Payloads are checked against their digest whenever they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import fresh_folder, pages, saved

#: Payloads of fewer bytes are never replaced by a reference to an earlier record.
MIN_REVISIT_BYTES = 1000
#: Stands for the time of capture, which page tables do not hold.
CAPTURED = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(record: Column) -> Column:
    """Identifier of a record from its key and row number."""
    key = F.coalesce(F.url_encode(record["key"].cast("string")), F.lit(""))
    return F.concat(F.lit("<urn:x-page:"), key, F.lit(":"), record["row_id"], F.lit(">"))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header fields, one a line; fields that are null are left out."""
    return F.concat_ws("", *[F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields])


def record_headers(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The WARC and HTTP header of one record for each page, with its payload's digest.

    Among pages with equal payloads of :data:`MIN_REVISIT_BYTES` or more, the one
    with the largest key is a response and the others are revisits that refer to
    it. All other pages are responses. A null payload is empty. A null url is left
    out; white space in urls is percent-encoded. Of rows that repeat the largest
    key, one is the response. Returns ``digest`` and ``header``.
    """
    body = F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary")
    rows = saved(
        pages.select(
            F.struct(F.col(f"`{key}`").alias("key"), F.monotonically_increasing_id().alias("row_id")).alias("record"),
            F.regexp_replace(F.col(f"`{url}`"), r"\s", "%20").alias("url"),
            F.unhex(F.sha2(body, 256)).alias("digest"),
            F.sha1(body).alias("sha1"),
            F.octet_length(body).alias("size"),
        )
    )
    shared = (
        rows.where(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("record").alias("response"), F.count("*").alias("n"))
        .where("n > 1")
    )
    marked = rows.join(shared.drop("n"), "digest", "left")
    revisit = F.col("response.row_id") != F.col("record.row_id")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size").cast("string"))),
        F.lit("\r\n"),
    )
    block = F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    warc = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("record"))),
        ("WARC-Date", F.lit(CAPTURED)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("response")))),
        ("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", block.cast("string")),
    )
    return marked.select("digest", F.concat(F.lit("WARC/1.1\r\n"), warc, F.lit("\r\n"), http).alias("header"))


def write_archive(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html"
) -> None:
    """Write a record for each page into the new archive ``folder``.

    A payload that many pages share is reduced to one copy inside each task before
    it is shuffled.
    """
    body = F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary")
    payloads = pages.select(F.unhex(F.sha2(body, 256)).alias("digest"), body.alias("payload"))
    once = payloads.groupBy("digest").agg(F.first("payload").alias("payload"))
    once.write.option("compression", "zstd").parquet(f"{folder}/payloads")
    record_headers(pages, key, url, html).write.option("compression", "zstd").parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: their header fields, payload and exact bytes.

    Returns ``record_type``, ``record_key`` and ``refers_to`` (keys as text),
    ``url``, ``payload``, ``payload_bytes``, ``payload_sha1`` and ``record``, the
    bytes of the WARC record. Revisits have the full payload too, though not within
    their bytes. Reading stops with an error at a payload that is not what its
    digest says. Sizes and digests are worked out before the join, so a query that
    needs no payloads does not move them.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    sound = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    stored = stored.select(
        "digest", F.when(sound, F.col("payload")).otherwise(F.raise_error(F.lit("damaged payload"))).alias("payload")
    ).select("digest", "payload", F.octet_length("payload").alias("payload_bytes"), F.sha1("payload").alias("payload_sha1"))
    records = spark.read.parquet(f"{folder}/headers").join(stored, "digest")

    def field(name: str, value: str = r"([^\r]*)") -> Column:
        return F.nullif(F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1), F.lit(""))

    kind = field("WARC-Type")
    return records.select(
        kind.alias("record_type"),
        F.url_decode(field("WARC-Record-ID", r"<urn:x-page:([^:]*):\d+>")).alias("record_key"),
        F.url_decode(field("WARC-Refers-To", r"<urn:x-page:([^:]*):\d+>")).alias("refers_to"),
        field("WARC-Target-URI").alias("url"),
        "payload", "payload_bytes", "payload_sha1",
        F.concat(
            F.col("header").cast("binary"),
            F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload")),
            F.lit(b"\r\n\r\n"),
        ).alias("record"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list what the archive holds for each of them.

    ``record_digest`` is the SHA-1 of the whole record, rebuilt from the archive.
    """
    table, folder = pages(spark, data_dir), fresh_folder(spark, "archive")
    write_archive(table, folder)
    kind = table.schema["page_id"].dataType
    return read_archive(spark, folder).select(
        F.col("record_key").cast(kind).alias("page_id"),
        F.col("payload_bytes").cast("long").alias("payload_bytes"),
        F.col("payload_sha1").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
        F.sha1("record").alias("record_digest"),
    )
