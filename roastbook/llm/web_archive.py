"""A content-addressed web archive.

An archive has two tables: ``payloads`` holds each distinct payload once, under
its SHA-256, and ``records`` holds the exact WARC header of every record with
the digest of its payload. Reading checks each stored payload against its digest
and joins the two back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastbook.llm.staging import shared_folder, staged

#: Payloads of this many bytes or more are recorded once as a response; later ones revisit it.
LEAST_REVISIT = 1000
_END = "\r\n"


def _uri(url: Column) -> Column:
    """The url on one header line: line breaks percent-encoded."""
    return F.replace(F.replace(F.coalesce(url, F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def _header(kind: Column, record: Column, date: Column, url: Column, refers_to: Column, sha1: Column, length: Column) -> Column:
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_END))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c["page_id"].cast("string"), F.lit("")), F.lit(":"), c["uuid"], F.lit(">"))
    return F.concat(
        F.lit("WARC/1.1" + _END), line("WARC-Type", kind), line("WARC-Record-ID", urn(record)), line("WARC-Date", date),
        line("WARC-Target-URI", _uri(url)),
        F.when(
            kind == "revisit",
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), line("WARC-Refers-To", urn(refers_to)),
            ),
        ).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1)), line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(kind == "revisit", F.lit("0")).otherwise(length.cast("string"))), F.lit(_END),
    )


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", fetched: Column | None = None
) -> None:
    """Writes one record per page to a new archive at ``path``.

    Of records with equal payloads of 1000 bytes or more, the one with the largest id is the response and the others
    revisit it. Null pages have an empty payload. Rows that repeat an id and a payload are all responses. A null id
    counts as the smallest. Each record has an identifier of its own, also where page ids repeat. ``fetched`` is the
    time at which a page was captured; without it, or where it is null, that is the time of writing.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    time = F.current_timestamp() if fetched is None else F.coalesce(fetched.cast("timestamp"), F.current_timestamp())
    date = F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), date.alias("date"), payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    pages.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")
    # Random identifiers stay what they are once the index is written.
    index = staged(
        pages.select(
            F.struct("page_id", F.expr("uuid()").alias("uuid")).alias("record"), "date", "url", "digest", F.sha1("payload").alias("sha1"),
            F.octet_length("payload").cast("long").alias("length"),
        ),
        "index",
    )
    responses = index.filter(F.col("length") >= LEAST_REVISIT).groupBy("digest").agg(F.max("record").alias("response"))
    records = index.join(responses, "digest", "left")
    revisits = F.col("response").isNotNull() & ~F.col("record.page_id").eqNullSafe(F.col("response.page_id"))
    kind = F.when(revisits, "revisit").otherwise("response")
    header = _header(kind, F.col("record"), F.col("date"), F.col("url"), F.col("response"), F.col("sha1"), F.col("length"))
    records.select("digest", header.alias("header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: its header and payload, and what they say.

    Columns: ``header``, ``payload``, ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` (SHA-1). Revisits come with the payload they refer to. Fails if a stored payload doesn't match
    its digest. Columns that aren't asked for aren't moved.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.octet_length("payload").cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    )
    payloads = payloads.select("digest", "payload", checked.alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    field = lambda name: F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    number = lambda name: F.regexp_extract("header", rf"\r\n{name}: <urn:page:(-?\d+):", 1).try_cast("long")
    records = spark.read.parquet(f"{path}/records").select(
        "digest", "header", number("WARC-Record-ID").alias("page_id"), field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"), number("WARC-Refers-To").alias("refers_to"),
    )
    return records.join(payloads, "digest").drop("digest")


def record_bytes() -> Column:
    """A record of :func:`read_archive` as it stands in a WARC file; revisits have no payload there."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to an archive in the shared folder and lists the records read back from it."""
    path = shared_folder(spark, "archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
