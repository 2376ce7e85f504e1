"""Content-addressed web archive of WARC records.

The archive is a folder with two Parquet tables. ``payloads`` holds the bytes
of each distinct payload once, under their SHA-256 digest. ``records`` holds
the exact head of every record: the WARC fields and the stored HTTP head.
Joining the two on the digest gives back every original record, byte for byte,
and the payload's digest is computed again from the stored bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(content: Column) -> Column:
    """The SHA-1 digest of ``content`` in upper-case base32."""
    digest = F.sha1(content)
    parts = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _one_line(url: Column) -> Column:
    """``url`` with spaces and control characters as percent codes, so it cannot end its header line."""
    parts = F.regexp_extract_all(url, F.lit("[\\x00-\\x20]|[^\\x00-\\x20]+"), F.lit(0))
    coded = F.transform(parts, lambda part: F.when(
        F.ascii(part) <= 32, F.concat(F.lit("%"), F.lpad(F.hex(F.ascii(part)), 2, "0"))).otherwise(part))
    return F.when(url.rlike("[\\x00-\\x20]"), F.array_join(coded, "")).otherwise(url)


def _heads(rows: DataFrame, date: str) -> Column:
    """The WARC fields of each row, up to the empty line."""
    revisit = F.col("response_id").isNotNull()

    def line(name: str, value) -> Column:
        return F.concat(F.lit(name + ": "), F.lit(value) if isinstance(value, str) else value, F.lit(_END))

    length = F.octet_length("http_head") + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    return F.concat(
        F.lit("WARC/1.1" + _END),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", date),
        F.when(F.col("url").isNull(), "").otherwise(line("WARC-Target-URI", _one_line(F.col("url")))),
        F.when(revisit, F.concat(line("WARC-Profile", _REVISIT),
                                 line("WARC-Refers-To", _record_id(F.col("response_id"))))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", length.cast("string")),
        F.lit(_END))


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", body: str = "html",
                  date: str = "1970-01-01T00:00:00Z", smallest_revisit: int = 0) -> None:
    """Write one record per row of ``pages`` into the new folder ``path``.

    Of rows with equal payloads of at least ``smallest_revisit`` bytes, the one
    with the largest id is a response and the others are revisits that refer to
    it. Rows that tie for the largest id are all responses. A null body is an
    empty payload, a null URL leaves its field out. A URL that is empty or that
    its header can only hold in percent codes is also stored as it was. Extra
    columns are ignored.
    """
    payload = F.coalesce(F.col(body).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        payload.alias("payload"))
    keyed = rows.withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    keyed.select("sha256", "payload").dropDuplicates(["sha256"]).write.parquet(f"{path}/payloads")

    slim = keyed.select("page_id", "url", "sha256", base32_sha1(F.col("payload")).alias("sha1"),
                        F.octet_length("payload").alias("payload_bytes"))
    # Only payloads that several ids share need a look-up; one row each, whatever the number of copies.
    shared = (slim.where(F.col("payload_bytes") >= smallest_revisit).groupBy("sha256")
              .agg(F.max("page_id").alias("last_id"), F.min("page_id").alias("first_id"),
                   F.count(F.lit(1)).alias("n")).where("n > 1")
              # As an expression, the digest is shuffled again, so Spark can split the copies of a frequent payload.
              .select(F.concat("sha256", F.lit(b"")).alias("sha256"), "last_id"))
    response_id = F.when(~F.col("page_id").eqNullSafe(F.col("last_id")), F.col("last_id"))
    http_head = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                         F.col("payload_bytes").cast("string"), F.lit(_END + _END))
    records = slim.join(shared, "sha256", "left").withColumns({"response_id": response_id, "http_head": http_head})
    exact_url = F.when((F.col("url") == "") | (F.col("url") != _one_line(F.col("url"))), F.col("url"))
    (records.select("sha256", _heads(records, date).alias("head"), "http_head", exact_url.alias("exact_url"))
     .write.parquet(f"{path}/records"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive at ``path``, put together again.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` and ``payload_bytes`` (both of the full payload, computed
    from the stored bytes), ``verified`` (the bytes match both digests),
    ``payload``, and ``record``, the bytes of the original WARC record.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "sha256", "payload", base32_sha1(F.col("payload")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        (F.unhex(F.sha2("payload", 256)) == F.col("sha256")).alias("intact"))
    rows = spark.read.parquet(f"{path}/records").join(payloads, "sha256", "left")

    def field(name: str) -> Column:
        found = F.regexp_extract("head", f"(?md)^{name}: ([^\\r\\n]*)\\r$", 1)
        return F.when(found != "", found)

    def page_of(name: str) -> Column:
        return F.regexp_extract("head", f"(?md)^{name}: <urn:page:(-?[0-9]*)>\\r$", 1).try_cast("long")

    kind = field("WARC-Type")
    body = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return rows.select(
        page_of("WARC-Record-ID").alias("page_id"), F.coalesce("exact_url", field("WARC-Target-URI")).alias("url"), kind.alias("record_type"),
        page_of("WARC-Refers-To").alias("refers_to"), "payload_digest", "payload_bytes",
        F.coalesce(F.col("intact") & (field("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), "payload_digest")),
                   F.lit(False)).alias("verified"),
        "payload", F.concat(F.col("head").cast("binary"), F.col("http_head").cast("binary"), body,
                            F.lit(b"\r\n\r\n")).alias("record"))
