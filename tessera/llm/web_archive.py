"""A content-addressed archive of web pages as WARC records.

Every page becomes one WARC 1.1 record. Its exact header block is kept in one
table; the payload is kept once per distinct content in another, under its
SHA-256. The full records come back from a join of the two, after every stored
payload was checked against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checked_broadcast, fresh_dir

HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"  # digits of base 32 as numbers are written
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"  # the same digits as digests are written
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: four groups of 40 bits, eight digits each."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*groups), HEX_DIGITS, BASE32)


def write_archive(pages: DataFrame, path: str, date: str, least_revisit: int = 0) -> None:
    """Write the tables ``records`` and ``payloads`` of an archive to a new folder.

    Takes ``page_id``, ``url`` and ``html`` (null: empty). Of pages with equal
    payloads of at least ``least_revisit`` bytes, the one with the largest page_id
    is the response and the others revisit it; smaller payloads are responses
    each. Repeated rows are records each; no rows give an empty archive.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", "url", F.octet_length(payload).alias("size"), F.sha2(payload, 256).alias("sha256"),
                           base32_sha1(payload).alias("sha1"))
    responses = digests.groupBy("sha256").agg(F.max("page_id").alias("response_id"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    revisits = (F.col("size") >= least_revisit) & (F.col("page_id") != F.col("response_id"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("page_id"))), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisits, F.concat(line("WARC-Refers-To", urn(F.col("response_id"))), line("WARC-Profile", F.lit(REVISIT)))).otherwise(""),
        line("Content-Length", F.when(revisits, 0).otherwise(F.col("size")).cast("string")), F.lit("\r\n"))
    digests.join(responses, "sha256").select("page_id", header.alias("header"), "sha256").write.parquet(f"{path}/records")
    stored = checked_broadcast(responses.select("response_id"))
    pages.join(stored, pages.page_id.eqNullSafe(stored.response_id), "left_semi").select(
        F.sha2(payload, 256).alias("sha256"), payload.alias("payload")).write.parquet(f"{path}/payloads")


def _checked(payloads: DataFrame) -> DataFrame:
    """Stored payloads; reading one that does not match its digest is an error."""
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), "sha256"))
    return payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(damaged.cast("binary")))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The original records: ``page_id``, exact ``header`` and full ``payload``, revisits included."""
    payloads = _checked(spark.read.parquet(f"{path}/payloads")).dropDuplicates(["sha256"])
    return spark.read.parquet(f"{path}/records").join(payloads, "sha256").select("page_id", "header", "payload")


def record_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per record, read back from the archive: page_id, payload_bytes, payload_digest, record_type and refers_to."""
    stored = _checked(spark.read.parquet(f"{path}/payloads")).select(
        "sha256", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")).distinct()
    field = lambda pattern: F.regexp_extract("header", pattern, 1)
    return spark.read.parquet(f"{path}/records").join(stored, "sha256").select(
        "page_id", "payload_bytes", "payload_digest", field(r"\r\nWARC-Type: (\w+)\r\n").alias("record_type"),
        F.expr("try_cast(regexp_extract(header, '\\\\r\\\\nWARC-Refers-To: <urn:page:(-?[0-9]+)>', 1) AS long)").alias("refers_to"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages table in a new folder of the session's shared work folder and list the records read back."""
    path = fresh_dir(spark, "warc")
    date = spark.range(1).select(F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()[0]
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path, date)
    return record_summary(spark, path)
