"""WARC archives: writing pages as records and reading them back.

Payloads are handled as a table of chunks: a record longer than a chunk is
written as one response and the continuation records that the format has for
such cases, each row one record, so no step builds a whole record. On the way
back, the chunks of long records stream through an incremental digest.

Records are ended by Spark's line separator and found again by it, so archives
can lie on any storage that Spark reaches. No chunk holds the separator or
makes one with the end of its own record: a payload that might is cut inside it.
On reading, every block must be as long as its record states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.config import cut_lineage, new_run_dir
from tracklake.llm.tasks import map_batches, small_side

CHUNK_BYTES = 1 << 20
#: Shorter payloads are always written in full.
REVISIT_BYTES = 1000
VERSION = "WARC/1.1"
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def find_revisits(pages: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of each page whose payload a page with a larger page_id has too."""
    payload = F.coalesce("html", F.lit(""))
    digests = (pages.select("page_id", F.octet_length(payload).alias("bytes"), F.sha1(payload).alias("digest"))
               .where(F.col("bytes") >= REVISIT_BYTES).transform(cut_lineage, merge=False))
    kept = digests.groupBy("digest", "bytes").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(kept, ["digest", "bytes"]).where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def _header(*fields: tuple[str, Column | str]) -> Column:
    """Named fields as header lines; those that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), v if isinstance(v, Column) else F.lit(v), F.lit("\r\n")) for name, v in fields]
    return F.concat_ws("", *lines)


def write_archive(pages: DataFrame, path: str) -> None:
    """Write page_id, url and html of every page to new archives under ``path``.

    Null html is an empty payload and a null url is left out. Of equal payloads of
    REVISIT_BYTES or more, only that of the largest page_id is stored.
    """
    revisits = small_side(find_revisits(pages).transform(cut_lineage, merge=False))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7f]", "").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html")).join(revisits, ["page_id", "digest"], "left").withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("html")).otherwise(""))
    # Cut inside every separator, then at the size of a chunk.
    parts = F.split("payload", r"(?<=\r\n\r\nWARC)(?=/1\.1)", -1)
    cut = lambda part: F.transform(
        F.sequence(F.lit(0), F.greatest(F.floor((F.octet_length(part) - 1) / CHUNK_BYTES), F.lit(0)).cast("int")),
        lambda i: F.substring(part.cast("binary"), i * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
    rows = rows.select("page_id", "url", "refers_to", F.octet_length("html").alias("bytes"), "digest", F.monotonically_increasing_id().alias("row"),
                       F.flatten(F.transform(parts, cut)).alias("chunks"))
    rows = rows.select("*", F.size("chunks").alias("n_chunks"), F.posexplode("chunks").alias("chunk", "body")).drop("chunks")

    first, revisit = F.col("chunk") == 0, F.col("refers_to").isNotNull()
    named = lambda page, *more: F.concat(F.lit("<urn:page:"), F.concat_ws(":", page.cast("string"), "digest", *more), F.lit(">"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _header(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("bytes").cast("string"))), F.lit("\r\n"))
    rows, http = rows.withColumn("lead", F.octet_length(answer)), F.when(first, answer).otherwise("")
    split = F.col("n_chunks") > 1
    head = _header(
        ("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.when(first, named(F.col("page_id"))).otherwise(named(F.col("page_id"), F.col("chunk").cast("string")))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.when(F.col("url") != "", F.col("url"))),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        ("WARC-Refers-To", F.when(revisit, named(F.col("refers_to")))),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("WARC-Segment-Number", F.when(split, (F.col("chunk") + 1).cast("string"))),
        ("WARC-Segment-Origin-ID", F.when(~first, named(F.col("page_id")))),
        ("WARC-Segment-Total-Length", F.when(split & (F.col("chunk") == F.col("n_chunks") - 1), (F.col("lead") + F.col("bytes")).cast("string"))),
        # Equal pages have equal record ids; this tells their chunks apart.
        ("Page-Row", F.when(split, F.col("row").cast("string"))),
        ("Content-Type", F.when(first, "application/http; msgtype=response")),
        ("Content-Length", (F.octet_length(http) + F.octet_length("body")).cast("string")))
    record = F.concat(F.concat(F.lit(f"{VERSION}\r\n"), head, F.lit("\r\n"), http).cast("binary"), F.col("body"))
    rows.select(record.cast("string").alias("record")).write.option("lineSep", RECORD_END).text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of archives: page_id, chunk (from 0), type, refers_to, n_bytes and digest as stated, split, row, body."""
    records = spark.read.option("lineSep", f"{RECORD_END}{VERSION}\r\n").text(path).where("value != ''")
    # The first record of a file still has its version.
    head = F.regexp_replace(F.substring_index("value", RECORD_END, 1), rf"^{VERSION}\r\n", "")
    records = records.select(head.alias("head"), F.octet_length(F.substring_index("value", RECORD_END, 1)).alias("skip"), F.col("value").cast("binary").alias("raw"))
    field = lambda name: F.regexp_extract("head", rf"(?:^|\n){name}: ([^\r]*)", 1)
    number = lambda text: F.when(text != "", text.cast("long"))
    block, stated = F.substring(F.col("raw"), F.col("skip") + 1 + len(RECORD_END), field("Content-Length").cast("int")), field("Content-Length").cast("int")
    block = F.when(F.octet_length(block) == stated, block).otherwise(F.raise_error(F.concat(F.lit("record shorter than it states: "), "head")).cast("binary"))
    first = F.col("type") != "continuation"
    rows = records.select(field("WARC-Type").alias("type"), "head", block.alias("block"))
    http = F.when(first, F.concat(F.substring_index(F.substring("block", 1, 1024).cast("string"), RECORD_END, 1), F.lit(RECORD_END))).otherwise("")
    rows = rows.withColumn("http", http)
    return rows.select(
        number(F.regexp_extract("head", r"WARC-Record-ID: <urn:page:(-?\d+)", 1)).alias("page_id"),
        (F.coalesce(number(field("WARC-Segment-Number")), F.lit(1)) - 1).alias("chunk"), "type",
        number(F.regexp_extract("head", r"WARC-Refers-To: <urn:page:(-?\d+)", 1)).alias("refers_to"),
        number(F.regexp_extract("http", r"\nContent-Length: (\d+)", 1)).alias("n_bytes"),
        F.regexp_extract("head", r"WARC-Payload-Digest: sha1:(\w+)", 1).alias("digest"),
        (field("WARC-Segment-Number") != "").alias("split"), number(field("Page-Row")).alias("row"),
        F.substring(F.col("block"), F.octet_length("http") + 1, F.lit((1 << 31) - 1)).alias("body"))


def _digest_chunks(batches: Iterator[dict]) -> Iterator[dict]:
    """Length and SHA-1 of each payload from its chunks, which arrive in order."""
    page, size, digest = None, 0, None
    for b in batches:
        for p, chunk, body in zip(b["page_id"], b["chunk"], b["body"]):
            if chunk == 0:
                if digest is not None:
                    yield {"page_id": [page], "payload_bytes": [size], "payload_digest": [digest.hexdigest()]}
                page, size, digest = p, 0, hashlib.sha1()
            size += len(body)
            digest.update(body)
    if digest is not None:
        yield {"page_id": [page], "payload_bytes": [size], "payload_digest": [digest.hexdigest()]}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Length and digest are computed from stored payloads; a revisit's are those it states.
    """
    chunks = read_chunks(spark, path)
    whole = chunks.where("not split")
    revisit = F.col("type") == "revisit"
    short = whole.select("page_id", F.when(revisit, F.col("n_bytes")).otherwise(F.octet_length("body")).cast("long").alias("payload_bytes"),
                         F.when(revisit, F.col("digest")).otherwise(F.sha1("body")).alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")
    in_order = chunks.where("split").select("page_id", "row", "chunk", "body").repartition("page_id", "row").sortWithinPartitions("page_id", "row", "chunk")
    long = map_batches(in_order, _digest_chunks, "page_id long, payload_bytes long, payload_digest string")
    return short.unionByName(long.select("*", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to")))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the pages table in the lake and list what the archives hold."""
    path = new_run_dir(spark, "archive")
    write_archive(spark.read.parquet(f"{root}/pages.parquet"), path)
    return read_archive(spark, path)
