"""Web archives in which each payload is stored once.

Pages become WARC/1.1 records. Headers are grouped by payload digest. The page with the smallest id keeps
its payload as a ``response`` record; pages with an equal payload become ``revisit`` records that name it.
Records are written by Spark's text writer, whose line separator ends each record, so a failed task
leaves no half archive behind. Reading follows each record's length field, never the separator.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.storage import stored

#: Shorter payloads are always stored: a revisit record would take more room.
MIN_REVISIT_BYTES = 100
#: Records in one archive file at most; a file is read by one task.
RECORDS_PER_FILE = 20_000
END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column, digest: Column) -> Column:
    """The same for a page and payload each time, so that a repeated task writes the same record."""
    h = F.md5(F.concat_ws("/", page_id.cast("string"), digest))
    parts = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _headers(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is NULL is left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in fields]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Writes one record per row of ``pages`` to gzipped WARC files in the new folder ``path``.

    A NULL payload is empty. Of equal payloads of ``MIN_REVISIT_BYTES`` or more, rows with the smallest id
    are responses, also if that id is repeated. White space and control characters in a URL are
    percent-encoded; a NULL URL is left out, and so is a NULL id.
    """
    payload = F.coalesce(F.col(f"`{payload_col}`"), F.lit(""))
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})
    shared = rows.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("original"), F.max("id").alias("last"))
    rows = rows.join(stored(shared.where("original < last").drop("last"), "payload-originals"), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    block = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    head = _headers(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("id"), F.col("digest"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("original"), F.col("digest")))),
        ("Page-ID", F.col("id").cast("string")),
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", F.octet_length(block).cast("string")),
    )
    records = rows.select(F.concat(head, F.lit(END), block))
    records.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, payload) of each record of a gzipped archive, one record in memory at a time."""
    with gzip.open(io.BytesIO(data)) as file:
        while version := file.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:80]!r}")
            headers = {}
            while line := file.readline().strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip()] = value.strip()
            yield headers, file.read(int(headers["Content-Length"]))
            file.read(len(END))


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per record below ``path``. Digest and size of a response are taken from the payload itself."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows = []
                for head, payload in parse_archive(data):
                    revisit = head["WARC-Type"] == "revisit"
                    digest = head["WARC-Payload-Digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest()
                    rows.append((int(head["Page-ID"]) if "Page-ID" in head else None, head["WARC-Type"], digest, None if revisit else len(payload)))
                yield pd.DataFrame(rows, columns=["page_id", "record_type", "payload_digest", "payload_bytes"]).astype({"page_id": "Int64", "payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInPandas(parse, "page_id long, record_type string, payload_digest string, payload_bytes long")


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """``headers`` with ``refers_to``, the page that holds a revisit's payload, and that payload's size."""
    revisited = headers.where("record_type = 'revisit'").select("payload_digest").distinct()
    responses = headers.where("record_type = 'response'").join(revisited, "payload_digest", "left_semi")
    originals = responses.groupBy("payload_digest").agg(F.min("page_id").alias("original"), F.max("payload_bytes").alias("full_bytes"))
    revisit = F.col("record_type") == "revisit"
    return headers.join(stored(originals, "revisited-payloads"), "payload_digest", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(revisit, F.col("original")).alias("refers_to"),
    )
