"""WARC archives of web pages: writing them, and reading them back as one row per capture.

A capture is a transaction of three records: the request, the response (or a revisit,
which refers to an earlier response with the same payload) and metadata. Request and
metadata name the response in ``WARC-Concurrent-To``; that is how the reader joins them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import saved
from strata.llm.membership import hash_of, with_membership

_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text or binary column in upper-case base32, as WARC headers have it."""
    digest = F.upper(F.sha1(payload))
    fives = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*fives), _HEX32, _BASE32)


def find_revisits(pages: DataFrame, id_col: str, payload: Column, least_bytes: int) -> DataFrame:
    """``pages`` with payload_digest and refers_to: the largest id among the pages of an
    equal payload of at least ``least_bytes``, null for that page itself and for shorter
    payloads. Pages that repeat this id are all responses."""
    pages = pages.withColumn("payload_digest", base32_sha1(payload))
    long_enough = F.octet_length(payload) >= least_bytes
    last = saved(pages.where(long_enough).groupBy("payload_digest")
                 .agg(F.max(id_col).alias("last_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    # Only payloads that may have an equal one are moved.
    pages = with_membership(pages, hash_of(F.col("payload_digest")), last.select(hash_of(F.col("payload_digest"))), "shared")
    found = pages.where("shared").join(last, "payload_digest", "left").unionByName(pages.where("NOT shared").withColumn("last_id", F.lit(None)))
    return found.withColumn("refers_to", F.when(long_enough & ~F.col(id_col).eqNullSafe(F.col("last_id")), F.col("last_id"))).drop("last_id", "shared")


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its closing blank lines; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in
             [("WARC-Record-ID", record_id), *headers, ("Content-Length", F.octet_length(block).cast("string"))]]
    return F.concat(F.concat_ws(_END, F.lit(f"WARC/1.1{_END}WARC-Type: {kind}"), *lines), F.lit(2 * _END), block)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, compression: str = "gzip") -> None:
    """Writes a request, a response or revisit, and a metadata record for every page.

    The files are WARC 1.1, written by Spark's committed text output: what a lost executor
    has left half written is never part of the archive. Null payloads are empty. Line ends
    in urls become blanks. ``path`` must not exist. ``compression`` is gzip or none.
    """
    page = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.col(url_col), r"[\r\n]", " ").alias("url"), F.coalesce(html_col, F.lit("")).alias("payload"))
    page = find_revisits(page, "id", F.col("payload"), least_bytes)
    page = page.withColumns({name: F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")) for name in ("request_id", "answer_id", "metadata_id")})

    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.nullif(F.col("url"), F.lit("")))]
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(2 * _END))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest")))
    answer = F.when(F.col("refers_to").isNull(), _record("response", F.col("answer_id"), [*common, digest, ("Content-Type", F.lit("application/http; msgtype=response"))], F.concat(http, "payload"))) \
        .otherwise(_record("revisit", F.col("answer_id"), [*common, digest, ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                                                ("Content-Type", F.lit("application/http; msgtype=response"))], http))
    named = [*common, ("WARC-Concurrent-To", F.col("answer_id"))]
    request = _record("request", F.col("request_id"), [*named, ("Content-Type", F.lit("application/http; msgtype=request"))],
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{2 * _END}")))
    fields = F.concat_ws("", F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit(_END)), F.concat(F.lit("refers-to-page: "), F.col("refers_to").cast("string"), F.lit(_END)))
    about = _record("metadata", F.col("metadata_id"), [*named, ("Content-Type", F.lit("application/warc-fields"))], fields)
    (page.select(F.explode(F.array(request, answer, about)).alias("value"))
     .write.option("lineSep", 2 * _END).option("compression", compression).text(path))


def _headers(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to the blank line, by lower-case name."""
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _records(stream: BinaryIO, source: str) -> Iterator[dict]:
    """The records of one archive, one at a time; a record that ends early raises."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{source}: no record begins with {line[:40]!r}")
        headers = _headers(stream)
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"{source}: a record ends after {len(block)} of {size} bytes")
        kind = headers.get("warc-type", "")
        row = {"record_id": headers.get("warc-record-id"), "kind": kind, "url": headers.get("warc-target-uri"), "concurrent_to": headers.get("warc-concurrent-to"),
               "digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, "payload_bytes": None, "payload": block}
        if kind in ("response", "revisit") and block.startswith(b"HTTP/"):
            http, _, payload = block.partition(b"\r\n\r\n")
            lengths = [v for k, _, v in (h.partition(b":") for h in http.split(b"\r\n")) if k.strip().lower() == b"content-length"]
            row |= {"payload": payload, "payload_bytes": len(payload)}
            if kind == "revisit":  # the payload is elsewhere; its header has the length
                row |= {"payload": None, "payload_bytes": int(lengths[0]) if lengths else None}
            else:
                found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if row["digest"] not in (None, found):
                    raise ValueError(f"{source}: the payload of {row['record_id']} does not have the digest that its header names")
                row["digest"] = found
        yield row


_SCHEMA = pa.schema([("record_id", pa.string()), ("kind", pa.string()), ("url", pa.string()), ("concurrent_to", pa.string()),
                     ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives (plain or gzip) in a folder. Tasks read files as
    streams, a record at a time, so an archive may be larger than memory."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                files, name = pafs.FileSystem.from_uri(source)
                with files.open_input_stream(name, compression=None) as raw, gzip.open(raw) if name.endswith(".gz") else raw as stream:
                    rows, size = [], 0
                    for row in _records(stream, source):
                        rows.append(row)
                        size += len(row["payload"] or b"") + 500
                        if size > 4_000_000:
                            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path")
    return (files.repartition(spark.sparkContext.defaultParallelism * 4, "path")
            .mapInArrow(read, "record_id string, kind string, url string, concurrent_to string, digest string, payload_bytes long, payload binary"))


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: record_id, url, ``response`` (kind, digest, payload_bytes,
    payload) and the lists ``requests`` and ``metadata`` of the records that name it in
    WARC-Concurrent-To. Records that name a missing response make a row without one."""
    whole = F.struct("kind", "digest", "payload_bytes", "payload")
    about = F.when(F.col("kind") == "metadata", F.col("payload").cast("string"))
    answer = F.col("kind").isin("response", "revisit")
    return (records.withColumn("capture", F.when(answer, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id")))
            .groupBy(F.col("capture").alias("record_id"))
            .agg(F.max("url").alias("url"), F.first(F.when(answer, whole), ignorenulls=True).alias("response"),
                 F.collect_list(F.when(F.col("kind") == "request", F.col("payload").cast("string"))).alias("requests"), F.collect_list(about).alias("metadata")))
