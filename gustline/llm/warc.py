"""Web captures written to WARC files and put together again.

A capture is one HTTP exchange: a request, its response and metadata about the
fetch.  Each becomes a WARC record of its own; request and metadata name the
response in ``WARC-Concurrent-To``.  Reading joins the records through that
name into one nested row per capture.

A payload already stored by another capture is not stored again: such a
capture gets a revisit record, which refers to the one that has the payload.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.set_join import BROADCAST_IDS
from gustline.workspace import stable

# Records in one file.
RECORDS_PER_FILE = 2000

# Payload bytes, and records, that a reader gathers before it passes them on.
BATCH_BYTES = 16_000_000
BATCH_RECORDS = 2000

_LINE, _RECORD_END = "\r\n", "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "http_headers string, payload binary, payload_bytes bigint, payload_digest string"
)


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a binary column in base 32, as WARC files write digests."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def mark_revisits(captures: DataFrame) -> DataFrame:
    """Add each payload's digest, and in ``first_id`` the capture that stores it.

    Of captures with equal payloads the one with the smallest ``capture_id``
    stores it; its own ``first_id`` is null.
    """
    digested = captures.withColumn("payload_digest", sha1_base32(F.col("payload")))
    names = digested.select("capture_id", "payload_digest")
    first = names.groupBy("payload_digest").agg(F.min("capture_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    # Payloads stay where they are, or move by their own id: copies of one page do not meet.
    revisits = stable(names.join(first, "payload_digest").where("capture_id != first_id").select("capture_id", "first_id").distinct())
    small = revisits.count() <= BROADCAST_IDS
    return digested.join(F.broadcast(revisits) if small else revisits, "capture_id", "left")


def _record(kind: str, headers: dict[str, Column], block: Column) -> Column:
    """The text of one record; headers whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    head = F.concat_ws(_LINE, F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), *lines,
                       F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(head, F.lit(_RECORD_END), block)


def to_records(captures: DataFrame) -> DataFrame:
    """The WARC records of every capture, three per row, in column ``value``.

    ``captures`` has ``capture_id``, which names one capture, ``url``, ``date``,
    ``payload`` (binary) and ``metadata`` (a map).  Null payloads count as empty.
    """
    marked = mark_revisits(captures.withColumn("payload", F.coalesce("payload", F.lit(b""))))

    def name(part: str, of: Column = F.col("capture_id")) -> Column:
        return F.concat(F.lit(f"<urn:capture:{part}:"), of.cast("string"), F.lit(">"))

    def common(part: str) -> dict[str, Column]:
        return {"WARC-Record-ID": name(part), "WARC-Date": F.col("date"),
                "WARC-Target-URI": F.regexp_replace("url", r"\s", "%20")}

    concurrent = {"WARC-Concurrent-To": name("response")}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(_RECORD_END))
    response = F.when(
        F.col("first_id").isNull(),
        _record("response", common("response") | digest, F.concat(http, F.col("payload").cast("string"))),
    ).otherwise(
        _record("revisit", common("response") | digest | {
            "WARC-Refers-To": name("response", F.col("first_id")),
            "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        }, http))
    request = _record("request", common("request") | concurrent, F.concat(
        F.lit("GET "), F.regexp_replace(F.coalesce("url", F.lit("/")), r"\s", "%20"), F.lit(" HTTP/1.1" + _RECORD_END)))
    fields = F.map_concat(F.col("metadata"), F.create_map(F.lit("capture-id"), F.col("capture_id").cast("string")))
    metadata = _record("metadata", common("metadata") | concurrent, F.array_join(F.transform(
        F.map_entries(fields), lambda f: F.concat(f["key"], F.lit(": "), f["value"], F.lit(_LINE))), ""))
    return marked.select(F.explode(F.array(request, response, metadata)).alias("value"))


def write_warc(captures: DataFrame, path: str) -> None:
    """Write captures as WARC files into the new folder ``path``.

    Spark's text writer puts each record on a "line" that ends as WARC records
    do, so the files, named ``part-*.txt.gz``, are gzipped WARC.
    """
    to_records(captures).write.options(
        lineSep=_RECORD_END, maxRecordsPerFile=RECORDS_PER_FILE, compression="gzip").text(path)


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower().decode("utf-8", "replace"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def parse_records(chunks: Iterable[bytes]) -> Iterator[tuple]:
    """The records of one WARC file as rows of ``RECORD``.

    ``chunks`` are the pieces of the file between empty lines, in order.
    Lengths come from the records' headers, so payloads may hold anything.
    """
    end = _RECORD_END.encode()
    chunks, rest = iter(chunks), b""
    while True:
        while not (head := rest.lstrip(b"\r\n")).startswith(b"WARC/"):
            rest = next(chunks, None)
            if rest is None:
                return
        headers = _headers(head)
        size = int(headers["content-length"])
        parts, held = [], -len(end)
        while held < size and (part := next(chunks, None)) is not None:
            parts.append(part)
            held += len(end) + len(part)
        block = end.join(parts)
        # Only empty lines can be missing at the end of a file.
        yield _row(headers, block[:size] + end * ((size - len(block)) // len(end)) if len(block) < size else block[:size])
        rest = block[size:]


def _row(headers: dict[str, str], block: bytes) -> tuple:
    http, payload, kind = b"", block, headers.get("warc-type")
    if kind in ("response", "revisit", "request"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if kind == "revisit":  # the payload is elsewhere; its headers are here
        size, digest = int(_headers(http).get("content-length", 0)), headers.get("warc-payload-digest", "").rpartition(":")[2]
    return (headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
            headers.get("warc-target-uri"), headers.get("warc-date"), http.decode("utf-8", "replace"), payload, size, digest)


def _gathered(records: Iterable[tuple]) -> Iterator[pd.DataFrame]:
    """Rows of ``RECORD`` in frames of bounded size."""
    names, held, size = [field.split()[0] for field in RECORD.split(", ")], [], 0
    for record in records:
        held.append(record)
        size += len(record[names.index("payload")])
        if size >= BATCH_BYTES or len(held) >= BATCH_RECORDS:
            yield pd.DataFrame(held, columns=names)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=names)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files in ``path``, with columns ``RECORD``.

    Gzipped files, in one piece or with one member per record, are unpacked
    and read as a stream, so an archive may be larger than a worker's memory.
    Files that are not gzipped have to fit.
    """
    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["file"], batch["chunk"]))
        yield from _gathered(record for _, own in groupby(rows, key=itemgetter(0)) for record in parse_records(chunk for _, chunk in own))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _gathered(record for batch in batches for content in batch["content"]
                             for record in parse_records(content.split(_RECORD_END.encode())))

    chunks = spark.read.option("pathGlobFilter", "*.gz").option("lineSep", _RECORD_END).text(path)
    packed = chunks.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("chunk"))
    plain = spark.read.format("binaryFile").option("pathGlobFilter", "*[^z]").load(path).select("content")
    return packed.mapInPandas(stream, RECORD).unionAll(plain.mapInPandas(whole, RECORD))


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: the structs ``response``, ``requests`` and ``metadata``.

    Requests and metadata are lists of the records concurrent to the response;
    captures without any have empty lists, and records that are concurrent to
    none of the responses are left out.
    """
    columns = [F.col(name) for name in records.columns]
    answers = records.where(F.col("type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture"), F.struct(*columns).alias("response"))
    for kind, name in (("request", "requests"), ("metadata", "metadata")):
        own = records.where(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("capture")).agg(
            F.collect_list(F.struct("record_id", "target_uri", "date", "http_headers", "payload")).alias(name))
        answers = answers.join(own, "capture", "left").withColumn(name, F.coalesce(name, F.array().cast(own.schema[name].dataType)))
    return answers.drop("capture")


def capture_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture in ``path``: size, digest and kind of its response.

    ``refers_to`` is the capture that stores a revisit's payload.
    """
    number = F.regexp_extract(F.col("metadata")[0]["payload"].cast("string"), r"capture-id: (-?\d+)", 1).cast("long")
    records = read_warc(spark, path).withColumn("payload", F.when(F.col("type") == "metadata", F.col("payload")))
    captures = assemble(stable(records)).select(  # the archives are read once
        number.alias("capture_id"), "response.record_id", "response.type", "response.payload_bytes", "response.payload_digest",
        # A stored payload's record stands for itself, so that these do not all meet in one task.
        F.coalesce("response.refers_to", "response.record_id").alias("stored_in"))
    stored = captures.where("type = 'response'").select(
        F.col("record_id").alias("stored_in"), F.col("capture_id").alias("first_id"))
    return captures.join(stored, "stored_in", "left").select(
        "capture_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", F.col("first_id")).alias("refers_to"))
