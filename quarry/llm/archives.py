"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC record is a line of fields (URL, address, date, type, length; with
version 2 also result, checksum, location, offset and file name), as many
bytes as it declares, and a line break. WARC wants more: identifiers, ISO
dates, record types and digests, which are worked out here.

Each WARC record is one value of a text column, and the line separator is
the pair of line breaks that ends a record. So Spark's own writer makes the
archives, and a lost task writes its files again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records of one archive file.
RECORDS_PER_FILE = 1_000
#: Payload bytes that a task hands on at a time.
BATCH_BYTES = 1 << 23
END = b"\r\n\r\n"

ARC_FIELDS = {
    1: ("url", "address", "date", "type", "length"),
    2: ("url", "address", "date", "type", "result", "checksum", "location", "offset", "file", "length"),
}
RECORD = "url string, address string, date string, head binary, payload binary, payload_digest string, error string"
WARC_RECORD = "record_key string, record_type string, refers_to string, url string, date string, declared_bytes long, declared_digest string, payload binary, error string"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def iso_date(stamp: str) -> str:
    """14 digits (or the first 8 to 12 of them) as an ISO date; anything else
    as the beginning of 1970."""
    if not re.fullmatch("[0-9]{8,14}", stamp):
        stamp = "19700101"
    s = stamp.ljust(14, "0")
    return f"{s[:4]}-{s[4:6]}-{s[6:8]}T{s[8:10]}:{s[10:12]}:{s[12:]}Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP message with its blank line, and the payload. A
    block of anything else is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, end, payload = block.partition(END)
    return head + end, payload


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one ARC file.

    Its version block says how many fields a record's line has. URLs may hold
    spaces, so fields count from the right. A line that can't be read, or a
    record that is cut short, ends the file with an ``error``.
    """
    at, names, begun = 0, ARC_FIELDS[1], False
    while True:
        while content[at : at + 1] in (b"\n", b"\r"):
            at += 1
        if at >= len(content):
            return
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").strip(" \r\n")
        # Further on, this is a URL like any other.
        first, begun = not begun, True
        if first and line.startswith("filedesc:"):
            block = content[end + 1 :]
            names = ARC_FIELDS[2 if block.startswith(b"2") else 1]
            values = line.rsplit(" ", 1)
            if end < 0 or not values[-1].isdecimal():
                yield {"error": f"no version block at byte {at}"}
                return
            at = end + 1 + int(values[-1])
            continue
        values = line.rsplit(" ", len(names) - 1)
        if end < 0 or len(values) < len(names) or not values[-1].isdecimal():
            yield {"error": f"no record line at byte {at}"}
            return
        fields = dict(zip(names, values))
        at, start = end + 1 + int(fields["length"]), end + 1
        if at > len(content):
            yield {"error": f"{fields['length']} bytes declared, {len(content) - start} left"}
            return
        head, payload = split_http(content[start:at])
        yield {
            "url": fields["url"], "address": fields["address"], "date": iso_date(fields["date"]),
            "head": head, "payload": payload, "payload_digest": sha1_base32(payload),
        }


def warc_records(file: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one WARC file, each read by its declared length."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            yield {"error": f"no record where one is due: {line[:40]!r}"}
            return
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip(" \t\r\n")
        length = int(fields["content-length"])
        block = file.read(length)
        if len(block) < length:
            yield {"error": f"{length} bytes declared, {len(block)} left"}
            return
        yield {
            "record_key": fields.get("arc-record-key"), "record_type": fields["warc-type"], "refers_to": fields.get("arc-refers-to-key"),
            "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "declared_bytes": int(fields.get("arc-payload-length", -1)),
            "declared_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"), "payload": split_http(block)[1],
        }


def _map_files(files: DataFrame, key: str | None, schema: str, read: Callable[[bytes], Iterable[dict]]) -> DataFrame:
    """One row for each record of the files in the column ``content``."""
    columns = [F.col("content"), *([F.col(f"`{key}`").alias("file_key")] if key else [])]
    target = f"{schema}, file_key {dict(files.dtypes)[key]}" if key else schema
    names = [part.split()[0] for part in target.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, kinds = [], 0, None
        for batch in batches:
            kinds = [pa.binary() if n in ("head", "payload") else pa.int64() if n == "declared_bytes" else pa.string() for n in names]
            if key:
                kinds[-1] = batch.schema.field("file_key").type
            for i in range(batch.num_rows):
                own = {"file_key": batch["file_key"][i].as_py()} if key else {}
                for record in read(batch["content"][i].as_py() or b""):
                    rows.append(record | own)
                    size += len(record.get("payload") or b"") + 200
                    if size >= BATCH_BYTES:
                        yield _batch(rows, names, kinds)
                        rows, size = [], 0
        if rows:
            yield _batch(rows, names, kinds)

    return files.select(*columns).mapInArrow(records, target)


def _batch(rows: list[dict], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], k) for n, k in zip(names, kinds)], names=names)


def read_arc(archives: DataFrame, key: str) -> DataFrame:
    """The records of the ARC files in the binary column ``content``, with
    the file's ``key`` as ``file_key``.

    A record has its URL, address, ISO date, HTTP head, payload and the
    payload's digest, or an ``error`` where its file can't be read on. NULL
    and empty files have no records.
    """
    return _map_files(archives, key, RECORD, arc_records)


def write_warc(records: DataFrame, path: str, key: str = "file_key", least_bytes: int = 0) -> None:
    """Write records of :func:`read_arc` as gzipped WARC files into ``path``.

    Of records with equal payloads of at least ``least_bytes``, the one with
    the smallest ``key`` is the response that the others revisit; shorter
    ones are all responses. If that key itself repeats, each of its records
    is a response. A record with an ``error`` becomes a metadata record that
    holds the error.
    """
    failed = F.col("error").isNotNull()
    size = F.octet_length("payload")
    firsts = records.where(~failed).where(size >= least_bytes).groupBy("payload_digest").agg(F.min(key).alias("_first"))
    revisit = F.col("_first").isNotNull() & ~F.col(key).eqNullSafe(F.col("_first"))
    identity = lambda c: F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(c.cast("string").cast("binary")), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))
    safe = lambda c: F.regexp_replace(c, r"[\r\n]+", " ")

    def line(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")

    note = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: metadata\r\n"),
        line("WARC-Record-ID", identity(F.concat_ws(" ", F.lit("error"), F.col(key).cast("string"), "error"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("ARC-Record-Key", safe(F.col(key).cast("string"))),
        line("Content-Type", F.lit("text/plain")),
        line("Content-Length", F.octet_length("error")),
        F.lit("\r\n"), F.col("error"),
    )
    length = F.octet_length("head") + F.when(revisit, 0).otherwise(size)
    fields = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(identity(F.col(key)), identity(F.concat("url", "date")))),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", safe(F.col("url"))),
        line("WARC-IP-Address", safe(F.col("address"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.when(revisit, identity(F.col("_first")))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("ARC-Record-Key", safe(F.col(key).cast("string"))),
        line("ARC-Refers-To-Key", F.when(revisit, safe(F.col("_first").cast("string")))),
        line("ARC-Payload-Length", size),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", length),
        F.lit("\r\n"),
    )
    block = F.concat(F.col("head").cast("string"), F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    rows = records.join(firsts, "payload_digest", "left").select(F.when(failed, note).otherwise(F.concat(fields, block)).alias("value"))
    rows.write.option("lineSep", END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the gzipped WARC files in ``path``.

    ``payload`` is what the file holds: nothing for a revisit, whose full
    length and digest are the declared ones.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return _map_files(files, None, WARC_RECORD, lambda data: warc_records(gzip.GzipFile(fileobj=io.BytesIO(data))))


def archive_digests(spark: SparkSession, archives: DataFrame, key: str, path: str) -> DataFrame:
    """Convert ARC files into WARC files at ``path``, read these, and tell
    for each record its full payload's length and digest, and what it revisits.

    Lengths and digests of responses are taken from the bytes read back. Where
    an ARC file can't be read on, a row of the type ``metadata`` has its key
    alone. A WARC file that can't be read back is an error.
    """
    write_warc(read_arc(archives, key), path)
    back = read_warc(spark, path)
    response, note = F.col("record_type") == "response", F.col("record_type") == "metadata"
    kind = dict(archives.dtypes)[key]
    digest = F.transform(F.array(F.sha1("payload")), hex_to_base32)[0]
    lost = F.raise_error(F.concat(F.lit("unreadable WARC file: "), "error")).cast("string")
    return back.select(
        F.when(F.col("error").isNotNull(), lost).otherwise(F.col("record_key")).cast(kind).alias(key),
        F.when(response, F.octet_length("payload")).when(~note, F.col("declared_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, digest).when(~note, F.col("declared_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def hex_to_base32(digest: Column) -> Column:
    """40 hexadecimal digits in base 32, five of them at a time."""
    groups = (F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8))
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
