"""ARC records of both versions, through WARC files and back."""

from __future__ import annotations

import base64
import hashlib

from quarry.llm import archives

V1 = b"filedesc://a.arc 0.0.0.0 20000101000000 text/plain 76\n1 0 InternetArchive\nURL IP-address Archive-date Content-type Archive-length\n\n"
V2 = b"filedesc://a.arc 0.0.0.0 20000101000000 text/plain 200 - - 0 a.arc 12\n2 0 Archive\n\n"


def record(line: bytes, block: bytes) -> bytes:
    return line + b" %d\n" % len(block) + block + b"\n"


def test_both_versions():
    http = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"
    first = V1 + record(b"http://a/b c 192.0.2.1 199612312359 text/html", http + b"x\r\n\r\ny") + record(b"http://a/ 192.0.2.1 bad text/html", b"")
    second = V2 + record(b"http://b/ 192.0.2.2 20010203040506 text/html 200 - - 77 a.arc", b"plain\n\n")
    found = list(archives.arc_records(first))
    assert [(r["url"], r["date"], r["payload"]) for r in found] == [
        ("http://a/b c", "1996-12-31T23:59:00Z", b"x\r\n\r\ny"), ("http://a/", "1970-01-01T00:00:00Z", b""),
    ]
    (found,) = archives.arc_records(second)
    assert found["payload"] == b"plain\n\n" and found["address"] == "192.0.2.2"
    assert found["payload_digest"] == base64.b32encode(hashlib.sha1(b"plain\n\n").digest()).decode()


def test_broken_files_end_with_an_error():
    whole = V1 + record(b"http://a/ 192.0.2.1 19961231235959 text/html", b"12345")
    assert [*archives.arc_records(b"")] == []
    assert "error" in [*archives.arc_records(whole[:-3])][0]
    assert "error" in [*archives.arc_records(whole + b"no record here\n")][1]


def test_archives_round_trip(spark, tmp_path):
    payloads = {
        1: b"WARC/1.1\r\n\r\n\r\n\r\nlooks like a record", 2: b"same", 3: b"same", 4: b"", 5: b"", 6: b"\x00\xff\xfe binary", 7: b"z" * 3_000_000, 8: b"same",
    }
    rows = [(k, V1 + record(b"http://a/ 192.0.2.1 20000101000000 text/html", p), "x") for k, p in payloads.items()]
    df = spark.createDataFrame([*rows, (9, None, None)], "id long, content binary, payload string").repartition(3)
    out = {r.id: r for r in archives.archive_digests(spark, df, "id", str(tmp_path / "warc")).collect()}
    assert out.keys() == payloads.keys()
    for k, p in payloads.items():
        assert (out[k].payload_bytes, out[k].payload_digest) == (len(p), archives.sha1_base32(p))
    assert {k: r.refers_to for k, r in out.items() if r.record_type == "revisit"} == {3: 2, 8: 2, 5: 4}
    none = df.where("id > 99")
    assert archives.archive_digests(spark, none, "id", str(tmp_path / "none")).count() == 0
    archives.write_warc(archives.read_arc(df, "id"), str(tmp_path / "long"), least_bytes=4)
    assert archives.read_warc(spark, str(tmp_path / "long")).where("record_type = 'revisit'").count() == 2


def test_unreadable_archives_leave_a_row(spark, tmp_path):
    good = V1 + record(b"http://a/ 192.0.2.1 20000101000000 text/html", b"page")
    rows = [(1, good), (2, good + b"no record here\n"), (3, good[:-3])]
    df = spark.createDataFrame(rows, "id long, content binary")
    out = archives.archive_digests(spark, df, "id", str(tmp_path / "warc")).collect()
    assert sorted((r.id, r.record_type, r.payload_bytes) for r in out if r.record_type != "metadata") == [(1, "response", 4), (2, "revisit", 4)]
    assert sorted((r.id, r.payload_bytes, r.payload_digest) for r in out if r.record_type == "metadata") == [(2, None, None), (3, None, None)]


def test_urls_that_look_like_something_else():
    record = lambda url: f"{url} 192.0.2.1 20090401123000 text/html 3\nabc\n".encode()
    urls = ["\u00a0", "filedesc://other.arc", "http://a/b c"]
    found = list(archives.arc_records(V1 + b"".join(map(record, urls))))
    assert [r.get("url") for r in found] == urls and all(r["payload"] == b"abc" for r in found)
