"""Secret spans against plain regular expressions. All credentials here are
made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time
import re

from pyspark.sql import functions as F

from quarry.llm import secrets

KINDS = ("assign", "access", "hex")


def plain_spans(text):
    text = text or ""
    rules = (
        (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, lambda m: len(m[2]) >= 6),
        ("AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20),
        ("[0-9a-f]+", 0, lambda m: len(m[0]) >= 24),
    )
    found = [(m.start(), k, m.end()) for k, (rule, flags, keep) in enumerate(rules) for m in re.finditer(rule, text, flags) if keep(m)]
    return [(KINDS[k], start, end) for start, k, end in sorted(found)]


ODD = [
    None, "", "token", "TOKEN == abcdef", 'api_key": "0123456789abcdef0123456789"', "token=token=secret", "token = ab token: abcdef1",
    "AKIA" * 20, "AKIAAKIA12", "a" * 60_000, "token" + " " * 50_000 + "=abcdefg", "é🙂 Password:hunter22 ", "beef" * 6, "token=aaaaaa " * 3000,
]


def test_fixed_spans_equal_the_plain_rules(spark):
    rng = random.Random(9)
    parts = ["token", "Secret", "apikey", "=", ":", " ", '"', "'", "abc", "abcdef", "0123456789abcdef01234567", "AKIA", "ABCDEFGH12345678", "é", "/"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(1500)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    for row in df.select("id", secrets.fixed_spans(F.col("text")).alias("s")).collect():
        assert [(s.kind, s.start, s.end) for s in row.s] == plain_spans(texts[row.id]), texts[row.id] and texts[row.id][:80]


def test_copied_examples_are_told_from_live_ones(spark):
    own, copied = "f" * 30, "0a" * 15
    rows = [
        (1, f"token = {own}", "r1", "ann", 5), (1, f"token = {own}", "r2", "ann", 5), (2, f"see {copied}", "r3", "ann", 5),
        (3, f"see {copied} ghp_{'x' * 20}", "r4", "bob", None), (4, f"ghp_{'x' * 20} ghp_{'y' * 20}", None, None, 5), (None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "doc_id int, text string, repo string, owner string, live_spans int")
    out = secrets.secret_spans(df, "repo", "owner").collect()
    assert len(out) == len(rows) and out[0].asDict().keys() == {"doc_id", "repo", "owner", "fixed_spans", "added_spans", "live_spans"}
    by_id = {r.doc_id: r for r in out}
    assert [s.kind for s in by_id[1].live_spans] == ["assign", "hex"]
    assert not by_id[2].live_spans and len(by_id[2].fixed_spans) == 1
    assert not by_id[3].added_spans
    assert [s.start for s in by_id[4].added_spans] == [25]
    assert secrets.secret_spans(df.where("doc_id > 9"), "repo", "owner").count() == 0


def test_mirrored_texts_count_once(spark):
    live, spread, token = "d" * 30, "0b" * 15, f"ghp_{'z' * 20}"
    rows = [
        # One text in three places, and another one of its first owner.
        *((i, f"token = {live} {token}", owner) for i, owner in enumerate(["bob", "ann", None])), (3, f"again {live}", "bob"),
        # Two texts of two owners, one of them mirrored.
        (4, f"one {spread}", "ann"), (5, f"one {spread}", "bob"), (6, f"two {spread}", "eve"),
    ]
    df = spark.createDataFrame(rows, "doc_id int, text string, owner string")
    out = {r.doc_id: r for r in secrets.secret_spans(df, "owner", "owner").collect()}
    for i in range(3):
        assert [s.kind for s in out[i].live_spans] == ["assign", "hex", "prefixed"] and len(out[i].added_spans) == 1
    assert [s.kind for s in out[3].live_spans] == ["hex"]
    assert not any(out[i].live_spans for i in (4, 5, 6))


def test_long_value_with_equals_signs(spark):
    """A made-up value of a million characters; the value after its first sign counts whole."""
    value = "a=b" * 350_000
    df = spark.createDataFrame([(1, f"token = {value}", "x")], "doc_id int, text string, owner string")
    start = time.monotonic()
    span = secrets.secret_spans(df, "owner", "owner").first().fixed_spans[0]
    assert span.digest == hashlib.sha256(value.encode()).hexdigest()
    assert time.monotonic() - start < 60
