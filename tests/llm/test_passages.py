"""Repeated passages against a comparison of all strings."""

from __future__ import annotations

import random

import pytest

from quarry.llm import passages

LENGTH = 200


def plain_cut(texts):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d, x in enumerate(data):
        for i in range(len(x) - LENGTH + 1):
            seen.setdefault(x[i : i + LENGTH], []).append((d, i))
    gone = [bytearray(len(x)) for x in data]
    for places in seen.values():
        if len(places) > 1:
            for d, i in places:
                gone[d][i : i + LENGTH] = b"\1" * LENGTH
    return [
        (bytes(b for b, g in zip(x, m) if not g), sum(m), sum(g and not (i and m[i - 1]) for i, g in enumerate(m)))
        for x, m in zip(data, gone)
    ]


def made_up_texts():
    rng = random.Random(31)
    some = lambda n: "".join(rng.choice("abcdé 漢") for _ in range(n))
    shared = [some(n) for n in (199, 200, 201, 260, 500, 900)]
    texts = [None, "", "a" * 700, "a" * 199, "ab" * 300, some(150), shared[4], shared[4]]
    for i in range(40):
        middle = "".join(rng.choice(shared)[rng.randint(0, 60) :] + some(rng.randint(0, 30)) for _ in range(rng.randint(1, 3)))
        texts.append(some(rng.randint(0, 300)) + middle + some(rng.randint(0, 300)))
    return texts


@pytest.mark.parametrize("most, size", [(50_000, 1 << 23), (2, 1 << 23), (50_000, 10)])
def test_cuts_equal_the_plain_version(spark, monkeypatch, most, size):
    monkeypatch.setattr(passages, "MAX_STRETCHES", most)
    monkeypatch.setattr(passages, "SORT_BYTES", size)
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id int, text string, start int")
    out = {r.id: r for r in passages.remove_repeated(df).collect()}
    for i, (kept, removed, spans) in enumerate(plain_cut(texts)):
        assert (bytes(out[i].cut.kept), out[i].cut.n_removed, out[i].cut.n_spans) == (kept, removed, spans), i


@pytest.mark.parametrize("most", [50_000, 0])
def test_the_first_of_equal_passages_can_stay(spark, monkeypatch, most):
    monkeypatch.setattr(passages, "MAX_STRETCHES", most)
    rng = random.Random(7)
    some = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = some(400)
    df = spark.createDataFrame([(i, some(50 + i) + passage + some(90)) for i in range(6)], "id int, text string")
    out = passages.remove_repeated(df, keep_first=True).collect()
    assert sorted(r.cut.n_removed >= 400 for r in out) == [False] + [True] * 5
    assert sum(passage in bytes(r.cut.kept).decode() for r in out) == 1


def test_no_rows(spark):
    assert passages.remove_repeated(spark.createDataFrame([], "text string")).count() == 0
