"""Links against a comparison of all pairs."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import near_copies
from quarry.session import materialize


def gram_set(text):
    words = (text or "").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("aeinrstlo") for _ in range(rng.randint(2, 7)))
    texts = []
    for size in [3, 5, 8, 40, 60, 120, 120, 300]:
        for _ in range(4):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for _ in range(rng.randint(0, 6)):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, size // 40))):
                    copy[rng.randrange(size)] = word()
                texts.append(" ".join(copy))
    return texts + [None, "", " ", "one", "one", "long " * 30_000]


@pytest.mark.parametrize("limits", [{}, {"BLOCK_GRAMS": 40}, {"BLOCK_TEXTS": 2}, {"SLOTS": 1}])
def test_links_equal_all_pairs(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(near_copies, name, limit)
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "root int, text string, links int")
    found = {bytes(r.text_key): r for r in near_copies.similar_texts(df).collect()}
    keys = {r.root: bytes(r.k) for r in df.select("root", near_copies.text_key(F.col("text")).alias("k")).collect()}
    different = {keys[i]: gram_set(t) for i, t in enumerate(texts)}
    near = {
        a: {b for b, y in different.items() if a != b and x and y and len(x & y) >= 0.8 * len(x | y)}
        for a, x in different.items()
    }
    assert {k: r.links for k, r in found.items()} == {k: len(v) for k, v in near.items() if v}
    for a, partners in near.items():
        assert all(found[a].root == found[b].root for b in partners)

    kept = near_copies.keep_one_of_each(df)
    assert kept.columns == df.columns
    groups = {bytes(found[k].root) if k in found else k for k in different}
    rows = kept.collect()
    assert len(rows) == len(groups)


def test_no_rows(spark):
    assert near_copies.similar_texts(spark.createDataFrame([], "text string")).count() == 0
    assert near_copies.keep_one_of_each(spark.createDataFrame([], "text string")).count() == 0


def test_chains_hang_together(spark):
    rows = [(i, i - 1) for i in range(1, 40)] + [(101, 100)]
    roots = {r.n: r.root for r in near_copies.connected(spark.createDataFrame(rows, "n int, low int"), "n", "low").collect()}
    assert roots == {i: 0 for i in range(40)} | {100: 100, 101: 100}


@pytest.mark.parametrize("right", [0, 1])
def test_tiles_change_nothing(monkeypatch, right):
    rng = random.Random(3)
    rows = []
    for i in range(60):
        grams = np.array(sorted({1000 * (i % 3) + n for n in range(30)} - {1000 * (i % 3) + rng.randrange(30) for _ in range(3)}), np.uint64)
        rows.append({"tree": 1, "left": 0, "right": right, "block": i % 2 if right else 0, "text_key": bytes([i]), "prefixes": [i % 4, 1], "grams": grams.tobytes()})
    found = []
    for tile in (1, 7, 256):
        monkeypatch.setattr(near_copies, "TILE", tile)
        keys, links, lows = near_copies._compare(list(rows))
        found.append(dict(zip(keys, zip(links, lows))))
    sets = [set(np.frombuffer(r["grams"], np.uint64).tolist()) for r in rows]
    near = lambda i, j: i != j and i % 4 != j % 4 and (not right or i % 2 != j % 2) and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    want = {i: sum(near(i, j) for j in range(60)) for i in range(60)}
    assert {k[0]: links for k, (links, _) in found[0].items()} == {i: n for i, n in want.items() if n}
    assert found[0] == found[1] == found[2]


def test_memory_of_a_large_group():
    """20,000 short near copies, compared in two blocks, as one task does it."""
    base = np.arange(40, dtype=np.uint64)
    rows = []
    for i in range(20_000):
        grams = base.copy()
        grams[i % 40] = 1000 + i
        rows.append({
            "tree": 0, "left": 0, "right": 1, "block": i % 2, "text_key": i.to_bytes(4, "big"), "prefixes": [1], "grams": np.sort(grams).tobytes(),
        })
    tracemalloc.start()
    keys, links, lows = near_copies._compare(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # 39 or 38 of 42 values shared: every text is linked to all of the other block.
    assert len(keys) == 20_000 and set(links) == {10_000} and set(lows) == {bytes(4)}
    assert peak < 300e6


def test_texts_are_sent_to_the_first_tree_where_they_meet(spark, monkeypatch):
    rng = random.Random(8)
    words = ["".join(rng.choice("aeinrst") for _ in range(6)) for _ in range(400)]
    texts = [" ".join(words), " ".join(words[:-1] + ["other"]), " ".join(words[::-1])]
    written = {}

    def keep(df, label):
        written[label] = materialize(df, label)
        return written[label]

    monkeypatch.setattr(near_copies, "materialize", keep)
    found = near_copies.similar_texts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.links for r in found] == [1, 1]
    assert written["members"].count() == 2


def test_texts_without_near_copies_are_not_sent_to_the_join(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choice("aeinrst") for _ in range(6)) for _ in range(50)) for _ in range(300)]
    texts.append(texts[0] + " more")
    sent = []

    def keep(df, keys, wanted, left_out=near_copies.maybe_among):
        found = left_out(df, keys, wanted)
        if "text" in df.columns:
            sent.extend(r.text for r in found.select("text").collect())
        return found

    monkeypatch.setattr(near_copies, "maybe_among", keep)
    assert near_copies.similar_texts(spark.createDataFrame([(t,) for t in texts], "text string")).count() == 2
    assert sorted(sent) == sorted([texts[0], texts[-1]])


def test_prefixes_are_worked_out_once(spark, monkeypatch, capsys):
    plans = {}

    def keep(df, label):
        df.explain()
        plans[label] = capsys.readouterr().out
        return materialize(df, label)

    monkeypatch.setattr(near_copies, "materialize", keep)
    docs = spark.createDataFrame([("one two three",), ("",), (None,)], "text string")
    assert near_copies.similar_texts(docs).count() == 0
    assert plans["prefixes"].count("ArrowEvalPython") == 1
