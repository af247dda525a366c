"""Leaked passages against a comparison of all windows."""

from __future__ import annotations

import random

from quarry.llm import leaks


def grams(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_all_similar_windows_are_found(spark):
    rng = random.Random(21)
    words = lambda n: ["".join(rng.choice("aeinrstlo") for _ in range(rng.randint(2, 7))) for _ in range(n)]
    items = [words(rng.choice([11, 30, 60, 60])) for _ in range(30)]
    docs = [words(rng.randint(0, 90)) for _ in range(40)]
    for k in range(80):
        passage = list(items[k % 30])
        if k % 4 == 1:
            passage[0] = "changed"
        if k % 4 == 2:
            passage[len(passage) // 2] = "changed"
        if k % 4 == 3:
            passage = passage[: len(passage) // 2]
        docs.append(words(rng.choice([0, 20])) + passage + words(rng.choice([0, 50])))
    want = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            a = grams(item)
            best = max((len(a & b) / len(a | b) for s in range(max(1, len(doc) - len(item) + 1)) if (b := grams(doc[s : s + len(item)]))), default=0)
            if best >= 0.8:
                want[d, i] = round(best, 6)
    rows = [(d, "\n ".join(doc), 1.0) for d, doc in enumerate(docs)] + [(None, None, None), (500, "", 0.0), (501, " ".join(docs[-4]), 0.0)]
    df = spark.createDataFrame(rows, "doc int, text string, similarity double")
    known = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (90, None), (91, "too short"), (0, " ".join(items[0]))], "item int, text string")
    keys = {r.doc: bytes(r.k) for r in df.where("doc < 500").select("doc", leaks.text_key(df["text"]).alias("k")).collect()}
    found = {(bytes(r.text_key), r.item): round(r.similarity, 6) for r in leaks.find_leaks(df, known, "item").collect()}
    in_docs = {k: v for k, v in found.items() if k[0] in keys.values()}
    assert in_docs == {(keys[d], i): v for (d, i), v in want.items()} and len(want) > 40
    clean = leaks.drop_leaks(df, known, "item")
    assert clean.columns == df.columns
    bad = {d for d, _ in want} | ({501} if any(d == len(docs) - 4 for d, _ in want) else set())
    assert {r.doc for r in clean.collect()} == {r[0] for r in rows} - bad
    assert leaks.find_leaks(df.where("doc < 0"), known, "item").count() == 0
    assert leaks.drop_leaks(df, known.where("item < 0"), "item").count() == len(rows)


def test_items_that_share_their_text(spark):
    words = [f"w{i}" for i in range(60)]
    edited = [*words[:30], "changed", *words[31:]]
    items = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words))], "item int, text string")
    docs = spark.createDataFrame([(1, " ".join(edited)), (2, "another text of more than five words")], "doc int, text string")
    found = {r.item: round(r.similarity, 6) for r in leaks.find_leaks(docs, items, "item").collect()}
    assert found == dict.fromkeys((1, 2), round(51 / 61, 6))
    assert [r.doc for r in leaks.drop_leaks(docs, items, "item").collect()] == [2]


def test_blocks_reach_the_radius():
    assert sum(leaks.BLOCKS) == 64 and leaks.RADIUS == 17
    assert len(set(leaks._block_flips(11))) == 1 + 11 + 55
