"""Counts against a plain version, and verdicts on made-up clean and junk texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from quarry.llm import quality

ODD = [
    None, "", " \n\t ", "one", "a b\na b\n\n a b\nc", "x " * 5000, "é漢 🙂 # $\n" * 3, "\n\n\n", "no\x0bbreak\x0chere \xa0x",
    "a b c d e f g h a b c d e f g h", "line\r\nline\r\nline", "word" * 20000,
]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_the_plain_version(spark):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice(["a", "b", " ", "\n", "#", "é"]) for _ in range(rng.randint(0, 200))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    for row in df.select("id", quality.text_counts(F.col("text")).alias("c")).collect():
        assert tuple(row.c)[:5] == plain_counts(texts[row.id]), texts[row.id]


def test_blocks_of_any_size_count_alike(spark, monkeypatch):
    import numpy as np
    import pyarrow as pa

    from quarry.llm import words

    texts = pa.array(["a b a", None, "", "c " * 50, "a b"])
    whole = [np.concatenate(c) for c in zip(*map(quality._count_block, words.blocks(texts)))]
    monkeypatch.setattr(words, "BLOCK_BYTES", 4)
    small = [np.concatenate(c) for c in zip(*map(quality._count_block, words.blocks(texts)))]
    assert all((a == b).all() for a, b in zip(whole, small))


def test_clean_texts_stay_and_junk_goes(spark):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)).capitalize() + "."
    rows = [(i, prose(rng.randint(25, 400)), rng.choice(["en", None]), "a" if i % 3 else "b", i) for i in range(900)]
    junk = [
        (1000, prose(100).upper(), "en", "a", 0),
        (1001, prose(100).replace(" ", "### "), None, "b", 0),
        (1002, prose(100).replace(" ", "!! "), "xx", None, 0),
        (1003, prose(5), "en", "a", 0),
        (1004, None, None, None, None),
    ]
    df = spark.createDataFrame(rows + junk, "doc_id int, text string, lang string, source string, distance int")
    # Columns named like those that the judgement makes stay as they are.
    df = df.withColumns({"distance": F.concat(F.lit("far "), "distance"), "kept": F.lit(None).cast("date"), "base_failed": F.col("doc_id"), "row": F.lit(1), "counts": F.lit(2)})
    kept = quality.keep_good(df)
    assert kept.schema.simpleString() == df.schema.simpleString()
    assert sorted(map(str, kept.collect())) == sorted(map(str, df.where("doc_id < 1000").collect()))
    assert quality.keep_good(df.where("doc_id > 5000")).count() == 0
