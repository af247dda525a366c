"""Personal data spans against plain regular expressions. All addresses and
numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from quarry.llm import personal


def plain_spans(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def luhn(m):
        d = digits(m)[::-1]
        odd = sum(map(int, d[::2]))
        return 16 <= len(d) <= 19 and (odd + sum(sum(divmod(2 * int(x), 10)) for x in d[1::2])) % 10 == 0

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    )
    return [(kind, m.start(), m.end()) for kind, rule, keep in rules for m in re.finditer(rule, text) if keep(m)]


ODD = [
    None, "", "@", "a@b", "a@b.c_d@e.f@g.h", "..a@-.-. x", "1.2.3.4.5.6.7.8.9", "001.2.3.255 256.1.1.1",
    "10.0.0.1 192.168.0.7, 0.0.0.0 000.00.0.010 0.0.0.256 1.0.0300.2", "0" * 4000 + ".0.0.0 0.0.0." + "0" * 4000 + "300",
    "🙂 é a.b+c@d-e.example.org, +1 (017) 555-7713 +", "4111 1111-1111 1111 4111111111111111 1",
    "4" * 30_000, "a" * 100_000 + "@", "1.2." * 9000, "+1" + " " * 5000 + "2 +++1234567-8", "a@b.c" * 3000, "12 " * 20_000,
]


def test_fixed_spans_equal_the_plain_rules(spark):
    rng = random.Random(4)
    parts = ["a", "@", ".", "b-c", "0", "1", "23", "255", "4111111111111111", " ", "-", "+", "(", ")", "é", "🙂", "%", "_", "300"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(1500)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    for row in df.select("id", personal.fixed_spans(F.col("text")).alias("s")).collect():
        assert [(s.kind, s.start, s.end) for s in row.s] == plain_spans(texts[row.id]), texts[row.id] and texts[row.id][:80]


def test_candidates_add_what_looks_alike(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        mail = f"write to {rng.choice('abc')}{i}@mail{i % 7}.example.com now"
        rows.append((i, mail if i % 2 else f"order 1{i:09d} was sent", i, "x"))
    rows += [(900, "write to someone@localhost now", None, None), (901, None, 1, "y"), (902, "nothing", 1, None)]
    df = spark.createDataFrame(rows, "doc_id int, text string, fixed_spans int, row string")
    model = personal.fit_candidates(df)
    assert model.least.keys() <= {"contact", "number"}
    spans = {r.doc_id: r for r in personal.personal_spans(df, model).collect()}
    assert len(spans) == len(rows)
    assert not any(spans[i].added_spans for i in range(600)), "order numbers are no personal data"
    clean = personal.redact(df)
    assert clean.columns == df.columns
    texts = {r.doc_id: r for r in clean.collect()}
    assert texts[1].text == "write to [EMAIL] now" and texts[1].fixed_spans == 1
    assert texts[0].text == rows[0][1] and texts[901].text is None
    assert personal.redact(df.where("doc_id < 0")).count() == 0


def test_forms_that_the_patterns_miss_are_found(spark):
    # All data here is made up for the test.
    private = [
        "call (017) 555-7713 today", "Tel. 030 5550 7713.", "my number: 555-010-7713, evenings", "write to kim [at] example [dot] org please",
        "kim.doe @ example.com", "ask kim(at)example(dot)net",
    ]
    other = ["order 4455667788 was sent", "on 2024-03-17 at noon", "since 17.03.2024", "invoice: 20240317", "meet @ noon", "3 @ 4.50 each", "key 9f1234567a"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(private + other)], "doc_id int, text string")
    spans = {r.doc_id: [s.value for s in r.added_spans] for r in personal.personal_spans(df, personal.fit_candidates(df)).collect()}
    assert [t for i, t in enumerate(private) if not spans[i]] == []
    assert [t for i, t in enumerate(other, len(private)) if spans[i]] == []


def test_trees_score_as_the_trained_model(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    rng = random.Random(8)
    rows = [(float(rng.random() < 0.5), f"{'+' * rng.randint(0, 1)}{rng.randint(0, 10**rng.randint(7, 15))}", "a ", " b") for _ in range(400)]
    df = spark.createDataFrame(rows, "label double, value string, before string, after string").withColumn("span", F.struct("value", "before", "after"))
    data = df.withColumn("features", array_to_vector(personal.features(F.col("span"))))
    fitted = GBTClassifier(maxIter=4, maxDepth=3, seed=1).fit(data)
    model = personal.CandidateModel([(float(w), t.toDebugString.partition("\n")[2]) for w, t in zip(fitted.treeWeights, fitted.trees)])
    for row in fitted.transform(data).withColumn("own", model.score(F.col("span"))).collect():
        assert abs(row.rawPrediction[1] / 2 - row.own) < 1e-9 or abs(row.rawPrediction[1] - row.own) < 1e-9
