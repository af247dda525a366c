"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from quarry.operators.components import connected_components


def plain_components(edges):
    root = {}
    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = root.setdefault(a, a), root.setdefault(b, b)
        low = min(ra, rb)
        root = {n: low if r in (ra, rb) else r for n, r in root.items()}
    return root


@pytest.mark.parametrize("kind", ["random", "path", "hub", "empty"])
def test_components_equal_a_plain_search(spark, kind):
    rnd = random.Random(3)
    edges = {
        "random": [(rnd.randrange(80), rnd.randrange(80)) for _ in range(60)] + [(5, None), (None, 6), (90, 90)],
        "path": [(i, i + 1) for i in rnd.sample(range(60), 60)],
        "hub": [(500, i) for i in range(200)] * 2,
        "empty": [],
    }[kind]
    df = spark.createDataFrame(edges, "a long, b long")
    rows = connected_components(df, "a", "b").collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == plain_components(edges)
