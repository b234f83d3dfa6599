"""Component labels against a plain search on small random graphs."""

from __future__ import annotations

import random

from dockwise.operators.components import component_labels


def test_labels_are_the_smallest_member(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)]  # one long chain
    links += [(200, i) for i in range(201, 230)] + [(7, 7), (3, 9), (9, 3), (3, 9)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    rng.shuffle(links)
    want = {}
    for a, b in links:
        if a != b:
            group = want.get(a, {a}) | want.get(b, {b})
            want.update(dict.fromkeys(group, group))
    frame = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.label for r in component_labels(frame).collect()}
    assert got == {n: min(g) for n, g in want.items()}
    assert component_labels(frame.limit(0)).count() == 0
