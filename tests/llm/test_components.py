"""Components of random graphs, chains and stars against a plain search."""

import random

from pitwall.llm.components import components


def test_equals_plain_search(spark):
    pick = random.Random(8)
    links = [(pick.randint(0, 400), pick.randint(0, 400)) for _ in range(250)]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(2000, i) for i in range(2001, 2100)] + [(-5, -9), (-9, -5), (7, 7)]
    group = {x: x for link in links for x in link}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        group[b] = a
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert got == {x: root(x) for x in linked}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
