"""Connected groups against a plain walk over the links."""

import random

from civicmart.llm.components import connected


def smallest_by_walk(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo.extend(near[node])
    return found


def test_chain_star_and_random_links(spark):
    shuffled = list(range(300))
    random.Random(1).shuffle(shuffled)
    chain = list(zip(shuffled, shuffled[1:]))
    star = [(1000, i) for i in range(1001, 1400)]
    loose = [(random.Random(i).randrange(2000, 2400), random.Random(-i).randrange(2000, 2400)) for i in range(1, 150)]
    links = chain + star + loose + star[:5] + [(5000, 5000)]
    found = connected(spark.createDataFrame(links, "a long, b long").repartition(8))
    expected = smallest_by_walk([x for x in links if x[0] != x[1]])
    assert {x.node: x.component for x in found.collect()} == expected


def test_no_links(spark):
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0
