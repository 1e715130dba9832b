"""Connected components against a plain search over the same links."""

import random

from nearbite.llm.components import components


def _searched(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    named = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in named:
                named[node] = start
                waiting += near[node]
    return named


def _found(spark, links):
    frame = spark.createDataFrame(links, "a bigint, b bigint")
    rows = components(frame).collect()
    assert len({r["node"] for r in rows}) == len(rows)
    return {r["node"]: r["component"] for r in rows}


def test_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    shuffled = rng.sample(range(1000, 1200), 200)
    links = [(k, k + 1) for k in range(100)]
    links += list(zip(shuffled, shuffled[1:]))
    links += [(5000, 5000 + k) for k in range(300)] + [(5300, 4999)]
    links += [(rng.randrange(9000, 9400), rng.randrange(9000, 9400)) for _ in range(250)]
    links += links[:50] + [(b, a) for a, b in links[:50]] + [(-7, -7), (-3, 2**40)]
    assert _found(spark, links) == _searched(links)


def test_no_links(spark):
    assert _found(spark, []) == {}
    assert _found(spark, [(4, 4)]) == {}
