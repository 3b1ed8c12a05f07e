"""Components against a plain search through the graph."""

import random

from nimbusline.llm.components import connected_components


def by_hand(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    root = {}
    for start in sorted(near):
        queue = [start] if start not in root else []
        while queue:
            node = queue.pop()
            if node not in root:
                root[node] = start
                queue += near[node]
    return root


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(1)
    chain = list(range(-30, 30))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(500, 500 + i) for i in range(40)] + [(7000, 7000), (500, 501)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.root for r in rows} == by_hand(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
