"""Connected components against a union-find and on long chains."""

import random

from shopkeep.operators.components import connected_components, linked_components


def _smallest_reachable(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = sorted((root(a), root(b)))
        parent[rb] = ra
    return {x: root(x) for x in parent}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    want = _smallest_reachable([e for e in edges if e[0] != e[1]])
    got = linked_components(spark.createDataFrame(edges + [(None, 5), (6, None)], "a int, b int"), "a", "b")
    assert {r.node: r.component for r in got.collect()} == want


def test_chain_of_a_thousand_products_is_one_group(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    rows = [(f"p{order[i + k]:04d}", f"i{i}") for i in range(999) for k in (0, 1)]
    got = connected_components(spark.createDataFrame(rows + [("z", "alone")], "code string, invoice string"),
                               "code", "invoice").collect()
    assert len(got) == 1001
    assert {r.component for r in got} == {"p0000", "z"}


def test_no_edges(spark):
    assert linked_components(spark.createDataFrame([], "a int, b int"), "a", "b").count() == 0
