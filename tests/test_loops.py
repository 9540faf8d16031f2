"""Loop groups of random graphs against plain reachability."""

import random

import pytest

from revgraph.operators.loops import loop_groups


def reachable(edges):
    after = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
    reach = {}
    for start in after:
        seen, todo = set(), [start]
        while todo:
            for b in after.get(todo.pop(), ()):
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        reach[start] = seen
    return reach


def random_graph(seed):
    rng = random.Random(seed)
    name = lambda: f"n{rng.randrange(40):02}"
    return [(name(), name()) for _ in range(55)] + [("self", "self"), ("n01", "n01")]


#: Two loops joined by a chain, whose inner vertices belong to no group.
CHAINED = [("b", "c"), ("c", "b"), ("c", "a0"), ("a7", "y"), ("y", "z"), ("z", "y"),
           *[(f"a{k}", f"a{k + 1}") for k in range(7)]]


@pytest.mark.parametrize("edges", [random_graph(1), random_graph(2), CHAINED, [("a", "b")]])
def test_groups_equal_plain_reachability(spark, edges):
    reach = reachable(edges)
    expected = {a: min(b for b in reach[a] if a in reach.get(b, ())) for a in reach if a in reach[a]}
    df = spark.createDataFrame(edges + edges[:3], "parent string, child string").distinct()
    assert {r["category"]: r["loop_group"] for r in loop_groups(df).collect()} == expected
