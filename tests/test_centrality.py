"""Influence and cores against dense and plain versions on small networks."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revgraph.operators.centrality import network_core, network_influence
from revgraph.plans import graph

SCHEMA = "page string, editor string, weight bigint"


def network(seed):
    """Random edges with a busy editor, a busy page, parts apart and pages without editors."""
    rng = random.Random(seed)
    edges = {(f"p:{rng.randrange(30)}", f"u:{rng.randrange(25)}"): rng.randrange(1, 9)
             for _ in range(120)}
    edges |= {(f"p:{k}", "u:bot"): 50 for k in range(30)} | {("p:3", f"u:x{k}"): 1 for k in range(40)}
    edges |= {("p:apart", "u:apart"): 7, ("p:lone", None): 3, ("p:lone2", None): 1, ("p:3", None): 2}
    return [(p, e, w) for (p, e), w in edges.items()]


def solve(rows, damping=0.85):
    names = sorted({v for p, e, _ in rows for v in (p, e) if v})
    at = {v: k for k, v in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for p, e, weight in rows:
        if e:
            w[at[p], at[e]] = w[at[e], at[p]] = weight
    strength = w.sum(axis=0)
    step = np.where(strength > 0, w / np.where(strength > 0, strength, 1), 1 / len(names))
    ranks = np.linalg.solve(np.eye(len(names)) - damping * step,
                            np.full(len(names), (1 - damping) / len(names)))
    return dict(zip(names, ranks))


def peel(rows):
    near = {}
    for p, e, _ in rows:
        near.setdefault(p, set())
        if e:
            near[p].add(e)
            near.setdefault(e, set()).add(p)
    core, k = {}, 0
    while near:
        least = min(near, key=lambda v: len(near[v]))
        k = max(k, len(near[least]))
        core[least] = k
        for other in near.pop(least):
            near[other].discard(least)
    return core


@pytest.mark.parametrize("rows", [network(1), [("p:1", None, 1), ("p:2", None, 4)],
                                  [("p:1", "u:1", 5)]])
def test_influence_solves_its_equation(spark, rows):
    found = network_influence(spark.createDataFrame(rows, SCHEMA), part_edges=8).collect()
    expected = solve(rows)
    assert {r["vertex"]: r["kind"] for r in found} == {
        v: "page" if v.startswith("p:") else "editor" for v in expected}
    assert len(found) == len(expected)
    assert all(abs(r["influence"] / expected[r["vertex"]] - 1) < 1e-3 for r in found)
    assert abs(sum(r["influence"] for r in found) - 1) < 1e-3


@pytest.mark.parametrize("rows", [network(2), network(3), [
    ("p:1", "u:1", 1), ("p:1", "u:2", 1), ("p:2", "u:1", 1), ("p:2", "u:2", 1), ("p:2", "u:3", 1)]])
def test_cores_equal_plain_peeling(spark, rows):
    found = network_core(spark.createDataFrame(rows, SCHEMA), part_edges=8).collect()
    assert {r["vertex"]: r["core"] for r in found} == peel(rows)


def test_no_edges(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert network_influence(empty).count() == network_core(empty).count() == 0


def test_jobs_cover_every_vertex_of_the_landed_network(spark, data_root):
    tables = f"{data_root}/odd"
    rows = [tuple(r) for r in graph.page_editor_edges(spark, tables).select(
        "page", "editor", F.col("weight")).collect()]
    cores = {r["vertex"]: r["core"] for r in graph.network_core(spark, tables).collect()}
    assert cores == peel(rows)
    expected = solve(rows)
    found = {r["vertex"]: r["influence"] for r in graph.network_influence(spark, tables).collect()}
    assert found.keys() == expected.keys()
    assert max(abs(found[v] / expected[v] - 1) for v in found) < 1e-3
