"""Communities of editors: planted groups are found, whatever way the rows are dealt."""

import random
from collections import Counter, defaultdict

from revgraph.operators.communities import editor_communities
from revgraph.plans import graph

SCHEMA = "page string, editor string, weight bigint"


def planted(seed, groups=5, editors=12, pages=15):
    """Edges mostly within groups of editors and pages, with some edits elsewhere."""
    rng = random.Random(seed)
    edges = Counter()
    for g in range(groups):
        for e in range(editors):
            for _ in range(14):
                home = g if rng.random() < 0.85 else rng.randrange(groups)
                edges[f"p:{home}-{rng.randrange(pages)}", f"u:{g}-{e:02}"] += rng.randrange(1, 4)
    return [(p, e, w) for (p, e), w in edges.items()]


def test_finds_planted_groups_however_rows_are_dealt(spark):
    edges = planted(1)
    df = spark.createDataFrame(edges, SCHEMA)
    found = {r["editor"]: r for r in editor_communities(df, part_edges=20).collect()}
    assert {e: r["community"] for e, r in found.items()} == {
        e: f"{e.split('-')[0]}-00" for _, e, _ in edges}
    assert {(r["n_editors"], r["n_pages"]) for r in found.values()} == {(12, 15)}
    home = defaultdict(Counter)
    for page, editor, w in edges:
        home[editor][page[2] == editor[2]] += w
    assert all(abs(r["inside"] - home[e][True] / sum(home[e].values())) < 1e-12 for e, r in found.items())
    again = editor_communities(df.repartition(7, "page"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found.values()))


def test_parts_apart_ties_and_no_edges(spark):
    # Two pairs of editors that share nothing, one of them with equal weights everywhere.
    edges = [("p:1", "u:a", 1), ("p:1", "u:b", 1), ("p:2", "u:a", 1), ("p:2", "u:b", 1),
             ("p:3", "u:c", 5), ("p:3", "u:d", 2), ("p:4", None, 3)]
    found = editor_communities(spark.createDataFrame(edges, SCHEMA)).collect()
    assert {r["editor"]: r["community"] for r in found} == {
        "u:a": "u:a", "u:b": "u:a", "u:c": "u:c", "u:d": "u:c"}
    assert editor_communities(spark.createDataFrame([], SCHEMA)).count() == 0


def test_landed_editors_each_have_one_community(spark, data_root):
    tables = f"{data_root}/odd"
    found = graph.editor_communities(spark, tables).collect()
    sizes = Counter(r["community"] for r in found)
    assert len({r["editor"] for r in found}) == len(found) > 10
    assert all(r["n_editors"] == sizes[r["community"]] and 0 < r["inside"] <= 1 for r in found)
    assert 1 < len(sizes) < len(found)
