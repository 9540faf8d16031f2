"""Edges of busy vertices are dealt over tasks and still meet their vertex's values."""

import random

from pyspark.sql import functions as F

from revgraph.operators.hubs import DealtEdges, meet
from revgraph.operators.network import coedit_edges, connected_components

SCHEMA = "page string, editor string"


def edges():
    return [(f"p:{k}", "u:bot") for k in range(500)] + [(f"p:{k}", f"u:{k % 7}") for k in range(50)]


def test_a_busy_editor_is_shared_by_tasks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(edges(), SCHEMA)
        values = df.select("editor").distinct().withColumn("value", F.length("editor"))
        for met in (DealtEdges(df, "editor", "page", 50).meet(values),
                    meet(df, values, "editor", "page", 50)):
            rows = met.withColumn("task", F.spark_partition_id()).collect()
            assert sorted((r["page"], r["editor"], r["value"]) for r in rows) == sorted(
                (p, e, len(e)) for p, e in edges())
            assert len({r["task"] for r in rows if r["editor"] == "u:bot"}) > 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_components_with_hubs_equal_plain_search(spark):
    rng = random.Random(2)
    links = [(f"p:{rng.randrange(90)}", f"u:{rng.randrange(70)}") for _ in range(80)]
    links += [(f"p:{k}", "u:bot") for k in range(0, 90, 3)] + [("p:1", None)]
    label = {v: v for pair in links for v in pair if v}
    for _ in label:
        for a, b in links:
            if b:
                label[a] = label[b] = min(label[a], label[b])
    df = spark.createDataFrame(links, "src string, dst string")
    found = {r["vertex"]: (r["component"], r["size"]) for r in connected_components(df, 5).collect()}
    sizes = [*label.values()]
    assert found == {None: (None, 1)} | {v: (c, sizes.count(c)) for v, c in label.items()}


def test_values_of_a_step_are_not_gathered_to_be_copied_to_all_tasks(spark):
    edges = spark.createDataFrame([("p", "u"), ("p", "v")], "page string, editor string")
    values = spark.createDataFrame([("p", 1)], "page string, value int")
    met = DealtEdges(edges, "page", "editor").meet(values)
    assert sorted(map(tuple, met.select("editor", "value").collect())) == [("u", 1), ("v", 1)]
    assert "SortMergeJoin" in met._jdf.queryExecution().executedPlan().toString()


def test_pairs_are_counted_where_they_meet(spark):
    edges = spark.createDataFrame([("p", "u", 1, "registered"), ("p", "v", 2, "registered")],
                                  "page string, editor string, weight int, editor_kind string")
    pairs = coedit_edges(edges)
    assert [tuple(r) for r in pairs.collect()] == [("u", "v", 1, 1)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
