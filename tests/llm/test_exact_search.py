import math
import random

from pyspark.sql import functions as F

from revgraph.llm.exact_search import embedding_neighbours, nearest


def test_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = random.Random(2)
    rows = [(k, [rng.uniform(-1, 1) for _ in range(6)]) for k in range(150)]
    rows += [(k, [0.5] * 6) for k in range(150, 240)]  # many equal vectors
    odd = [(300, None), (301, [0.1, None] + [0.0] * 4), (302, [math.nan] * 6),
           (303, [math.inf] * 6), (None, [0.9] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").repartition(4)
    whole = {r["vec_id"]: [math.floor(64 * x) for x in r["embedding"]] for r in df.collect()
             if r["vec_id"] is not None and r["vec_id"] < 300}
    expected = []
    for q in (k for k in whole if k % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), k)
                        for k, v in whole.items() if k != q)[:7]
        expected += [(q, rank, k, -s) for rank, (s, k) in enumerate(scores, 1)]
    found = nearest(df, F.col("vec_id") % 20 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_blocks_meet_whatever_the_number_of_partitions(spark):
    rows = [(k, [float(k), 1.0]) for k in range(30)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "23"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = nearest(df, F.col("vec_id") == 20, k=2).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(map(tuple, found)) == [(20, 1, 29, 64 * 64 * 581), (20, 2, 28, 64 * 64 * 561)]


def test_each_row_of_a_repeated_id_asks_and_is_found(spark):
    df = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [0.5])],
                               "vec_id bigint, embedding array<float>")
    found = nearest(df, F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 0, 4096)] * 2 + [(0, 2, 1, 2048)] * 2


def test_fewer_candidates_than_asked_and_no_rows(spark):
    schema = "vec_id bigint, embedding array<float>"
    few = nearest(spark.createDataFrame([(0, [1.0]), (1, [0.5]), (2, [-1.0])], schema),
                  F.col("vec_id") == 0)
    assert [tuple(r) for r in few.orderBy("rank").collect()] == [(0, 1, 1, 2048), (0, 2, 2, -4096)]
    assert nearest(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0


def test_every_query_of_a_table_has_twenty_neighbours(spark, data_root):
    found = embedding_neighbours(spark, f"{data_root}/sf0.001")
    queries = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").where("vec_id % 20 = 0")
    per_query = found.groupBy("query_id").count().collect()
    assert len(per_query) == queries.count() > 0
    assert {r["count"] for r in per_query} == {20}
