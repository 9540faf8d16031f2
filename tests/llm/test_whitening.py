"""Whitening against a plain dense version."""

import math
import random

import numpy as np

from revgraph.llm.whitening import whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, component int"


def run(spark, scratch, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    df.write.parquet(f"{scratch}/embeddings.parquet")
    kept = [(r["vec_id"], r["embedding"]) for r in df.collect()
            if r["embedding"] and all(c is not None and math.isfinite(c) for c in r["embedding"])]
    return kept, whitened_embeddings(spark, scratch).collect()


def test_equals_dense_whitening(spark, scratch):
    rng = random.Random(3)
    mix = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(12)]
    rows = [(k, [3 + sum(a * b for a, b in zip(m, spread)) for m in mix], 0) for k in range(300)
            for spread in [[rng.gauss(0, 0.3 * (1 + i)) for i in range(12)]]]
    rows += [(500, None, 0), (501, [0.1, None] * 6, 0), (502, [math.nan] * 12, 0),
             (503, [-math.inf] * 12, 0), (504, [], 0)]
    rows += [rows[5]] * 30 + [(None, rows[6][1], 0)]  # repeated rows and an unknown id
    kept, found = run(spark, scratch, rows)
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in kept])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:8]
    assert len(found) == n * 8 and {r["n"] for r in found} == {n}
    assert {r["identity_error"] for r in found} and found[0]["identity_error"] < 1e-9

    deviation = {k: sum(int(d) ** 2 for d in n * row - sums) for (k, _), row in zip(kept, x)}
    assert all(r["deviation"] == deviation[r["vec_id"]] for r in found)
    white = centred @ vectors[:, order] / np.sqrt(values[order])
    for c, value in enumerate(values[order], 1):
        rows_c = {r["vec_id"]: r for r in found if r["component"] == c}
        plain = {k: w for (k, _), w in zip(kept, white[:, c - 1])}
        sign = np.sign(rows_c[0]["whitened"] * plain[0])
        assert all(abs(r["whitened"] - sign * plain[k]) < 1e-8 for k, r in rows_c.items())
        assert abs(rows_c[0]["explained"] - value / values.sum()) < 1e-12


def test_large_entries_stay_exact(spark, scratch):
    rows = [(k, [float((-1) ** k * k * 2 ** 30), 1.0], 0) for k in range(40)]
    _, found = run(spark, scratch, rows + [(90, [3e38, 1.0], 0)])
    kept = [(k, v) for k, v, _ in rows]
    x = [[math.floor(1024 * c) + 100_000 for c in v] for _, v in kept]
    sums = [sum(column) for column in zip(*x)]
    exact = {k: sum((40 * c - s) ** 2 for c, s in zip(row, sums)) for (k, _), row in zip(kept, x)}
    assert len(found) == 80
    assert all(r["deviation"] == (exact[r["vec_id"]] if exact[r["vec_id"]] < 2 ** 63 else None)
               for r in found)
    # The second dimension never changes, so its component has no scale.
    assert all((r["whitened"] is None) == (r["component"] == 2) for r in found)


def test_no_vectors_and_one(spark, scratch):
    assert run(spark, scratch + "/none", [(1, None, 0)])[1] == []
    one = run(spark, scratch + "/one", [(1, [0.5, 0.25, 0.0], 0)])[1]
    assert [(r["component"], r["deviation"], r["whitened"], r["explained"]) for r in one] == [
        (1, 0, None, 0.0), (2, 0, None, 0.0), (3, 0, None, 0.0)]
