"""Whitening of embeddings: projection on their main directions, scaled to unit variance.

All covariances come from sums of squares alone.  Entries are whole numbers, so each
dimension's values are centred on the whole number next to their mean, and the squares of
every dimension and of the sum of every two dimensions are added up exactly.  As
Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b), the differences give every covariance without
rounding before the last step.  Only these sums, about half the square of the number of
dimensions, reach the driver, where the eigenvectors are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.llm.tables import keep, read_table

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Shares of the variance below this are rounding errors of a direction without any.
NO_VARIANCE = 1e-12
#: Entries of this size are taken for errors, as infinite ones are.
TOO_LARGE = float(1 << 40)
_LARGEST = (1 << 63) - 1


@dataclass
class Whitening:
    """What whitening needs: ``n`` fitted vectors, their sums, and the main directions."""

    n: int
    middle: np.ndarray  # the whole number next to each dimension's mean
    rest: list[int]  # each dimension's sum less n times that number
    directions: np.ndarray  # one column per component
    variances: np.ndarray
    explained: np.ndarray


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries as floor(1024 c) + 100000, of all usable rows.

    Vectors that are null or empty, or hold null or non-finite entries, are left out, and so
    are those whose length is not the most common one (of equally common ones the longest).
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c)
                      & (F.abs(c.cast("double")) < TOO_LARGE))
    usable = keep(vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
                  .select("vec_id", F.transform("embedding", lambda c: F.floor(
                      c.cast("double") * SCALE) + OFFSET).alias("x")), "whole-vectors")
    lengths = usable.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d"))
    common = lengths.first()
    return usable.where(F.size("x") == (common["d"] if common else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("x").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1)


def total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The exact column sums of ``measure`` over all vectors.

    ``measure`` turns a matrix of vectors into a row of whole numbers.  Each task adds up
    its own, and Spark adds up those, so the driver gets one row whatever the data's size.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if batch.num_rows:
                found = measure(_matrix(batch)).astype(object)
                sums = found if sums is None else sums + found
        if sums is not None:
            yield pa.record_batch({"place": pa.array(range(len(sums)), pa.int32()), "part": pa.array(
                [Decimal(int(s)) for s in sums], pa.decimal128(38, 0))})

    rows = (vectors.select("x").mapInArrow(add_up, "place int, part decimal(38, 0)")
            .groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").collect())
    return [int(r["total"]) for r in rows]


def _exact(values: np.ndarray, terms: int, factor: int = 1) -> np.ndarray:
    """``values``, as Python integers if 64 bits might be too few for what is made of them.

    That is a sum of ``terms`` squares of values that are up to ``factor`` times as large.
    """
    bound = terms * (factor * (float(np.abs(values).max(initial=0)) + 1)) ** 2
    return values if bound < _LARGEST / 2 else values.astype(object)


def covariance(vectors: DataFrame, n: int, middle: np.ndarray, rest: list[int]) -> np.ndarray:
    """The covariance matrix from the squares of dimensions and of sums of two dimensions."""
    d = len(middle)

    def squares(x: np.ndarray) -> np.ndarray:
        y = _exact(x - middle, len(x), 2)
        pairs = [((y[:, i:i + 1] + y[:, i + 1:]) ** 2).sum(axis=0) for i in range(d - 1)]
        return np.concatenate([(y ** 2).sum(axis=0), *pairs])

    sums = total(vectors, squares)
    # n^2 times each variance, exactly.
    single = [n * q - r * r for q, r in zip(sums[:d], rest)]
    found, at = np.zeros((d, d)), d
    for i in range(d):
        found[i, i] = Fraction(single[i], n * n)
        for j in range(i + 1, d):
            both = n * sums[at] - (rest[i] + rest[j]) ** 2
            found[i, j] = found[j, i] = Fraction(both - single[i] - single[j], 2 * n * n)
            at += 1
    return found


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The main directions of ``vectors`` (see :func:`whole_vectors`), None if there are none."""
    n = vectors.count()
    if not n:
        return None
    sums = total(vectors, lambda x: _exact(x, len(x)).sum(axis=0))
    middle = np.array([round(Fraction(s, n)) for s in sums])
    rest = [s - n * int(m) for s, m in zip(sums, middle)]
    cov = covariance(vectors, n, middle, rest)
    values, directions = np.linalg.eigh(cov)
    best = np.argsort(-values, kind="stable")[:components]
    spread = np.trace(cov)
    return Whitening(n, middle, rest, directions[:, best], values[best],
                     values[best] / spread if spread else np.zeros(len(best)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and the whitened vector ``w`` of every vector.

    ``deviation`` is the exact sum of (n x - S)^2 over all dimensions, S being their sums;
    null if it does not fit in 64 bits.  A component without variance is null.
    """
    n, middle = model.n, model.middle
    flat = model.variances <= NO_VARIANCE * max(model.variances.max(initial=0), 1)
    scaled = model.directions / np.sqrt(np.where(flat, np.nan, model.variances))
    mean = np.array([r / n for r in model.rest])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            y = _matrix(batch) - middle
            far = (_exact(y, y.shape[1], n) * n - np.array(model.rest)) ** 2
            deviation = [int(s) if s <= _LARGEST else None for s in far.sum(axis=1)]
            whitened = (y - mean) @ scaled
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"), "deviation": pa.array(deviation, pa.int64()),
                "w": pa.FixedSizeListArray.from_arrays(pa.array(
                    whitened.ravel(), pa.float64(), from_pandas=True), whitened.shape[1]).cast(
                    pa.list_(pa.float64()))})

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(
        project, f"vec_id {id_type}, deviation bigint, w array<double>")


def identity_error(whitened: DataFrame, n: int, size: int) -> float:
    """How far the covariances of ``w`` lie from the identity, at most; nulls are left out."""
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    row = whitened.agg(*[(F.sum(F.col("w")[i] * F.col("w")[j]) / n).alias(f"c{i}_{j}")
                         for i, j in pairs]).first()
    return max((abs(c - (i == j)) for (i, j), c in zip(pairs, row) if c is not None), default=0.0)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's first whitened components, one row each.

    Repeated ids and repeated vectors count as often as they occur.
    """
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    model = fit_whitening(vectors)
    if model is None:
        return vectors.selectExpr(
            "vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened",
            "0D AS explained", "0D AS identity_error").where("false")
    whitened = keep(whiten(vectors, model), "whitened")
    error = identity_error(whitened, model.n, len(model.variances))
    shares = F.array(*[F.lit(float(share)) for share in model.explained])
    return (whitened.select("vec_id", "deviation", F.posexplode("w").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint")
                    .alias("n"), "deviation", "whitened", F.get(shares, F.col("place")).alias(
                    "explained"), F.lit(error).alias("identity_error")))
