"""Exact top-k search by inner product, by histogram selection.

Every query is scored against every candidate, block by block, and no pair is
ever stored.  Passes over the blocks locate each query's k-th best score: the
first adds up coarse global histograms of the scores, the next refines the one
bin that holds the k-th score, down to single values.  A last pass keeps what lies
above that score, and fills up with ties in the order of their ids.

A block of queries meets a block of candidates in one task, and each sends on at
most the ``k`` best of a query, so neither memory nor shuffles depend on how many
vectors are equal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revgraph.llm.tables import keep, read_table

TOP = 20
SCALE = 64
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
#: Bin widths of the histograms; the last must be 1.
WIDTHS = (1024, 1)
#: The range of scores.
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``row``, ``vec_id`` and ``v``, the components as integers floor(64 x), of all usable rows.

    ``row`` numbers the rows, as ids may repeat; it is fixed once the result is written.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint"),
                    F.transform(
                        "embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("v")))


def matrix(rows: pd.Series) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    lengths = rows.map(len)
    if lengths.nunique() == 1:
        return np.stack(rows.to_list())
    full = np.zeros((len(rows), lengths.max()), np.int64)
    for k, row in enumerate(rows):
        full[k, :len(row)] = row
    return full


def block_scores(queries: pd.DataFrame, candidates: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Scores of all candidates for all queries, and which count: a query does not meet its own row.

    Those that do not count have the least score.
    """
    q, c = matrix(queries["v"]), matrix(candidates["v"])
    width = min(q.shape[1], c.shape[1])
    q, c = q[:, :width], c[:, :width]
    bound = width * float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0))
    # Floating-point products are fast, and exact while sums stay below the mantissa.
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    scores = (q.astype(kind) @ c.T.astype(kind)).astype(np.int64)
    other = queries["row"].to_numpy()[:, None] != candidates["row"].to_numpy()
    scores[~other] = LEAST
    return scores, other


def local_floor(scores: np.ndarray, k: int) -> np.ndarray:
    """Each query's k-th best score in this block; nothing below it can matter."""
    if scores.shape[1] <= k:
        return np.full(len(scores), LEAST)
    return np.partition(scores, -k, axis=1)[:, -k]


def histogram(width: int, k: int):
    """Counts scores in bins of ``width``, for the part of each query's range that can matter."""
    def count(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"row": [], "bin": [], "n": []}, dtype=np.int64)
        scores, other = block_scores(asked, block)
        low = np.maximum(local_floor(scores, k) // width * width, asked["low"].to_numpy(np.int64))
        high = asked["high"].to_numpy(np.int64)
        row, column = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]) & other)
        found = pd.DataFrame({"row": asked["row"].to_numpy()[row],
                              "bin": scores[row, column] // width})
        return found.groupby(["row", "bin"], as_index=False).size().rename(
            columns={"size": "n"})
    return count


def nearest(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The ``k`` best candidates of every query, by exact integer inner product.

    ``is_query`` is a condition on ``vec_id``; every other usable row is a candidate.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and a query with fewer candidates has fewer rows.  Vectors that are
    null or hold null or non-finite components take no part.  Where an id repeats, each of its
    rows is a query and a candidate of its own.
    """
    rows = keep(whole_vectors(vectors), "whole-vectors")
    queries = rows.where(is_query)
    blocks_q = -(-max(1, queries.count()) // QUERY_BLOCK)
    blocks_c = -(-max(1, rows.count()) // CANDIDATE_BLOCK)
    # Block numbers need one type on both sides: equal numbers of two types hash differently,
    # and the blocks would meet only where all of them happen to be in one partition.
    own_block = lambda blocks: F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    every_block = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    candidates = rows.select("*", own_block(blocks_c).alias("c"), every_block(blocks_q).alias("q"))

    def passes(state: DataFrame, work, schema: str) -> DataFrame:
        asked = state.select("*", own_block(blocks_q).alias("q"), every_block(blocks_c).alias("c"))
        return (asked.groupBy("q", "c").cogroup(candidates.groupBy("q", "c"))
                .applyInPandas(work, schema))

    # The k-th best score of a query lies from low to high, below ``above`` better ones.
    state = queries.select("*", F.lit(int(LEAST)).alias("low"), F.lit(int(MOST)).alias("high"),
                           F.lit(0).alias("above"))
    for width in WIDTHS:
        better = Window.partitionBy("row").orderBy(F.desc("bin"))
        bins = (passes(state, histogram(width, k), "row bigint, bin bigint, n bigint")
                .groupBy("row", "bin").agg(F.sum("n").alias("n"))
                .join(state.select("row", "above"), "row")
                .withColumn("through", F.col("above") + F.sum("n").over(better)))
        # The best bin that reaches k, or the lowest of a query with too few candidates.
        bin_and_above = F.struct("bin", (F.col("through") - F.col("n")).alias("above"))
        held = bins.groupBy("row").agg(F.coalesce(
            F.max(F.when(F.col("through") >= k, bin_and_above)), F.min(bin_and_above)).alias("at"))
        state = keep(queries.join(held.select(
            "row", (F.col("at.bin") * F.lit(width)).alias("low"),
            (F.col("at.bin") * F.lit(width) + F.lit(width - 1)).alias("high"),
            F.col("at.above").alias("above")), "row"), "kth-scores")

    def select(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        block = block.sort_values("vec_id", kind="stable")
        scores, other = block_scores(asked, block)
        kth = asked["low"].to_numpy(np.int64)[:, None]
        room = k - asked["above"].to_numpy(np.int64)[:, None]
        tied = (scores == kth) & other
        kept = (scores > kth) | (tied & (np.cumsum(tied, axis=1) <= room))
        row, column = np.nonzero(kept)
        return pd.DataFrame({"row": asked["row"].to_numpy()[row],
                             "query_id": asked["vec_id"].to_numpy()[row],
                             "vec_id": block["vec_id"].to_numpy()[column],
                             "score": scores[row, column]})

    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (passes(state, select, "row bigint, query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
