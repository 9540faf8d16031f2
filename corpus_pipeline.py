"""Documents to training data: one pass from raw documents to token ids.

Toxic documents go first.  Of each group of near duplicates one document stays, and
documents that contain benchmark items are dropped.  Personal data in the rest is
replaced by its kind, and the texts are encoded as SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.llm.decontamination import drop_contaminated
from revgraph.llm.near_duplicates import near_duplicate_groups
from revgraph.llm.personal_data import fit_span_model, redact_personal_data
from revgraph.llm.pieces import encode_documents, read_model
from revgraph.llm.tables import keep, read_table
from revgraph.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold.

    The score learns from the labels of the documents at hand.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = score_toxicity(docs, model, name="_toxicity")
    return scored.where(F.col("_toxicity") < THRESHOLD).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows that share an id, or have none, are told apart by all their columns: of equal rows
    one stays, and so does each different text.  Documents without words belong to no group
    and stay.
    """
    repeated = keep(docs.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1 OR _id IS NULL")
                    .select("_id", F.lit(True).alias("_repeated")), "repeated-ids")
    # Negative keys, which no document has for an id.
    row_key = F.xxhash64(*docs.columns).bitwiseOR(F.lit(-(1 << 62)))
    keyed = (docs.join(repeated, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
             .withColumn("_key", F.when(F.col("_repeated"), row_key).otherwise(F.col("doc_id"))))
    groups = near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text"))
    spare = keep(groups.where("doc_id != component_id").select(F.col("doc_id").alias("_key"))
                 .distinct(), "duplicates")
    left = keyed.join(spare, "_key", "left_anti")
    once = left.where("_repeated").dropDuplicates(["_key"])
    return left.where("_repeated IS NULL").unionByName(once).select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact_personal_data(docs, fit_span_model(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding."""
    return encode_documents(docs, read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_items", drop_benchmark_items),
    ("personal_data", redact),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
