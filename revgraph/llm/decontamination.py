"""Search for benchmark items inside training documents.

An item is short and a document may be long, so their Jaccard similarity says
little; what counts is the share of the item's five-word shingles that the
document contains.  Items are partitioned by size.  Each partition keeps a
MinHash sketch (an item's smallest shingle hashes) that is long enough for its
sizes: a document containing at least ``containment`` of an item must hold a
known number of its sketch values, so the search loses nothing.  Documents
that hold enough of them are verified on all shingles of the item.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.llm.tables import keep, read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Sketch values beyond those that a sufficiently contained item may lack.
SKETCH_MARGIN = 6


def word_list(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingle_rows(df: DataFrame, text: str, keys: list[str], width: int = SHINGLE_WORDS
                 ) -> DataFrame:
    """One row per shingle position: ``keys`` and the hash ``shingle``."""
    at = F.col("_at")
    words = [F.col("_words")[at + k] for k in range(width)]
    return (df.select(*keys, word_list(F.col(text)).alias("_words"))
              .where(F.size("_words") >= width)
              .select(*keys, "_words", F.explode(F.sequence(
                  F.lit(0), F.size("_words") - width)).alias("_at"))
              .select(*keys, F.xxhash64(*words).alias("shingle")))


def all_shingle_rows(df: DataFrame, text: str, keys: list[str], widths: list[int]) -> DataFrame:
    """Shingles of five words and, for the sake of short items, of each width in ``widths``."""
    return reduce(DataFrame.unionByName,
                  [shingle_rows(df, text, keys, width) for width in (SHINGLE_WORDS, *widths)])


def short_widths(items: DataFrame) -> list[int]:
    """Which numbers of words below five occur among the items."""
    words = F.size(word_list(F.col("text"))).alias("n")
    return sorted(r["n"] for r in items.where("text IS NOT NULL").select(words)
                  .where(F.col("n").between(1, SHINGLE_WORDS - 1)).distinct().collect())


def item_index(items: DataFrame, containment: float, widths: list[int]) -> DataFrame:
    """Distinct shingles of each item, marked ``sketch`` where they are in its sketch.

    ``size_class`` halves or doubles from one partition to the next;
    ``needed`` is the number of sketch values that a match must hold.
    """
    n_words = F.size(word_list(F.col("text")))
    rows = reduce(DataFrame.unionByName, [shingle_rows(items, "text", ["item_id"])] + [
        shingle_rows(items.where(n_words == width), "text", ["item_id"], width) for width in widths])
    shingles = (rows.groupBy("item_id")
                .agg(F.array_sort(F.collect_set("shingle")).alias("all"))
                .withColumn("n_shingles", F.size("all"))
                .withColumn("size_class", F.ceil(F.log2("n_shingles")).cast("int")))
    missing = lambda n: F.floor(n * F.lit(1 - containment) + F.lit(1e-9)).cast("int")
    length = F.least(F.col("n_shingles"),
                     missing(F.pow(F.lit(2), "size_class")) + SKETCH_MARGIN)
    return (shingles.withColumn("length", length)
            .withColumn("needed", F.col("length") - missing(F.col("n_shingles")))
            .select("item_id", "n_shingles", "size_class", "needed", "length",
                    F.posexplode("all").alias("rank", "shingle"))
            .withColumn("sketch", F.col("rank") < F.col("length")).drop("rank", "length"))


def find_contained_items(docs: DataFrame, items: DataFrame,
                         containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of document and item where the document contains the item.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` (of the item), ``shared`` and
    ``containment`` for pairs that reach ``containment``.  Words are lower-cased
    runs of letters and digits.  Rows with the same id count as one document or
    one item; rows with a null id or text take no part.  An item of fewer than
    five words is one shingle of its own width, and one without words matches nothing.
    Extra columns are ignored.
    """
    items = items.select("item_id", "text").where("item_id IS NOT NULL")
    widths = short_widths(items)
    index = keep(item_index(items, containment, widths), "benchmark-index")
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    candidates = keep(
        all_shingle_rows(docs, "text", ["doc_id"], widths)
        .join(index.where("sketch").drop("sketch"), "shingle")
        .groupBy("doc_id", "item_id", "shingle").agg(F.first("needed").alias("needed"))
        .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("held"),
                                          F.first("needed").alias("needed"))
        .where("held >= needed").select("doc_id", "item_id"), "benchmark-candidates")
    found = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    return (all_shingle_rows(found, "text", ["doc_id"], widths).join(index, "shingle")
            .groupBy("doc_id", "item_id", "shingle").agg(F.first("n_shingles").alias("n_shingles"))
            .groupBy("doc_id", "item_id").agg(F.first("n_shingles").alias("n_shingles"),
                                              F.count(F.lit(1)).alias("shared"))
            .join(candidates, ["doc_id", "item_id"], "left_semi")
            .withColumn("containment", F.col("shared") / F.col("n_shingles"))
            .where(F.col("containment") >= F.lit(containment) - 1e-9)
            .select("doc_id", "item_id", "n_shingles", "shared", "containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame,
                      containment: float = CONTAINMENT) -> DataFrame:
    """The documents that contain no item, with all their columns.

    Items of fewer than five words do not count, as clean documents contain such phrases by
    chance.  Rows with a null id stay, as they cannot be told apart.
    """
    items = items.where(F.size(word_list(F.col("text"))) >= SHINGLE_WORDS)
    found = keep(find_contained_items(docs, items, containment).select("doc_id").distinct(),
                 "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its share."""
    return find_contained_items(read_table(spark, tables_dir, "documents"),
                                read_table(spark, tables_dir, "benchmark"))
