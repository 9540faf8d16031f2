"""Shards of nearly equal size, cut from a range partition by sampled splitters.

Records are ordered by a hash of their text, then by id, so equal texts are
neighbours.  A size-weighted sample of the keys gives quantile boundaries that
cut this order into many small ranges; ranges that turn out overfull (a text
with very many copies, for instance) are sampled again and subdivided by id.
Exact running sizes inside the ranges, plus the offset of each range, then give
every record its place in the whole order, and equal stretches of bytes become
the shards.  Nothing larger than the range table reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revgraph.llm.tables import read_table
from revgraph.session import cut_lineage

SHARDS = 8
RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 24
#: A range is subdivided if, without its largest record, it is this many times larger than planned.
OVERFULL = 2.0
_UNIT = 1 << 40

Splitter = tuple[int, int]


def range_of(splitters: list[Splitter]) -> Column:
    """Index of the range that ``(_hash, _id)`` falls into, by binary search."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        text_hash, record_id = splitters[middle]
        before = (F.col("_hash") < text_hash) | (
            (F.col("_hash") == text_hash) & (F.col("_id") < record_id))
        return F.when(before, search(low, middle)).otherwise(search(middle + 1, high))
    return search(0, len(splitters))


def draw_splitters(keys: DataFrame, target: float, salt: int) -> list[Splitter]:
    """Quantile boundaries about ``target`` bytes apart, from a sample of keys.

    A record is drawn with a probability in proportion to its size, decided by
    a hash, so that a repeated task draws the same records.
    """
    step = target / SAMPLES_PER_RANGE
    draw = F.pmod(F.xxhash64("_hash", "_id", F.lit(salt)), F.lit(_UNIT)) / F.lit(float(_UNIT))
    sample = sorted((r["_range"], r["_hash"], r["_id"], max(r["size"], step)) for r in
                    keys.where(draw < F.col("size") / F.lit(step))
                        .select("_range", "_hash", "_id", "size").collect())
    splitters, held, current = [], 0.0, None
    for place, text_hash, record_id, weight in sample:
        if place != current:
            held, current = 0.0, place
        if held >= target:
            splitters.append((text_hash, record_id))
            held = 0.0
        held += weight
    return splitters


def plan_ranges(keys: DataFrame, total: int, ranges: int) -> tuple[list[Splitter], list]:
    """Splitters and the exact bytes and rows of each range they cut.

    Overfull ranges get further splitters until each is near its target or
    holds a single key.
    """
    target = max(1.0, total / ranges)
    splitters: list[Splitter] = []
    full = keys.withColumn("_range", F.lit(0))
    salt = 0
    while True:
        drawn = draw_splitters(full, target / (1 << min(salt, 3)), salt)
        splitters = sorted({*splitters, *drawn})
        placed = keys.withColumn("_range", range_of(splitters))
        sizes = {r["_range"]: r for r in placed.groupBy("_range").agg(
            F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"),
            F.max("size").alias("largest"), F.min(F.struct("_hash", "_id")).alias("low"),
            F.max(F.struct("_hash", "_id")).alias("high")).collect()}
        overfull = [k for k, r in sizes.items()
                    if r["bytes"] - r["largest"] > OVERFULL * target and r["low"] != r["high"]]
        salt += 1
        if not overfull or salt > 1 and not drawn:
            return splitters, [(sizes[k]["bytes"], sizes[k]["rows"]) if k in sizes else (0, 0)
                               for k in range(len(splitters) + 1)]
        full = placed.where(F.col("_range").isin(overfull))


def assign_shards(records: DataFrame, shards: int = SHARDS, record_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Place every record into one of ``shards`` shards of nearly equal bytes.

    A record's size is the UTF-8 length of its text plus one; a null text has
    no bytes.  Returns one row per record: its id, ``size``, ``text_crc32``
    (unsigned, of the UTF-8 bytes), ``text_hash``, ``shard`` from 0 and ``slot``,
    its gapless position within the shard.  Shards differ by at most about the size of
    one record.  Equal texts stay together unless a shard boundary falls among
    them.  Repeated rows are separate records; a null id sorts first.  Other
    columns play no part, and an empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    keys = cut_lineage(records.select(
        F.col(record_id).cast("bigint").alias("record_id"),
        (F.octet_length(body) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("_hash"),
        F.coalesce(F.col(record_id).cast("bigint"), F.lit(-(1 << 63))).alias("_id")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    splitters, ranges = plan_ranges(keys, total, shards * RANGES_PER_SHARD)

    before, rows = [], []
    held = count = 0
    for range_bytes, range_rows in ranges:
        before.append(held)
        rows.append(count)
        held, count = held + range_bytes, count + range_rows
    at = F.col("_range") + 1
    running = Window.partitionBy("_range").orderBy("_hash", "_id")
    ordered = running.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.element_at(F.array(*map(F.lit, before)).cast("array<bigint>"), at)
    first = F.element_at(F.array(*map(F.lit, rows)).cast("array<bigint>"), at)
    middle = (offset + F.coalesce(F.sum("size").over(ordered), F.lit(0)) + F.col("size") / 2)
    placed = cut_lineage(
        keys.withColumn("_range", range_of(splitters))
            .withColumn("shard", F.least(F.lit(shards - 1), F.floor(
                middle / F.lit(float(max(total, 1))) * shards)).cast("int"))
            .withColumn("_place", first + F.row_number().over(running) - 1)
            .drop("_range"))
    starts = {r["shard"]: r["start"] for r in
              placed.groupBy("shard").agg(F.min("_place").alias("start")).collect()}
    start = F.element_at(F.array(*(F.lit(starts.get(k, 0)) for k in range(shards)))
                         .cast("array<bigint>"), F.col("shard") + 1)
    return placed.select(F.col("record_id").alias(record_id), "size", "text_crc32",
                         F.col("_hash").alias("text_hash"), "shard",
                         (F.col("_place") - start).alias("slot"))


def write_shards(records: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write whole records as Parquet, one folder per shard.

    Rows are range-partitioned by shard and slot, so several tasks write each
    shard.  Records with equal id and equal text are interchangeable; each
    shard gets as many of them as it was assigned.
    """
    key = [F.col("doc_id").eqNullSafe(F.col("_doc")), F.col("text_hash") == F.col("_text")]
    numbered = Window.partitionBy("_doc", "_text").orderBy("_doc")
    places = (assign_shards(records, shards).withColumnRenamed("doc_id", "_doc")
              .withColumnRenamed("text_hash", "_text")
              .withColumn("_copy", F.row_number().over(numbered))
              .select("_doc", "_text", "_copy", "shard", "slot"))
    own = records.drop("shard", "slot").withColumn(
        "text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    own = own.withColumn("copy", F.row_number().over(
        Window.partitionBy("doc_id", "text_hash").orderBy("doc_id")))
    (own.join(places, [*key, F.col("copy") == F.col("_copy")])
        .drop("_doc", "_text", "_copy", "copy", "text_hash")
        .repartitionByRange(shards * 4, "shard", "slot").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
