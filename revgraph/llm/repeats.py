"""Removal of long byte strings that occur more than once in a corpus.

Every byte that lies in a repeated string of 200 bytes is removed, whether the other
occurrence is in another text or in the same one.  A sample of anchors covers all
strings: an anchor is a 100-byte string with the smallest hash for a while, so each
200-byte string contains one, and equal strings contain the same.  Only strings
around repeated anchors can repeat; their hashes are dealt into buckets by their
leading bits, and each bucket is sorted by one task to find the equal ones.

Texts travel in chunks.  A chunk sends every distinct hash once, however often it
occurs there, and gets one bit back for it, so a string found everywhere costs no
more than one entry per chunk.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.llm.shingles import rolling_hashes, rolling_sums
from revgraph.llm.tables import keep, read_table
from revgraph.session import scratch_path

WINDOW = 200
ANCHOR = 100
CHUNK_BYTES = 2_000_000
#: Hashes that one task sorts at a time, about.
BUCKET_HASHES = 2_000_000


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = np.concatenate([values, np.full(-len(values) % width, values[-1])])
    blocks = blocks.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).reshape(-1)
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return best(behind[:n], ahead[width - 1:width - 1 + n])


class Chunk:
    """Hashes of the 200-byte strings of some texts, and of the anchors in them."""

    def __init__(self, data: bytes, lengths: np.ndarray):
        self.data = np.frombuffer(data, np.uint8)
        self.ends = np.cumsum(lengths)
        self.sums = rolling_sums(self.data)
        span = WINDOW - ANCHOR + 1
        hashes = rolling_hashes(*self.sums, ANCHOR)
        self.least = sliding(hashes, span, np.minimum)
        # A string that reaches from one text into the next does not count.
        self.whole = np.ones(len(self.least), bool)
        for end in self.ends[:-1]:
            self.whole[max(0, end - WINDOW + 1):end] = False
        edge = np.zeros(span - 1, np.uint64)
        around = np.concatenate([edge, np.where(self.whole, self.least, 0), edge])
        chosen = sliding(around, span, np.maximum)[:len(hashes)] if len(self.least) else hashes[:0]
        self.anchors = hashes[:len(chosen)][chosen == hashes[:len(chosen)]]

    def windows(self, repeated_anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the strings whose anchor occurs more than once."""
        if not len(repeated_anchors) or not len(self.least):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.searchsorted(repeated_anchors, self.least).clip(max=len(repeated_anchors) - 1)
        places = np.flatnonzero(self.whole & (repeated_anchors[at] == self.least))
        return places, rolling_hashes(*self.sums, WINDOW)[places]


def repeated(values: np.ndarray, flags: list[bytes] | None) -> np.ndarray:
    """The values that occur twice here, or elsewhere according to the flags, sorted."""
    distinct, counts = np.unique(values, return_counts=True)
    here = counts > 1
    if flags:
        # One string of bits per bucket, in the order of the values.
        bits = [np.unpackbits(np.frombuffer(f[4:], np.uint8),
                              count=int.from_bytes(f[:4], "little")) for f in flags]
        here |= np.concatenate(bits).astype(bool)
    return distinct[here]


def bucket_rows(chunk: str, values: np.ndarray, bits: int) -> list[dict]:
    distinct = np.unique(values)
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    cuts = np.concatenate(([0], np.searchsorted(distinct, edges), [len(distinct)]))
    return [{"chunk": chunk, "bucket": k, "hashes": distinct[a:b].tobytes()}
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]


def mark_shared(bucket: pd.DataFrame) -> pd.DataFrame:
    """For each chunk's hashes in a bucket, one bit: whether another chunk has it."""
    parts = [np.frombuffer(h, np.uint64) for h in bucket["hashes"]]
    values = np.concatenate(parts)
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    shared = np.zeros(len(values), bool)
    shared[order] = np.r_[False, same] | np.r_[same, False]
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    flags = [len(f).to_bytes(4, "little") + np.packbits(f).tobytes()
             for f in np.split(shared, cuts)]
    return pd.DataFrame({"chunk": bucket["chunk"], "bucket": bucket["bucket"], "flags": flags})


def shared_flags(rows: DataFrame, name: str) -> DataFrame:
    """Per chunk, the flags of its buckets in order."""
    marked = rows.groupBy("bucket").applyInPandas(
        mark_shared, "chunk string, bucket int, flags binary")
    return keep(marked.groupBy("chunk").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("bucket", "flags"))), lambda x: x["flags"])
        .alias(name)), name)


def pack_texts(texts: DataFrame) -> DataFrame:
    """Chunks of whole texts: ``chunk``, ``keys``, ``lengths`` and ``data``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, parts, held = [], [], 0

        def chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "chunk": pa.array([os.urandom(12).hex()]), "keys": pa.array([keys]),
                "lengths": pa.array([[len(p) for p in parts]], pa.list_(pa.int64())),
                "data": pa.array([b"".join(parts)], pa.binary())})

        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                keys.append(key)
                parts.append(text.encode())
                held += len(parts[-1])
                if held >= CHUNK_BYTES:
                    yield chunk()
                    keys, parts, held = [], [], 0
        if keys:
            yield chunk()

    return texts.mapInArrow(
        pack, "chunk string, keys array<string>, lengths array<bigint>, data binary")


def removed_spans(chunks: DataFrame, anchor_flags: DataFrame, bits: int) -> DataFrame:
    """What is left of each text: its key, sizes, spans removed and the hash of the rest."""
    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row["data"], row["lengths"])
                _, hashes = chunk.windows(repeated(chunk.anchors, row["anchor_flags"]))
                if found := bucket_rows(row["chunk"], hashes, bits):
                    yield pa.RecordBatch.from_pylist(found, _ROWS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row["data"], row["lengths"])
                places, hashes = chunk.windows(repeated(chunk.anchors, row["anchor_flags"]))
                places = places[np.isin(hashes, repeated(hashes, row["window_flags"]))]
                depth = np.zeros(len(chunk.data) + 1, np.int32)
                depth[places] += 1
                depth[places + WINDOW] -= 1
                gone = np.cumsum(depth)[:-1] > 0
                found, start = [], 0
                for key, end in zip(row["keys"], chunk.ends):
                    own = gone[start:end]
                    rest = chunk.data[start:end][~own].tobytes()
                    found.append({
                        "key": key, "n_removed": int(own.sum()),
                        "n_spans": int((own & ~np.r_[False, own[:-1]]).sum()) if len(own) else 0,
                        "kept_sha256": hashlib.sha256(rest).hexdigest()})
                    start = end
                yield pa.RecordBatch.from_pylist(found, _RESULT)

    known = chunks.join(anchor_flags, "chunk", "left")
    windows = shared_flags(known.select("chunk", "lengths", "data", "anchor_flags").mapInArrow(
        publish, "chunk string, bucket int, hashes binary"), "window_flags")
    return (known.join(windows, "chunk", "left")
            .select("keys", "lengths", "data", "anchor_flags", "window_flags")
            .mapInArrow(cut, "key string, n_removed bigint, n_spans bigint, kept_sha256 string"))


_ROWS = pa.schema({"chunk": pa.string(), "bucket": pa.int32(), "hashes": pa.binary()})
_RESULT = pa.schema({"key": pa.string(), "n_removed": pa.int64(), "n_spans": pa.int64(),
                     "kept_sha256": pa.string()})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """How much of every text remains without its repeated strings.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` of the UTF-8 text,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` of what is left.
    A null text counts as empty.  Texts of under 200 bytes keep everything; a longer
    text that occurs twice loses everything.  Repeated and null ids stay separate
    rows, and extra columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    listed = keep(texts.select("doc_id", F.md5(F.col("text").cast("binary")).alias("key"),
                               F.octet_length("text").cast("bigint").alias("n_bytes"),
                               F.when(F.octet_length("text") < WINDOW, F.sha2(
                                   F.col("text").cast("binary"), 256)).alias("short")), "texts")
    copies = listed.groupBy("key").agg(F.count(F.lit(1)).alias("copies"),
                                       F.min("doc_id").alias("first"))
    # One copy of each text is enough to compare; a text left in twice does no harm.
    spare = keep(listed.join(copies.where("copies > 1"), "key").where("doc_id != first")
                 .select("doc_id").distinct(), "spare-copies")
    single = listed.groupBy("doc_id").count().where("count > 1").select("doc_id")
    spare = spare.join(single, "doc_id", "left_anti")
    long = (texts.where(F.octet_length("text") >= WINDOW).join(spare, "doc_id", "left_anti")
            .select(F.md5(F.col("text").cast("binary")).alias("key"), "text"))

    # The chunks are bucketed, so that joining their flags to them moves no text.
    name = f"text_chunks_{os.urandom(6).hex()}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (pack_texts(long).write.bucketBy(parts, "chunk").option("compression", "zstd")
     .option("path", scratch_path(spark, "text-chunks")).saveAsTable(name))
    chunks = spark.table(name)
    size = listed.agg(F.sum("n_bytes")).first()[0] or 0
    bits = max(3, min(20, int(size / 6 / BUCKET_HASHES).bit_length()))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = bucket_rows(row["chunk"], Chunk(row["data"], row["lengths"]).anchors, bits)
                if found:
                    yield pa.RecordBatch.from_pylist(found, _ROWS)

    flags = shared_flags(chunks.select("chunk", "lengths", "data").mapInArrow(
        anchors, "chunk string, bucket int, hashes binary"), "anchor_flags")
    cut = keep(removed_spans(chunks, flags, bits).dropDuplicates(["key"]), "cut-texts")
    spark.sql(f"DROP TABLE {name}")

    empty = hashlib.sha256(b"").hexdigest()
    several = F.col("copies") > 1
    return (listed.join(copies.select("key", "copies"), "key").join(cut, "key", "left").select(
        "doc_id", "n_bytes",
        F.when(F.col("n_bytes") < WINDOW, 0).when(several, F.col("n_bytes"))
        .otherwise(F.col("n_removed")).cast("bigint").alias("n_removed"),
        F.when(F.col("n_bytes") < WINDOW, 0).when(several, 1)
        .otherwise(F.col("n_spans")).cast("bigint").alias("n_spans"),
        F.when(F.col("n_bytes") < WINDOW, F.col("short")).when(several, empty)
        .otherwise(F.col("kept_sha256")).alias("kept_sha256")))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without strings that occur elsewhere, too."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
