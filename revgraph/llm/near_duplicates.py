"""Near-duplicate documents by an exact Jaccard join on five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least 0.8.  The join filters by prefixes with several matches: shingles have
one global order, rare ones first, and a document with ``n`` shingles that needs
``t`` of them in common with a partner publishes its first ``n - t + m``.  Linked
documents then share at least ``m`` published shingles, for the smaller ``m`` of
the two.  Every document picks its own ``m``: the more candidates its prefix is
expected to bring up, the longer the prefix and the more matches it demands.

Documents with equal shingle sets form one class and take part once.  Common
shingles (those of a widely copied passage) end up in a prefix only if almost all
of a document consists of them.  Members of such a crowd are compared with
one leader per shingle; only those that do not link to it are compared with the
others.  Candidates are verified on their whole shingle sets, and links are
gathered into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.llm.shingles import mix, shingle_sets
from revgraph.llm.tables import keep, read_table, small_batches
from revgraph.operators.network import connected_components

#: A shingle is common from this many documents on, or from where at most so many are common.
COMMON_FROM, MOST_COMMON = 8, 2_000_000
CHUNK_CHARS = 1_000_000
GROUP_TOKENS = 1 << 22
STRAY_BLOCK, MEMBER_BLOCK, BLOCK_SHINGLES = 512, 2048, 4096


def needed_overlap(n: int) -> int:
    """Shingles that a set of ``n`` must share with any partner: 80 percent, rounded up."""
    return -(-4 * n // 5)


def set_id(shingles: np.ndarray) -> int:
    """64-bit identity of a shingle set."""
    total = np.add.reduce(mix(shingles), dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.atleast_1d(total)).view(np.int64)[0])


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts in lists of bounded length; columns are (id, text)."""
    ids, texts, held = [], [], 0
    for batch in small_batches(batches, "text", CHUNK_CHARS):
        for one, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids.append(one)
            texts.append(text)
            held += len(text or "")
            if held >= CHUNK_CHARS:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def cut_by_bucket(tokens: np.ndarray, bits: int) -> np.ndarray:
    """Bounds of the buckets (leading ``bits``) in sorted tokens."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate(([0], np.searchsorted(tokens, edges), [len(tokens)]))


def common_shingles(docs: DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Common shingles (their leading ``32 + bits`` bits) and their numbers of documents.

    Counts all shingles of all documents.  A task adds up its own counts first, so
    a shingle found everywhere costs one entry per chunk of text.
    """
    shift = np.uint64(32 - bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, texts in text_chunks(batches):
            parts = []
            for one in shingle_sets(texts):
                if len(one) and (own := set_id(one)) not in seen:
                    seen.add(own)
                    parts.append(one)
            if not parts:
                continue
            tokens, counts = np.unique(np.concatenate(parts), return_counts=True)
            cuts = cut_by_bucket(tokens, bits)
            short = (tokens >> shift).astype(np.uint32)
            spans = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array([k for k, _, _ in spans], pa.int32()),
                "tokens": pa.array([short[a:b].tobytes() for _, a, b in spans], pa.binary()),
                "counts": pa.array([counts[a:b].astype(np.uint16).tobytes()
                                    for _, a, b in spans], pa.binary())})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        tokens = np.frombuffer(b"".join(group["tokens"]), np.uint32)
        counts = np.frombuffer(b"".join(group["counts"]), np.uint16)
        order = np.argsort(tokens, kind="stable")
        tokens, counts = tokens[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
        total = np.add.reduceat(counts, first)
        often = total >= COMMON_FROM
        return pd.DataFrame({"bucket": group["bucket"].iloc[0],
                             "token": tokens[first][often].astype(np.int64),
                             "n": total[often]})

    counted = keep(docs.mapInArrow(count, "bucket int, tokens binary, counts binary")
                   .groupBy("bucket").applyInPandas(add, "bucket int, token bigint, n bigint"),
                   "common-shingles")
    # At most total / n shingles occur n times, which bounds what is collected.
    total = counted.agg(F.sum("n")).first()[0] or 0
    rows = counted.where(F.col("n") > total // MOST_COMMON).toPandas()
    ids = (rows["bucket"].to_numpy(np.uint64) << np.uint64(32)) | rows["token"].to_numpy(np.uint64)
    order = np.argsort(ids)
    return ids[order], rows["n"].to_numpy(np.int64)[order]


class PrefixRule:
    """The global order of shingles, and each document's prefix in it."""

    def __init__(self, common: np.ndarray, counts: np.ndarray, bits: int):
        self.common, self.counts, self.shift = common, counts, np.uint64(32 - bits)

    def __call__(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Rare and common shingles of the prefix, and the matches needed among the rare."""
        n = len(shingles)
        short = shingles >> self.shift
        at = np.searchsorted(self.common, short)
        is_common = np.zeros(n, bool)
        inside = at < len(self.common)
        is_common[inside] = self.common[at[inside]] == short[inside]
        rare = shingles[~is_common]
        overlap = needed_overlap(n)
        matches = min(overlap, 1 + n // 32)
        length = n - overlap + matches
        if len(rare) >= length:
            return rare[:length], rare[:0], matches
        counts = self.counts[at[is_common]]
        often = shingles[is_common][np.argsort(counts, kind="stable")]
        cost = np.sort(counts)[:length - len(rare)].sum()
        matches = min(overlap, matches + int(np.log2(1 + cost)))
        often = often[:n - overlap + matches - len(rare)]
        return rare, often, matches - len(often)


def describe(docs: DataFrame, rule: PrefixRule) -> DataFrame:
    """Each document's set (``set_id``, ``n_shingles``) and the common part of its prefix."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches):
            found = shingle_sets(texts)
            prefixes = [rule(one) if len(one) else None for one in found]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()),
                "set_id": pa.array([set_id(one) for one in found], pa.int64()),
                "n_shingles": pa.array([len(one) for one in found], pa.int64()),
                "needed": pa.array([p and p[2] for p in prefixes], pa.int32()),
                "common": pa.array([p[1].view(np.int64) if p else [] for p in prefixes],
                                   pa.list_(pa.int64()))})
    return docs.mapInArrow(
        sets, "doc_id bigint, set_id bigint, n_shingles bigint, needed int, common array<bigint>")


_POSTING = np.dtype([("token", "u4"), ("set", "i8"), ("n", "u4"), ("needed", "i2")])


def rare_candidates(docs: DataFrame, rule: PrefixRule, bits: int) -> DataFrame:
    """Pairs of sets that share enough rare shingles of their prefixes."""
    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, texts in text_chunks(batches):
            tokens, owners = [], []
            for one in shingle_sets(texts):
                if len(one) and (own := set_id(one)) not in seen:
                    seen.add(own)
                    rare, _, needed = rule(one)
                    tokens.append(rare)
                    owners.append((own, len(one), max(-1, min(needed, 32000)), len(rare)))
            if not tokens:
                continue
            token = np.concatenate(tokens)
            rows = np.zeros(len(token), _POSTING)
            repeats = [o[3] for o in owners]
            for k, name in enumerate(("set", "n", "needed")):
                rows[name] = np.repeat(np.array([o[k] for o in owners], np.int64), repeats)
            rows["token"] = token >> rule.shift
            order = np.argsort(token, kind="stable")
            rows, cuts = rows[order], cut_by_bucket(token[order], bits)
            spans = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array([k for k, _, _ in spans], pa.int32()),
                "postings": pa.array([rows[a:b].tobytes() for _, a, b in spans], pa.binary())})

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        rows = np.frombuffer(b"".join(group["postings"]), _POSTING)
        rows = rows[np.lexsort((rows["set"], rows["token"]))]
        same = rows["token"][1:] == rows["token"][:-1]
        again = np.r_[False, same & (rows["set"][1:] == rows["set"][:-1])]
        rows = rows[~again]
        pairs = []
        left = np.arange(len(rows) - 1)
        step = 1
        while len(left):
            left = left[left + step < len(rows)]
            left = left[rows["token"][left] == rows["token"][left + step]]
            a, b = rows[left], rows[left + step]
            fit = 5 * np.minimum(a["n"], b["n"]).astype(np.int64) >= 4 * np.maximum(a["n"], b["n"])
            pairs.append(np.column_stack([a["set"][fit], b["set"][fit], np.maximum(
                1, np.minimum(a["needed"], b["needed"])[fit]).astype(np.int64)]))
            step += 1
        found = pd.DataFrame(np.concatenate(pairs) if pairs else np.zeros((0, 3), np.int64),
                             columns=["a", "b", "needed"])
        return found.groupby(["a", "b", "needed"], as_index=False).size()

    return (docs.mapInArrow(publish, "bucket int, postings binary").groupBy("bucket")
            .applyInPandas(meet, "a bigint, b bigint, needed bigint, size bigint")
            .groupBy("a", "b").agg(F.sum("size").alias("shared"), F.min("needed").alias("needed"))
            .where("shared >= needed").select("a", "b"))


def whole_sets(wanted: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The packed shingles of the sets in ``wanted``, each computed from a document that has it."""
    owners = keep(sets.join(wanted.distinct(), "set_id").select("owner"), "set-owners")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_chunks(batches):
            found = shingle_sets(texts)
            yield pa.RecordBatch.from_pydict({
                "set_id": pa.array([set_id(one) for one in found], pa.int64()),
                "shingles": pa.array([one.tobytes() for one in found], pa.binary())})

    # A set held only by documents without an id has no id for an owner.
    texts = (docs.join(owners.distinct(), docs["doc_id"].eqNullSafe(owners["owner"]), "left_semi")
             .select("doc_id", "text"))
    return keep(texts.mapInArrow(whole, "set_id bigint, shingles binary")
                .dropDuplicates(["set_id"]).join(sets.drop("owner"), "set_id"), "whole-sets")


def verify(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs whose whole shingle sets have a similarity of at least 0.8."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for n_a, n_b, one, two in zip(*(c.to_pylist() for c in batch.columns[2:])):
                both = np.frombuffer(one + two, np.uint64).copy()
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= 80 * (n_a + n_b - shared))
            kept = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(kept),
                                              batch.column(1).filter(kept)], names=["src", "dst"])

    one = known.select(F.col("set_id").alias("a"), F.col("n_shingles").alias("n_a"),
                       F.col("shingles").alias("left"))
    two = known.select(F.col("set_id").alias("b"), F.col("n_shingles").alias("n_b"),
                       F.col("shingles").alias("right"))
    return (pairs.join(one, "a").join(two, "b").select("a", "b", "n_a", "n_b", "left", "right")
            .mapInArrow(compare, "src bigint, dst bigint"))


def compare_blocks(strays: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """Links between two blocks of a crowd, from counts of shared shingles."""
    if strays.empty or members.empty:
        return pd.DataFrame({"src": [], "dst": []}, dtype=np.int64)

    def flat(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        sets = [np.frombuffer(packed, np.uint64) for packed in block["shingles"]]
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])

    (left, row), (right, column) = flat(strays), flat(members)
    both = np.intersect1d(left, right)
    shared = np.zeros((len(strays), len(members)), np.float32)
    for k in range(0, len(both), BLOCK_SHINGLES):
        part = both[k:k + BLOCK_SHINGLES]
        has = []
        for values, owner, n in ((left, row, len(strays)), (right, column, len(members))):
            at = np.searchsorted(part, values).clip(max=len(part) - 1)
            met = part[at] == values
            grid = np.zeros((n, len(part)), np.float32)
            grid[owner[met], at[met]] = 1
            has.append(grid)
        shared += has[0] @ has[1].T
    sizes = (strays["n_shingles"].to_numpy()[:, None] + members["n_shingles"].to_numpy())
    linked = 100 * shared >= 80 * (sizes - shared)
    linked &= strays["component"].to_numpy()[:, None] != members["component"].to_numpy()
    a, b = np.nonzero(linked)
    return pd.DataFrame({"src": strays["set_id"].to_numpy()[a],
                         "dst": members["set_id"].to_numpy()[b]})


def crowd_links(crowds: DataFrame, known: DataFrame) -> DataFrame:
    """Links of the sets that are apart from their crowd's leader to all others in it.

    ``crowds``: ``leader``, ``set_id``, ``component`` and ``stray``.  A crowd is dealt into
    blocks, and a task compares two of them; only links leave it.
    """
    sizes = crowds.groupBy("leader").agg(
        F.ceil(F.count_if("stray") / STRAY_BLOCK).alias("of_strays"),
        F.ceil(F.count(F.lit(1)) / MEMBER_BLOCK).alias("of_members")).where("of_strays > 0")
    rows = crowds.join(sizes, "leader").join(known, "set_id")
    own = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    columns = ["leader", "set_id", "component", "n_shingles", "shingles"]
    strays = rows.where("stray").select(*columns, own("of_strays").alias("s"),
                                        each("of_members").alias("m"))
    members = rows.select(*columns, own("of_members").alias("m"), each("of_strays").alias("s"))
    key = ["leader", "s", "m"]
    return strays.toDF(*strays.columns).groupBy(*key).cogroup(members.groupBy(*key)).applyInPandas(
        compare_blocks, "src bigint, dst bigint")


def similar_size(a: str, b: str):
    return 5 * F.least(a, b) >= 4 * F.greatest(a, b)


def crowd_leaders(common: DataFrame, *columns: str) -> DataFrame:
    """The set with the fewest rare shingles in its prefix, for every common shingle.

    Copies with many changes each differ from one another more than from the text
    that they come from, which has no shingle of its own.
    """
    rare = F.col("n_shingles") - F.ceil(F.col("n_shingles") * 4 / 5) + F.col("needed")
    return common.groupBy("token").agg(
        F.min(F.struct(rare.alias("rare"), "set_id", *columns)).alias("leader"))


def crowd_candidates(common: DataFrame) -> DataFrame:
    """Pairs of each set with the leader of every common shingle in its prefix."""
    return (common.join(crowd_leaders(common, "n_shingles"), "token")
            .where(F.col("set_id") != F.col("leader.set_id"))
            .where(similar_size("n_shingles", "leader.n_shingles"))
            .select(F.col("leader.set_id").alias("a"), F.col("set_id").alias("b")).distinct())


def component_of(edges: DataFrame) -> DataFrame:
    return keep(connected_components(edges).select(F.col("vertex").alias("set_id"), "component"),
                "components")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every document's group of near duplicates.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set) and ``component_id``, the smallest id that links of at least 0.8 reach.
    Words are parted by ASCII white space, and A to Z count as small letters.
    Fewer than five words make one shingle; a null, empty or blank text has none and
    links with nothing.  Repeated ids stay separate rows, and a null id never
    names a group unless the group has no other.  Extra columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    # There is about one shingle per six characters.
    bits = max(3, min(24, int(chars / 6 / GROUP_TOKENS).bit_length()))
    rule = PrefixRule(*common_shingles(docs, bits), bits)
    described = keep(describe(docs, rule), "shingle-sets")
    sets = described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("owner"), F.first("n_shingles").alias("n_shingles"))
    common = keep(
        described.where(F.size("common") > 0).dropDuplicates(["set_id"])
        .select("set_id", "n_shingles", "needed", F.explode("common").alias("token")), "crowds")
    pairs = keep(rare_candidates(docs, rule, bits).union(crowd_candidates(common)).distinct(),
                 "candidate-pairs")
    in_pairs = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
    known = whole_sets(in_pairs.union(common.select("set_id")), docs, sets)
    edges = keep(verify(pairs, known), "links")
    components = component_of(edges)

    # Sets that meet in common shingles alone and are apart from their leader.
    placed = (common.join(components, "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    crowds = keep(
        placed.join(crowd_leaders(placed, "component"), "token")
        .groupBy(F.col("leader.set_id").alias("leader"), "set_id", "component")
        .agg(F.first(F.col("component") != F.col("leader.component")).alias("stray")),
        "crowd-members")
    more = keep(crowd_links(crowds, known), "crowd-links")
    if not more.isEmpty():
        components = component_of(edges.union(more))

    owned = sets.join(components, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    names = owned.groupBy("component").agg(F.min("owner").alias("component_id"))
    named = keep(owned.join(names, "component").select("set_id", "component_id"), "groups")
    return (described.join(named, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
