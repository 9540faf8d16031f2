"""A manifest of a dataset as a tree of digests, with a proof for every row.

Rows are leaves.  Those of one group are hashed sixteen at a time up to the group's
subroot, and the subroots likewise up to one root.  What is stored is addressed by
content: one record per node, from its digest to the digests of its children.

Proofs come from going down these records.  Each request starts at the root and picks
one child a level, by the digits of its rank; the children that it leaves behind are its
siblings.  Requests below the same node go down as one until their digits differ, so the
upper levels cost little.  Read backwards, from the leaf to the root, the siblings prove
that the leaf belongs to the dataset.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.llm.tables import keep, read_table
from revgraph.operators.sequence import global_row_number

FANOUT = 16
_PATH = "array<struct<digit: int, siblings: array<string>>>"


@dataclass
class Manifest:
    """``records`` (digest, children), ``groups`` (group, tree, levels, digest) and the root.

    ``leaves`` holds every ``row`` with the number of its group's tree and its rank there;
    ``depth`` is the number of levels from the subroots to the root.  A dataset without rows
    has no root.
    """

    root: str | None
    depth: int
    records: DataFrame
    groups: DataFrame
    leaves: DataFrame


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: ``-`` for a null, else the value after its length in bytes."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joint_digest(digests: Column) -> Column:
    """SHA-256 of a list of digests, as hexadecimal text without anything between."""
    return F.sha2(F.array_join(digests, ""), 256)


def levels_above(n: int) -> int:
    """How often ``n`` nodes are hashed together until one is left."""
    levels = 0
    while n > 1:
        n, levels = -(-n // FANOUT), levels + 1
    return levels


def _parent(rank: str = "rank") -> Column:
    return F.floor(F.col(rank) / FANOUT).cast("bigint")


def _levels(size: Column, depth: int) -> Column:
    """``levels_above`` as a column, for sizes that need at most ``depth`` levels."""
    return reduce(lambda n, k: n + (size > FANOUT ** k).cast("int"), range(depth), F.lit(0))


def _grow(nodes: DataFrame, depth: int) -> tuple[DataFrame, list[DataFrame]]:
    """Hash the ``nodes`` (tree, levels, rank, digest) of every tree up to its top."""
    tops, records = [nodes.where("levels = 0")], []
    for level in range(1, depth + 1):
        below = F.sort_array(F.collect_list(F.struct("rank", "digest")))
        joined = (nodes.where(F.col("levels") >= level).groupBy("tree", "levels", _parent().alias("up"))
                  .agg(F.transform(below, lambda c: c["digest"]).alias("children")))
        nodes = keep(joined.select("tree", "levels", F.col("up").alias("rank"), "children",
                                   joint_digest(F.col("children")).alias("digest")), "tree-level")
        records.append(nodes.select("digest", "children"))
        tops.append(nodes.where(F.col("levels") == level))
    return reduce(DataFrame.unionByName,
                  [t.select("tree", "levels", "digest") for t in tops]), records


def build_manifest(rows: DataFrame, group: str, order: list[str], digest: str) -> Manifest:
    """The tree over ``rows``, whose leaves are the digests in column ``digest``.

    Groups come in the order of their names, nulls first, and a group's rows in the order
    of the ``order`` columns, then of their digests; repeated rows are leaves of their own.
    The manifest's leaves hold each row whole, as a struct ``row``.
    """
    spark = rows.sparkSession
    rows = keep(rows.select(F.struct("*").alias("row"), F.col(group).alias("group"),
                            F.col(digest).alias("digest")), "leaves")
    placed = keep(global_row_number(rows, [F.col("group"), *[F.col(f"row.{c}") for c in order],
                                           F.col("digest")], "place"), "placed-leaves")
    sizes = placed.groupBy("group").agg(F.min("place").alias("start"), F.count("*").alias("size"))
    groups = keep(global_row_number(sizes, [F.col("group")], "tree"), "groups")
    count, largest = groups.agg(F.count("*"), F.max("size")).first()
    depth, top_depth = levels_above(largest or 0), levels_above(count)
    groups = groups.select("group", "tree", "start", _levels(F.col("size"), depth).alias("levels"))
    leaves = keep(placed.join(groups.withColumnRenamed("group", "name"),
                              F.col("group").eqNullSafe(F.col("name")))
                  .select("row", "digest", "tree", "levels",
                          (F.col("place") - F.col("start")).alias("rank")), "ranked-leaves")

    subroots, records = _grow(leaves.drop("row"), depth)
    subroots = keep(subroots, "subroots")
    tops, upper = _grow(subroots.select(F.lit(0).alias("tree"), F.lit(top_depth).alias("levels"),
                                        F.col("tree").alias("rank"), "digest"), top_depth)
    top = tops.first()
    empty = spark.createDataFrame([], "digest string, children array<string>")
    # Equal nodes have equal digests and need one record.
    stored = keep(reduce(DataFrame.unionByName, records + upper, empty)
                  .dropDuplicates(["digest"]), "manifest")
    return Manifest(top and top["digest"], top_depth, stored,
                    groups.drop("start", "levels").join(subroots, "tree"), leaves)


def _descend(starts: DataFrame, requests: DataFrame, records: DataFrame, depth: int) -> DataFrame:
    """Take ``requests`` (tree, levels, rank, ...) from the tops of their trees to their leaves.

    ``starts`` holds each tree's ``top`` and the ``path`` that led there.  Adds both to the
    requests, with the levels gone through appended to the path.
    """
    # The nodes that the requests pass, level by level above the leaves.
    passed = [requests]
    for level in range(1, depth):
        passed.append(passed[-1].where(F.col("levels") > level)
                      .select("tree", "levels", _parent().alias("rank")).distinct())

    def entering(level: int) -> DataFrame:
        return starts.where(F.col("levels") == level).select(
            "tree", F.lit(0).cast("bigint").alias("up"), F.col("top").alias("digest"), "top", "path")

    at = entering(depth)
    for level in reversed(range(depth)):
        digit = (F.col("rank") % FANOUT).cast("int")
        others = F.filter("children", lambda c, k: k != digit)
        wanted = passed[level].where(F.col("levels") > level).withColumn("up", _parent())
        found = (at.join(records, "digest").drop("digest").join(wanted, ["tree", "up"])
                 .withColumn("path", F.concat("path", F.array(F.struct(
                     digit.alias("digit"), others.alias("siblings"))).cast(_PATH))))
        if level:
            at = (found.select("tree", F.col("rank").alias("up"),
                               F.get("children", digit).alias("digest"), "top", "path")
                  .unionByName(entering(level)))
    lone = requests.where("levels = 0").join(entering(0).drop("up", "digest"), "tree")
    if not depth:
        return lone
    return found.select(lone.columns).unionByName(lone)


def prove(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Add to ``leaves``, rows of the manifest's leaves, their ``subroot`` and ``proof``.

    A proof lists, from the leaf's level to the root's, the leaf's place among its siblings
    (``digit``) and the siblings' digests.
    """
    groups = manifest.groups.select(F.lit(0).alias("tree"), F.lit(manifest.depth).alias("levels"),
                                    F.col("tree").alias("rank"), F.col("levels").alias("below"),
                                    F.col("digest").alias("subroot"))
    root = manifest.groups.sparkSession.range(1).select(
        F.lit(0).alias("tree"), F.lit(manifest.depth).alias("levels"),
        F.lit(manifest.root).alias("top"), F.array().cast(_PATH).alias("path"))
    starts = keep(_descend(root, groups, manifest.records, manifest.depth).select(
        F.col("rank").alias("tree"), F.col("below").alias("levels"), F.col("subroot").alias("top"),
        "path"), "group-paths")
    depth = starts.agg(F.max("levels")).first()[0] or 0
    found = _descend(starts, leaves.drop("digest"), manifest.records, depth)
    return (found.withColumn("proof", F.reverse("path")).withColumnRenamed("top", "subroot")
            .drop("path", "tree", "levels", "rank"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    def up(digest: Column, level: Column) -> Column:
        siblings, digit = level["siblings"], level["digit"]
        before = F.slice(siblings, F.lit(1), digit)
        after = F.slice(siblings, digit + 1, F.size(siblings))
        return joint_digest(F.concat(before, F.array(digest), after))
    return F.aggregate(proof, leaf, up)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf, proof digest and check against the manifest of all documents.

    To show that changes are noticed, the check of every fifth document (by the checksum of
    its id) sees its text with capitals made small: it fails if there were any.  Nulls count
    as values of their own; a document without an id is checked as it is.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))

    def leaf(text: Column) -> Column:
        return record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", leaf(F.col("text")).alias("leaf"),
        F.when(changed, leaf(F.translate("text", capitals, capitals.lower()))).alias("seen"))
    manifest = build_manifest(rows, "source", ["doc_id"], "leaf")
    siblings = F.flatten(F.transform("proof", lambda level: level["siblings"]))
    return (prove(manifest, manifest.leaves)
            .select("row.doc_id", "row.leaf", "subroot", F.lit(manifest.root).alias("root"),
                    joint_digest(siblings).alias("proof_sha256"),
                    fold(F.coalesce("row.seen", "row.leaf"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
