"""One summary row per page, kept up to date as revisions land.

A folder of state holds narrow tables, without texts, laid out so that an update reads and
replaces only what it touches:

* ``landed``: under which pages each revision has landed, and when first, by revision id;
* ``shared``: revisions that landed under several pages, with the one that keeps them;
* ``copies``: the earliest copy of each revision of a page, by page;
* ``pages``: the summary rows, by page.

Every step merges new rows into what is there, so repeating an update after a stop changes
nothing, however far it had come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from revgraph.operators import landing as land
from revgraph.operators.profiling import page_history_stats
from revgraph.schemas import RAW_REVISIONS
from revgraph.session import write_step
from revgraph.sinks.buckets import hash_bucket, id_block, read_buckets, write_buckets

COPY_COLUMNS = ["page_id", "page_title", "rev_id", "parent_id", "iso_ts", "user_name", "raw_user_id",
                "anon", "userhidden", "size", "landed_at"]
COPIES = StructType([RAW_REVISIONS[c] for c in COPY_COLUMNS])
LANDED = StructType([RAW_REVISIONS[c] for c in ("rev_id", "page_id", "landed_at")])
SHARED = StructType([RAW_REVISIONS[c] for c in ("rev_id", "page_id")])
PAGES = StructType().add("page_id", LongType()).add("page_title", StringType())
for _name in ("n_revisions", "n_editors", "n_anon", "n_hidden"):
    PAGES.add(_name, LongType())
for _name in ("first_ts", "last_ts"):
    PAGES.add(_name, TimestampType())
for _name in ("min_size", "max_size"):
    PAGES.add(_name, LongType())


def _merge(spark: SparkSession, path: str, schema: StructType, by: str, new: DataFrame, reduce
           ) -> DataFrame:
    """Merge ``new`` rows into the buckets that they touch; returns those buckets whole."""
    bucket = id_block(by) if by == "rev_id" else hash_bucket(by)
    held = read_buckets(spark, path, schema, bucket, new)
    merged = write_step(reduce(held.unionByName(new.select(schema.names))))
    write_buckets(merged, path, bucket, [by])
    return merged


def _earliest_copies(copies: DataFrame) -> DataFrame:
    """One copy per page and revision, chosen as :func:`land.revision_landing` does."""
    order = F.struct((-F.unix_micros("landed_at")).alias("_arrival"), *COPY_COLUMNS)
    best = copies.groupBy("page_id", "rev_id").agg(F.max(order).alias("best"))
    return best.select(*[F.col(f"best.{c}") for c in COPY_COLUMNS])


def update(new: DataFrame, state: str) -> None:
    """Take ``new`` landed rows (``COPY_COLUMNS``) into the tables under ``state``."""
    spark = new.sparkSession
    new = write_step(new.select(COPY_COLUMNS))
    if new.isEmpty():
        return
    landed = _merge(spark, f"{state}/landed", LANDED, "rev_id", new.select(LANDED.names), lambda rows: (
        rows.groupBy("rev_id", "page_id").agg(F.min("landed_at").alias("landed_at"))))
    # Of copies under several pages the earliest counts, then the one with the greatest page id.
    first = F.max_by("page_id", F.struct(-F.unix_micros("landed_at"), "page_id"))
    kept_by = (landed.groupBy("rev_id").agg(first.alias("page_id"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").select(SHARED.names))
    write_buckets(kept_by, f"{state}/shared", id_block("rev_id"), ["rev_id"])

    copies = _merge(spark, f"{state}/copies", COPIES, "page_id", new, _earliest_copies)
    # Another page may lose a revision to a copy that has come in now.
    lost = landed.join(new.select("rev_id").distinct(), "rev_id", "left_semi").select("page_id").distinct()
    lost = lost.join(copies.select("page_id").distinct(), "page_id", "left_anti")
    touched = copies.select("page_id").distinct().unionByName(lost)
    rows = read_buckets(spark, f"{state}/copies", COPIES, hash_bucket("page_id"), touched)
    shared = read_buckets(spark, f"{state}/shared", SHARED, id_block("rev_id")).toDF("_rev", "_page")
    own = (rows.join(shared, rows["rev_id"] == shared["_rev"], "left")
           .where("_page IS NULL OR _page = page_id"))
    cleaned = land.resolve_editors(land.normalize_revisions(own.select(
        "*", F.col("anon").isNotNull().alias("is_anon"),
        F.col("userhidden").isNotNull().alias("is_hidden"))))
    # A page that has lost all its revisions keeps a row with none, so that its bucket is replaced.
    stats = rows.select("page_id").distinct().join(page_history_stats(cleaned), "page_id", "left")
    write_buckets(stats.fillna(0, ["n_revisions"]).select(PAGES.names), f"{state}/pages",
                  hash_bucket("page_id"), ["page_id"])


def read(spark: SparkSession, state: str) -> DataFrame:
    """The summary rows of all pages that have revisions."""
    return read_buckets(spark, f"{state}/pages", PAGES, hash_bucket("page_id")).where("n_revisions > 0")
