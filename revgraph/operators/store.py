"""The revision store: which landed revisions it holds, lacks or holds twice.

Every comparison works on distinct ``(page_id, rev_id)`` keys and reads no text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORE_KEY = ("page_id", "rev_id")
STORE_ROW_COLUMNS = ("page_id", "page_title", "editor_id", "editor_name", "rev_id", "parent_id",
                     "ts", "comment", "diff")


def target_pages(targets: DataFrame) -> DataFrame:
    """Distinct ``page_id`` of the sync targets."""
    return targets.select("page_id").distinct()


def stored_revisions(store: DataFrame, pages: DataFrame) -> DataFrame:
    """Store rows of the given pages, unchanged (pairs stored twice stay twice)."""
    return store.join(pages.select("page_id").distinct(), "page_id", "left_semi").select(
        *store.columns)


def stored_keys(store: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct ``(page_id, rev_id)`` held in the store for the given pages."""
    return stored_revisions(store.select(*STORE_KEY), pages).distinct()


def store_duplicates(store: DataFrame) -> DataFrame:
    """Keys held by two or more store rows, with their sorted store ids.

    The id list of a key is bounded by its number of copies, which a sync
    never raises above what earlier runs wrote by mistake.
    """
    return (store.groupBy(*STORE_KEY)
                 .agg(F.count(F.lit(1)).alias("n_copies"),
                      F.sort_array(F.collect_list("store_id")).alias("store_ids"),
                      F.min("store_id").alias("keep_store_id"))
                 .where(F.col("n_copies") >= 2))


def compact_store(store: DataFrame, diffs: DataFrame) -> DataFrame:
    """One row per stored revision, with the full diff fetched later in place of the short one.

    Of several copies the one with the smallest ``store_id`` stays.  ``diffs`` holds full diffs
    by ``store_id``; if the row that stays has none, that of the next copy counts, and without
    any the row keeps its own.  Which copies to take is settled on ids alone, so each text is
    moved once.
    """
    fetched = diffs.select("store_id", F.col("diff").alias("_full"))
    with_diff = fetched.select("store_id", F.col("store_id").alias("_with_diff"))
    chosen = (store.select(*STORE_KEY, "store_id").join(with_diff, "store_id", "left")
              .groupBy(*STORE_KEY).agg(F.min("store_id").alias("store_id"),
                                       F.min("_with_diff").alias("_source"))
              .select("store_id", "_source"))
    return (store.join(chosen, "store_id")
            .join(fetched.withColumnRenamed("store_id", "_source"), "_source", "left")
            .withColumn("diff", F.coalesce("_full", "diff")).select(*store.columns))


def reconcile(source_keys: DataFrame, store_keys: DataFrame) -> DataFrame:
    """Keys on exactly one side: ``missing`` (only landed) or ``orphaned`` (only stored)."""
    src = source_keys.select(*STORE_KEY).distinct().withColumn("_src", F.lit(True))
    dst = store_keys.select(*STORE_KEY).distinct().withColumn("_dst", F.lit(True))
    both = src.join(dst, list(STORE_KEY), "full")
    status = (F.when(F.col("_dst").isNull(), "missing")
               .when(F.col("_src").isNull(), "orphaned"))
    return both.select(*STORE_KEY, status.alias("status")).where(F.col("status").isNotNull())


def sync_status(pages: DataFrame, source_keys: DataFrame, store_keys: DataFrame) -> DataFrame:
    """Per target page: landed, stored, missing and orphaned revision counts."""
    src = source_keys.select(*STORE_KEY).distinct().withColumn("_src", F.lit(1))
    dst = store_keys.select(*STORE_KEY).distinct().withColumn("_dst", F.lit(1))
    per_page = (src.join(dst, list(STORE_KEY), "full")
                   .groupBy("page_id")
                   .agg(F.count("_src").alias("n_source"), F.count("_dst").alias("n_stored"),
                        F.count_if(F.col("_dst").isNull()).alias("n_missing"),
                        F.count_if(F.col("_src").isNull()).alias("n_orphaned")))
    zero = F.lit(0).cast("bigint")
    out = pages.select("page_id").distinct().join(per_page, "page_id", "left")
    cols = [F.coalesce(c, zero).alias(c) for c in ("n_source", "n_stored", "n_missing",
                                                    "n_orphaned")]
    return out.select("page_id", *cols).withColumn(
        "n_pending", F.col("n_missing") + F.col("n_orphaned"))


def pages_without_revisions(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """Target pages with no landed revision: reported by a sync, never a failure."""
    return pages.select("page_id").distinct().join(
        landed.select("page_id").distinct(), "page_id", "left_anti")
