"""Revision-store jobs: what is stored, what is missing, and syncing it in batch or streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.operators import landing as land
from revgraph.operators import store as st
from revgraph.operators.sequence import global_row_number
from revgraph.plans.common import Inputs
from revgraph.schemas import REVISION_STORE
from revgraph.session import cut_lineage, scratch_path
from revgraph.sinks.buckets import hash_bucket, read_buckets, write_buckets
from revgraph.streaming import ingest, running_stats

STORE_SOURCE_COLUMNS = ["page_id", "page_title", "rev_id", "parent_id", "iso_ts", "user_name",
                        "raw_user_id", "comment", "diff"]

CLEAN_COLUMNS = ("rev_id", "page_id", "page_title", "parent_id", "ts", "epoch", "editor_kind",
                 "user_id", "user_name", "size", "ns", "comment")
CLEAN_SOURCE_COLUMNS = ("page_id", "page_title", "rev_id", "parent_id", "iso_ts", "user_name",
                        "raw_user_id", "is_anon", "is_hidden", "size", "ns", "comment")


def by_page() -> Column:
    """How stores kept by page are laid out."""
    return hash_bucket("page_id")


def _targets(inp: Inputs) -> DataFrame:
    return st.target_pages(inp.tables.sync_targets)


def missing_rows(raw: DataFrame, pages: DataFrame, store: DataFrame) -> DataFrame:
    """Landed revisions of the given pages that the store lacks, as store rows.

    Pages and stored keys are taken out of the raw records first, so the text of
    stored revisions is never shuffled to choose among its copies.
    """
    held = store.select(*st.STORE_KEY).distinct()
    wanted = (raw.join(pages, "page_id", "left_semi")
              .join(held, list(st.STORE_KEY), "left_anti"))
    return land.to_store_rows(land.revision_landing(wanted, STORE_SOURCE_COLUMNS,
                                                    key=st.STORE_KEY))


def _source_keys(inp: Inputs, pages: DataFrame) -> DataFrame:
    return (inp.tables.raw_revisions.select("page_id", "rev_id")
               .join(pages, "page_id", "left_semi").distinct())


def stored_revisions(spark: SparkSession, tables_dir: str, page_ids: DataFrame | None = None
                     ) -> DataFrame:
    """Store rows of the given pages (default: every sync target), unchanged."""
    inp = Inputs.of(spark, tables_dir)
    pages = _targets(inp) if page_ids is None else page_ids
    return st.stored_revisions(inp.tables.revision_store, pages)


def store_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions held by more than one store row."""
    return st.store_duplicates(Inputs.of(spark, tables_dir).tables.revision_store)


def store_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target page, revisions landed but not stored and stored but not landed."""
    inp = Inputs.of(spark, tables_dir)
    pages = _targets(inp)
    return st.reconcile(_source_keys(inp, pages), st.stored_keys(inp.tables.revision_store, pages))


def sync_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target page, how far the store lags the landed revisions."""
    inp = Inputs.of(spark, tables_dir)
    pages = _targets(inp)
    return st.sync_status(pages, _source_keys(inp, pages),
                          st.stored_keys(inp.tables.revision_store, pages))


def diff_store_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store rows a sync run would append: target revisions not yet stored."""
    inp = Inputs.of(spark, tables_dir)
    return missing_rows(inp.tables.raw_revisions, _targets(inp), inp.tables.revision_store)


def numbered_missing_rows(raw: DataFrame, pages: DataFrame, store: DataFrame, ids: DataFrame
                          ) -> DataFrame:
    """The revisions that ``store`` lacks, numbered in key order above the largest of ``ids``."""
    top = ids.agg(F.max("store_id")).first()[0] or 0
    numbered = global_row_number(missing_rows(raw, pages, store),
                                 [F.col("page_id"), F.col("rev_id")], "_pos")
    return numbered.select((F.lit(top) + F.col("_pos") + 1).alias("store_id"), *st.STORE_ROW_COLUMNS)


def append_missing(raw: DataFrame, pages: DataFrame, store_path: str) -> DataFrame:
    """Append the revisions that the Parquet store at ``store_path`` lacks; return them.

    They are materialised before the append, so the store is never read and written by the
    same job.
    """
    store = raw.sparkSession.read.schema(REVISION_STORE).parquet(store_path)
    rows = cut_lineage(numbered_missing_rows(raw, pages, store, store))
    rows.write.mode("append").parquet(store_path)
    return rows


def sync_store(spark: SparkSession, tables_dir: str, store_path: str
               ) -> tuple[DataFrame, DataFrame]:
    """Append every missing target revision to the Parquet store at ``store_path``.

    A stopped run leaves either all or none of its files (the commit protocol),
    and a rerun appends only what is still missing.  Returns ``(appended rows,
    target pages without any landed revision)``; the latter are reported, not
    treated as failures.
    """
    inp = Inputs.of(spark, tables_dir)
    pages = _targets(inp)
    rows = append_missing(inp.tables.raw_revisions, pages, store_path)
    unlanded = st.pages_without_revisions(pages, inp.tables.raw_revisions.select("page_id"))
    return rows, unlanded


def store_compaction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the store anew, one row per revision with its full diff, laid out by page.

    ``out_dir`` (by default a new folder under the session's checkpoint folder) must not be the
    store itself.  The landed store is only read, so a stopped run leaves it whole, and a
    rerun writes the same rows.  Returns the written store.
    """
    inp = Inputs.of(spark, tables_dir)
    out_dir = out_dir or scratch_path(spark, "compacted-store")
    rows = st.compact_store(inp.tables.revision_store, inp.tables.store_diffs)
    write_buckets(rows, out_dir, by_page(), st.STORE_KEY)
    return read_buckets(spark, out_dir, REVISION_STORE, by_page())


def sync_page_store(spark: SparkSession, tables_dir: str, store_path: str) -> DataFrame:
    """Append every missing target revision to a store written by :func:`store_compaction`.

    Reads the buckets of the target pages only, and of the others just the ids, to number the
    new rows.  Returns the rows added; a rerun adds only what is still missing.
    """
    inp = Inputs.of(spark, tables_dir)
    pages = _targets(inp)
    held = read_buckets(spark, store_path, REVISION_STORE, by_page(), pages)
    ids = read_buckets(spark, store_path, REVISION_STORE, by_page()).select("store_id")
    rows = cut_lineage(numbered_missing_rows(inp.tables.raw_revisions, pages, held, ids))
    write_buckets(rows, store_path, by_page(), st.STORE_KEY, append=True)
    return rows


def diff_store_stream_sync(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                           staging: str | None = None, checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None,
                           landing_path: str | None = None) -> DataFrame:
    """Stream landed revisions and append to the store those it lacks, each key once.

    Stages what has newly landed, then appends the missing revisions of the sync targets to
    the store at ``store_path`` and returns the rows added.  Pass the same folders again to
    resume a stopped run or to go on later: only what earlier runs have not finished is read,
    and for pages that have become targets since, all that was staged before.  By default the
    folders are new ones under the session's checkpoint folder, and the store is a copy of the
    landed one.
    """
    inp = Inputs.of(spark, tables_dir)
    if store_path is None:
        store_path = scratch_path(spark, "store")
        inp.tables.revision_store.write.parquet(store_path)
    runs = ingest.StagedRuns(spark, staging or scratch_path(spark, "store-staging"),
                             checkpoint or scratch_path(spark, "store-checkpoint"),
                             [c for c in land.RAW_REVISION_COLUMNS if c != "content"])
    runs.stage(landing_path or ingest.single_file_glob(inp.tables.path("raw_revisions")),
               max_files_per_trigger)
    targets = cut_lineage(_targets(inp))
    added = cut_lineage(targets.join(runs.finished_keys("page_id"), "page_id", "left_anti"))
    raw = runs.new_rows()
    if not added.isEmpty():
        raw = raw.unionByName(runs.old_rows().join(added, "page_id", "left_semi"))
    raw = raw.withColumn("content", F.lit(None).cast("string"))
    rows = append_missing(raw, targets, store_path).select(*st.STORE_ROW_COLUMNS)
    runs.finish(added)
    return rows


def streaming_revision_clean(spark: SparkSession, tables_dir: str, output: str | None = None,
                             staging: str | None = None, checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None,
                             landing_path: str | None = None, salt: str = "") -> DataFrame:
    """Stream landed revisions into a clean revision table, once per revision.

    Stages what has newly landed and appends the revisions that the table at ``output`` lacks,
    each from its first landed copy.  Returns the whole table.
    """
    inp = Inputs.of(spark, tables_dir)
    output = output or scratch_path(spark, "clean-revisions")
    runs = ingest.StagedRuns(spark, staging or scratch_path(spark, "clean-staging"),
                             checkpoint or scratch_path(spark, "clean-checkpoint"),
                             [c for c in land.RAW_REVISION_COLUMNS if c not in ("content", "diff")])
    runs.stage(landing_path or ingest.single_file_glob(inp.tables.path("raw_revisions")),
               max_files_per_trigger)
    staged = runs.new_rows()

    def clean(raw: DataFrame) -> DataFrame:
        landed = land.revision_landing(raw, CLEAN_SOURCE_COLUMNS)
        return land.resolve_editors(land.normalize_revisions(landed), salt).select(*CLEAN_COLUMNS)

    # An empty append creates the table where there is none.
    clean(staged.limit(0)).write.mode("append").parquet(output)
    schema = clean(staged).schema
    known = spark.read.schema(schema).parquet(output).select("rev_id")
    fresh = cut_lineage(clean(staged.join(known, "rev_id", "left_anti")))
    fresh.write.mode("append").parquet(output)
    runs.finish()
    return spark.read.schema(schema).parquet(output)


def running_page_stats(spark: SparkSession, tables_dir: str, state: str | None = None,
                       max_files_per_trigger: int | None = None, landing_path: str | None = None
                       ) -> DataFrame:
    """Stream landed revisions into a table with one summary row per page, kept up to date.

    ``state`` is a folder of the job's own, by default a new one.  Pass it again to go on from
    what it holds: only new rows are read from the landing.  Returns the whole table.
    """
    inp = Inputs.of(spark, tables_dir)
    state = state or scratch_path(spark, "page-stats")
    runs = ingest.StagedRuns(spark, f"{state}/staging", f"{state}/checkpoint",
                             running_stats.COPY_COLUMNS)
    runs.stage(landing_path or ingest.single_file_glob(inp.tables.path("raw_revisions")),
               max_files_per_trigger)
    running_stats.update(runs.new_rows(), state)
    runs.finish()
    return running_stats.read(spark, state)
