"""The store laid out by page: pruned reads, compaction and syncing."""

import re

from pyspark.sql import functions as F

from revgraph.operators import store as st
from revgraph.plans import sync
from revgraph.schemas import REVISION_STORE
from revgraph.sinks.buckets import hash_bucket, read_buckets, write_buckets
from revgraph.testing import canonical_rows


def test_compaction_is_repeatable_and_keeps_every_revision(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    before = spark.read.parquet(f"{tables}/revision_store.parquet")
    once = sync.store_compaction(spark, tables, f"{scratch}/store")
    keys = before.select("page_id", "rev_id").distinct()
    assert once.count() == keys.count() == once.join(keys, ["page_id", "rev_id"], "left_semi").count()
    diffs = spark.read.parquet(f"{tables}/store_diffs.parquet")
    assert canonical_rows(st.compact_store(once, diffs).collect()) == canonical_rows(once.collect())


def test_a_sync_reads_its_own_pages_and_adds_once(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    store = f"{scratch}/store"
    whole = sync.store_compaction(spark, tables, store)
    page = whole.select("page_id").limit(1)
    own = whole.where(F.col("page_id") == page.first()[0]).count()
    few = read_buckets(spark, store, REVISION_STORE, sync.by_page(), page)
    assert 0 < own <= few.count() < whole.count()
    assert re.search(r"PartitionFilters: \[[^]]*bucket", few._jdf.queryExecution().toString())

    expected = sync.diff_store_sync(spark, tables)
    added = sync.sync_page_store(spark, tables, store)
    assert canonical_rows(added.drop("store_id").collect()) == canonical_rows(expected.collect())
    assert sync.sync_page_store(spark, tables, store).count() == 0
    now = read_buckets(spark, store, REVISION_STORE, sync.by_page())
    assert now.select("store_id").distinct().count() == now.count() == whole.count() + added.count()


def test_only_written_buckets_are_replaced(spark, scratch):
    schema = spark.createDataFrame([], "id bigint, v string").schema
    rows = spark.createDataFrame([(k, "old") for k in range(200)], schema)
    write_buckets(rows, f"{scratch}/t", hash_bucket("id"), ["id"])
    again = read_buckets(spark, f"{scratch}/t", schema, hash_bucket("id"), rows.where("id = 3"))
    changed = [(r["id"], "new") for r in again.collect()]
    write_buckets(spark.createDataFrame(changed, schema), f"{scratch}/t", hash_bucket("id"), ["id"])
    found = {r["id"]: r["v"] for r in read_buckets(spark, f"{scratch}/t", schema, hash_bucket("id")).collect()}
    assert found == {k: "old" for k in range(200)} | dict(changed)
