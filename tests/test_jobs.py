"""Whole jobs: writers read back, reruns and restarts, approximations within bounds."""

import csv
import glob
import io
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from revgraph.operators import landing as land
from revgraph.operators import profiling
from revgraph.operators.ranking import top_k_per_group
from revgraph.operators.sequence import bucketed_row_number, time_bucket
from revgraph.plans import exports, graph, history, landing, profiles, sync
from revgraph.plans.common import Inputs, write_revision_landing
from revgraph.schemas import RAW_REVISIONS, REVISION_STORE
from revgraph.sinks import exports as ex
from revgraph.streaming import ingest, running_stats
from revgraph.testing import canonical_rows


def test_csv_lines_read_back_as_excel_csv(spark, data_root):
    tables = f"{data_root}/odd"
    lines = exports.history_csv_export(spark, tables).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(len(lines)))
    text = "\r\n".join(r.line for r in lines) + "\r\n"
    parsed = list(csv.reader(io.StringIO(text, newline=""), dialect="excel"))
    assert parsed[0] == list(ex.LAYOUTS["revisions7"])
    landed = Inputs(spark, tables).landing(["rev_id", "page_title", "iso_ts"]).collect()
    expected = {r.rev_id: (r.page_title, r.iso_ts or "") for r in landed}
    for row in parsed[1:]:
        assert expected[int(row[5])] == (row[2], row[4])
    assert len(parsed) - 1 == len(expected)


def test_csv_writer_round_trip(spark, data_root, scratch):
    landing = Inputs(spark, f"{data_root}/odd").landing(
        ["page_id", "page_title", "rev_id", "iso_ts", "user_name", "raw_user_id", "is_anon",
         "is_hidden", "size"])
    rows = land.resolve_editors(landing).withColumnRenamed("iso_ts", "timestamp")
    ex.write_csv(rows, f"{scratch}/out", "revisions7", mode="overwrite")
    back = ex.read_csv(spark, f"{scratch}/out", "revisions7")
    want = rows.select([F.col(c).cast("string").alias(c) for c in ex.LAYOUTS["revisions7"]])
    want = want.fillna("")
    assert back.fillna("").exceptAll(want).count() == 0
    assert want.exceptAll(back.fillna("")).count() == 0
    raw_bytes = b"".join(open(p, "rb").read() for p in glob.glob(f"{scratch}/out/part-*"))
    assert b"\r\n" in raw_bytes and raw_bytes.count(b"\n") == raw_bytes.count(b"\r\n")


def test_quoted_lines_are_lossy_but_exact(spark):
    df = spark.createDataFrame([(1, "7", 'say "hi"', None, "t", 1, 0, 0, "c")],
                               "page_id bigint, user_id string, page_title string, "
                               "user_name string, timestamp string, rev_id bigint, size bigint, "
                               "ns int, comment string")
    line = ex.quoted_lines(df, "contribs9").collect()[0].line
    assert line == ('"1"\t "7"\t "say "hi""\t ""\t "t"\t "1"\t "0"\t "0"\t "c"\t ')
    extra = ex.quoted_lines(df.withColumn("zz", F.lit("x")).withColumn("aa", F.lit("y")),
                            "quoted7", all_fields=True).collect()[0].line
    assert extra.endswith('"1", "0", "y", "c", "0", "x", ')


def test_merge_prefers_fullest_copy(spark):
    a = spark.createDataFrame([(1, "u", "t", "n", "ts", 10, 5), (1, "u", "t", "n", "ts", 11, None)],
                              "page_id bigint, user_id string, page_title string, "
                              "user_name string, timestamp string, rev_id bigint, size bigint")
    b = spark.createDataFrame([(1, "u", "t", "m", "ts", 10), (1, "u", "t", "z", "ts", 11)],
                              "page_id bigint, user_id string, page_title string, "
                              "user_name string, timestamp string, rev_id bigint")
    got = {r.rev_id: (r.user_name, r.size) for r in ex.merge_exports([a, b]).collect()}
    assert got == {10: ("n", 5), 11: ("z", None)}


def test_sync_appends_missing_once(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    store = f"{scratch}/store"
    spark.read.schema(REVISION_STORE).parquet(f"{tables}/revision_store.parquet") \
        .write.parquet(store)
    before = spark.read.parquet(store).count()
    expected = sync.diff_store_sync(spark, tables).count()
    added, unlanded = sync.sync_store(spark, tables, store)
    assert added.count() == expected
    after = spark.read.parquet(store)
    assert after.count() == before + expected
    assert after.select("store_id").distinct().count() == after.count()
    again, _ = sync.sync_store(spark, tables, store)
    assert again.count() == 0
    unlanded_ids = {r.page_id for r in unlanded.collect()}
    landed = {r.page_id for r in spark.read.parquet(f"{tables}/raw_revisions.parquet")
              .select("page_id").distinct().collect()}
    assert not unlanded_ids & landed


def _split_landing(spark, tables, folder, parts=4):
    """Landed rows cut into files in landing order, to stream them in several batches."""
    raw = spark.read.schema(RAW_REVISIONS).parquet(f"{tables}/raw_revisions.parquet")
    ordered = raw.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql").sql.Window.orderBy("landed_at", "rev_id")))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            f"{folder}/batch={i:03d}")
    return [f"{folder}/batch={i:03d}" for i in range(1, parts + 1)]


def _canonical(df):
    return canonical_rows(df.collect())


def test_stream_sync_restart_adds_nothing_twice(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    landing_dir, store = f"{scratch}/landing", f"{scratch}/store"
    os.makedirs(landing_dir)
    _split_landing(spark, tables, f"{scratch}/parts")
    files = sorted(glob.glob(f"{scratch}/parts/*/*.parquet"))
    spark.read.schema(REVISION_STORE).parquet(f"{tables}/revision_store.parquet") \
        .write.parquet(store)
    stored = spark.read.parquet(store).count()

    def land_files(some):
        for f in some:
            os.link(f, f"{landing_dir}/{os.path.basename(os.path.dirname(f))}.parquet")

    def run():
        return sync.diff_store_stream_sync(spark, tables, store, f"{scratch}/staging",
                                           f"{scratch}/ckpt", max_files_per_trigger=1,
                                           landing_path=landing_dir).count()

    land_files(files[:2])
    first = run()
    land_files(files[2:3])
    # This run stops after staging, before anything is appended to the store.
    ingest.StagedRuns(spark, f"{scratch}/staging", f"{scratch}/ckpt",
                      [c for c in land.RAW_REVISION_COLUMNS if c != "content"]).stage(landing_dir)
    land_files(files[3:])
    second = run()
    assert run() == 0
    batch = sync.diff_store_sync(spark, tables)
    after = spark.read.parquet(store)
    assert first + second == batch.count() == after.count() - stored
    assert after.select("store_id").distinct().count() == after.count()
    top = after.agg(F.max("store_id")).first()[0] - first - second
    added = after.where(F.col("store_id") > top).select(*batch.columns)
    assert _canonical(added) == _canonical(batch)


def test_new_targets_get_their_earlier_revisions(spark, data_root, scratch):
    raw = spark.read.schema(RAW_REVISIONS).parquet(f"{data_root}/odd/raw_revisions.parquet")
    raw.coalesce(1).write.parquet(f"{scratch}/landing")
    pages = [r[0] for r in raw.select("page_id").distinct().orderBy("page_id").limit(6).collect()]
    spark.createDataFrame([], REVISION_STORE).write.parquet(f"{scratch}/store")
    found = []
    for number, targets in enumerate((pages[:3], pages[2:])):
        tables = f"{scratch}/tables-{number}"
        spark.createDataFrame([(p, "") for p in targets], "page_id bigint, url string").write.parquet(
            f"{tables}/sync_targets.parquet")
        found += sync.diff_store_stream_sync(
            spark, tables, f"{scratch}/store", f"{scratch}/staging", f"{scratch}/ckpt",
            landing_path=f"{scratch}/landing").select("page_id", "rev_id").collect()
    wanted = raw.where(F.col("page_id").isin(pages)).select("page_id", "rev_id").distinct()
    assert sorted(found) == sorted(wanted.collect())


@pytest.mark.parametrize("backwards", [False, True])
def test_running_stats_are_right_after_every_run(spark, data_root, scratch, backwards):
    tables = f"{data_root}/odd"
    _split_landing(spark, tables, f"{scratch}/parts", parts=3)
    files = sorted(glob.glob(f"{scratch}/parts/*/*.parquet"), reverse=backwards)
    os.makedirs(f"{scratch}/landing/")
    for number, file in enumerate(files):
        os.link(file, f"{scratch}/landing/{number}.parquet")
        if number == 1:
            # This run stops before its summary rows are written.
            runs = ingest.StagedRuns(spark, f"{scratch}/state/staging", f"{scratch}/state/checkpoint",
                                     running_stats.COPY_COLUMNS)
            runs.stage(f"{scratch}/landing")
            running_stats.update(runs.new_rows().limit(200), f"{scratch}/state")
        rows = sync.running_page_stats(spark, tables, f"{scratch}/state",
                                       landing_path=f"{scratch}/landing")
        landed = spark.read.schema(RAW_REVISIONS).parquet(f"{scratch}/landing")
        batch = profiling.page_history_stats(land.resolve_editors(land.normalize_revisions(
            land.revision_landing(landed)))).select(*rows.columns)
        assert _canonical(rows) == _canonical(batch)


def test_clean_stream_matches_batch_over_several_runs(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    _split_landing(spark, tables, f"{scratch}/parts", parts=3)
    for landed in (f"{scratch}/parts/batch=001/*.parquet", f"{scratch}/parts/*/*.parquet"):
        rows = sync.streaming_revision_clean(spark, tables, f"{scratch}/out",
                                             f"{scratch}/staging-{len(landed)}",
                                             f"{scratch}/ckpt-{len(landed)}",
                                             max_files_per_trigger=1, landing_path=landed)
    batch = Inputs(spark, tables).cleaned(
        ["page_id", "page_title", "parent_id", "ns", "comment"]).select(*rows.columns)
    assert _canonical(rows) == _canonical(batch)


def test_streamed_ids_stay_exact_beside_nulls(spark, data_root, scratch):
    raw = spark.read.schema(RAW_REVISIONS).parquet(f"{data_root}/odd/raw_revisions.parquet")
    large = 9007199254740993  # not a floating-point number
    one = raw.limit(1).withColumn("rev_id", F.lit(large)).withColumn("parent_id", F.lit(large))
    one.unionByName(one.withColumn("rev_id", F.lit(large + 1)).withColumn(
        "parent_id", F.lit(None).cast("bigint"))).coalesce(1).write.parquet(f"{scratch}/landing")
    rows = sync.streaming_revision_clean(spark, f"{data_root}/odd",
                                         landing_path=f"{scratch}/landing").collect()
    assert {r.rev_id: r.parent_id for r in rows} == {large: large, large + 1: None}


def test_size_quantiles_within_rank_tolerance(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r.page_id: r for r in profiles.approx_size_quantiles(spark, tables).collect()}
    con = duckdb.connect()
    sizes = con.sql(
        "WITH l AS (SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY landed_at) rn FROM"
        f" '{tables}/raw_revisions.parquet') SELECT page_id, list_sort(list(coalesce(size, 0)))"
        " FROM l WHERE rn = 1 GROUP BY page_id").fetchall()
    for page_id, values in sizes:
        n = len(values)
        row = got[page_id]
        assert row.n_revisions == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_editor_estimates_close_to_exact(spark, data_root):
    tables = f"{data_root}/sf0.01"
    approx = {(r.seed, r.scope, r.category): r.approx_editors
              for r in profiles.approx_distinct_editors(spark, tables).collect()}
    inp = Inputs(spark, tables)
    from revgraph.operators import categories as cat
    from revgraph.operators.profiling import editor_identity

    members, seeds, excl = inp.members(), inp.seeds("categories"), inp.exclusions("categories")
    closure = cat.category_closure(members, seeds, 10, excl)
    pages = cat.page_members(cat.exclusion_filter(members, excl))
    revs = inp.cleaned(["page_id"]).select("page_id", editor_identity().alias("e"))
    per_cat = (closure.join(pages, "category", "left").join(revs, "page_id", "left")
                      .groupBy("seed", "category").agg(F.count_distinct("e").alias("n")))
    per_seed = (closure.join(pages, "category").join(revs, "page_id")
                       .groupBy("seed").agg(F.count_distinct("e").alias("n")))
    exact = {(r.seed, "category", r.category): r.n for r in per_cat.collect()}
    exact.update({(r.seed, "seed", r.seed): r.n for r in per_seed.collect()})
    for key, n in exact.items():
        assert key in approx
        if n == 0:
            assert approx[key] == 0
    close = [abs(approx[k] - n) <= 0.05 * n for k, n in exact.items()]
    assert sum(close) >= 0.95 * len(close)


def test_bucketed_numbering_equals_plain_row_number(spark, data_root):
    inp = Inputs(spark, f"{data_root}/sf0.01")
    rows = inp.cleaned(["page_id"]).select("rev_id", "page_id", "ts")
    got = bucketed_row_number(rows, ["page_id"], time_bucket(F.col("ts"), F.col("rev_id")),
                              [F.col("ts").asc_nulls_last(), F.col("rev_id")])
    from pyspark.sql import Window

    plain = rows.withColumn("seq", F.row_number().over(
        Window.partitionBy("page_id").orderBy(F.col("ts").asc_nulls_last(), "rev_id")))
    assert got.select(*plain.columns).exceptAll(plain).count() == 0


def test_top_k_equals_plain_ranking(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 1000)
                                     .alias("v"), F.col("id"))
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 10, tiebreak="id")
    from pyspark.sql import Window

    plain = df.withColumn("rank", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("v").desc(), "id"))).where("rank <= 10")
    assert got.select(*plain.columns).exceptAll(plain).count() == 0
    assert got.count() == 30


def test_seed_outputs_named_and_replaced_per_seed(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    counts = {r.output_name: r.n_rows for r in
              exports.seed_partitioned_export(spark, tables, f"{scratch}/out").collect()}
    assert counts and all(":" not in name for name in counts)
    folders = {os.path.basename(p) for p in glob.glob(f"{scratch}/out/output_name=*")}
    assert len(folders) == len(counts)
    one = next(iter(counts))
    from revgraph.plans.history import category_revision_export

    only = category_revision_export(spark, tables).withColumn(
        "output_name", ex.output_name(F.col("seed"))).where(F.col("output_name") == one)
    ex.write_partitioned(only.limit(1), f"{scratch}/out", "output_name")
    back = spark.read.parquet(f"{scratch}/out").groupBy("output_name").count().collect()
    again = {r.output_name: r["count"] for r in back}
    assert again[one] == 1
    assert {k: v for k, v in again.items() if k != one} == {
        k: v for k, v in counts.items() if k != one}


def test_jobs_read_a_written_landing_table(spark, data_root, scratch):
    odd, small = f"{data_root}/odd", f"{data_root}/sf0.001"
    write_revision_landing(spark, odd, f"{scratch}/landing")
    landed = Inputs(spark, odd, f"{scratch}/landing")
    for job in (landing.revision_landing, history.category_revision_export):
        own = _canonical(job(spark, odd))
        assert _canonical(job(spark, landed)) == own
        # The table belongs to its inputs, not to the session.
        assert _canonical(job(spark, small)) != own
        assert _canonical(job(spark, odd)) == own


def _read_text(path):
    """All bytes of an output, its part files in name order."""
    return b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{path}/part-*")))


def _csv_rows(path):
    data = _read_text(path)
    assert data.count(b"\n") == data.count(b"\r\n")
    return list(csv.reader(io.StringIO(data.decode(), newline="")))


def test_category_exports_are_written_per_seed_and_depth(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    rows = history.category_revision_export(spark, tables).collect()
    for _ in range(2):  # a rerun replaces, it does not add
        exports.write_category_revision_export(spark, tables, f"{scratch}/seeds")
    for seed in {r.seed for r in rows}:
        found = _csv_rows(f"{scratch}/seeds/output_name={seed.replace(':', '-').replace(' ', '*')}*")
        own = sorted((r for r in rows if r.seed == seed), key=lambda r: (
            r.page_id, r.ts is not None, r.ts, r.rev_id))
        assert [int(line[6]) for line in found] == [r.rev_id for r in own]

    depth_rows = history.category_depth_export(spark, tables)
    exports.write_category_depth_export(spark, tables, f"{scratch}/depths")
    folders = glob.glob(f"{scratch}/depths/*/depth=*")
    written = [row for folder in folders for row in _csv_rows(folder)]
    assert len(written) == depth_rows.count()


def test_title_history_is_appended_in_order(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    for _ in range(2):
        exports.write_title_history_export(spark, tables, f"{scratch}/title")
    found = _csv_rows(f"{scratch}/title")
    expected = history.title_history_export(spark, tables).collect()
    assert sorted(int(r[5]) for r in found) == sorted(2 * [r.rev_id for r in expected])


def test_editor_and_cohort_exports_read_back(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    expected = history.editor_contribution_export(spark, tables)
    exports.write_editor_contribution_export(spark, tables, f"{scratch}/editors")
    back = spark.read.schema(expected.schema).parquet(f"{scratch}/editors")
    assert _canonical(back.select(expected.columns)) == _canonical(expected)
    exports.write_editor_contribution_export(spark, tables, f"{scratch}/quoted", quoted=True)
    lines = b"".join(_read_text(p) for p in glob.glob(f"{scratch}/quoted/*=*")).split(b"\r\n")
    assert len(lines) - 1 == expected.count() and lines[0].startswith(b'"')

    cohorts = history.cohort_revision_export(spark, tables)
    exports.write_cohort_revision_export(spark, tables, f"{scratch}/cohorts")
    back = spark.read.schema(cohorts.schema).parquet(f"{scratch}/cohorts")
    assert _canonical(back.select(cohorts.columns)) == _canonical(cohorts)


def test_large_outputs_are_written_by_several_tasks(spark, scratch):
    rows = spark.range(20_000).select(F.lit("hot").alias("k"), "id")
    # Small partitions would be merged again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ex.write_partitioned(rows, f"{scratch}/out", "k", order=[F.col("id")])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(glob.glob(f"{scratch}/out/k=hot/part-*"))
    assert len(files) > 1
    assert [r.id for f in files for r in spark.read.parquet(f).collect()] == list(range(20_000))


def test_graph_jobs_write_and_return_the_same_graph(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    for job in (graph.edge_file_graph, graph.page_editor_network_build):
        out = f"{scratch}/{job.__name__}"
        assert _canonical(job(spark, tables, out_dir=out)) == _canonical(job(spark, tables))


def test_return_gaps_against_brute_force(spark, data_root):
    tables = f"{data_root}/odd"
    got = {(r.page_id, r.editor_kind, r.user_id): (r.n_edits, r.longest_gap_seconds, r.n_returns)
           for r in profiles.editor_return_gaps(spark, tables).collect()}
    rows = (Inputs(spark, tables).cleaned(["page_id"])
            .where(F.col("ts").isNotNull() & F.col("editor_kind").isin("registered", "ipv4")
                   & F.col("user_id").isNotNull())
            .select("page_id", "editor_kind", "user_id", F.unix_micros("ts").alias("t"))
            .collect())
    groups = {}
    for r in rows:
        groups.setdefault((r.page_id, r.editor_kind, r.user_id), []).append(r.t)
    want = {}
    for key, times in groups.items():
        times.sort()
        gaps = [b - a for a, b in zip(times, times[1:])]
        want[key] = (len(times), max(gaps) // 1_000_000 if gaps else None,
                     sum(g > 30 * 86_400 * 1_000_000 for g in gaps))
    assert got == want
