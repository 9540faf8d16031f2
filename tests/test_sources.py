"""Sources read back exactly what was written: API JSON lines and raw text files."""

import os

from pyspark.sql import functions as F

from revgraph.schemas import CATEGORY_LINKS, CONTRIBUTIONS, EDGE_LINES, RAW_REVISIONS
from revgraph.sources import api_json
from revgraph.sources.text_lines import read_text_lines


def test_revision_responses_round_trip(spark, data_root, scratch):
    raw = spark.read.schema(RAW_REVISIONS).parquet(f"{data_root}/odd/raw_revisions.parquet")
    revision = F.struct(
        F.col("rev_id").alias("revid"), F.col("parent_id").alias("parentid"),
        F.col("iso_ts").alias("timestamp"), F.col("user_name").alias("user"),
        F.col("raw_user_id").alias("userid"), "size", "anon", "userhidden", "comment",
        F.col("content").alias("*"), F.create_map(F.lit("*"), F.col("diff")).alias("diff"))
    pages = raw.groupBy("page_id", "page_title", "ns").agg(
        F.collect_list(revision).alias("revisions"))
    # one made-up page whose response lists no revision
    empty = spark.createDataFrame([(999999999, "Nothing here", 0)],
                                  "page_id bigint, page_title string, ns int").select(
        "page_id", "page_title", "ns", F.array().cast(pages.schema["revisions"].dataType)
        .alias("revisions"))
    calls = pages.unionByName(empty).select(
        F.create_map(F.lit("pageids"), F.col("page_id").cast("string")).alias("request"),
        F.struct(F.struct(F.create_map(F.col("page_id").cast("string"), F.struct(
            F.col("page_title").alias("title"), "ns", "revisions"))
            .alias("pages")).alias("query")).alias("response"))
    calls.write.json(f"{scratch}/revs")
    back = api_json.read_revisions(spark, f"{scratch}/revs")
    want = raw.drop("landed_at")
    assert back.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(back.select(*want.columns)).count() == 0
    rejected = api_json.read_revision_diffs(spark, f"{scratch}/revs", rejects=True).collect()
    assert [(r.page_id, r.page_title) for r in rejected] == [(999999999, "Nothing here")]


def test_category_member_responses_round_trip(spark, data_root, scratch):
    links = spark.read.schema(CATEGORY_LINKS).parquet(
        f"{data_root}/odd/category_links.parquet").drop("fetched_at")
    calls = links.groupBy("category", "member_type").agg(F.collect_list(F.struct(
        F.col("member_id").alias("pageid"), F.col("member_title").alias("title")))
        .alias("members")).select(
        F.create_map(F.lit("cmtitle"), F.col("category"), F.lit("cmtype"),
                     F.col("member_type")).alias("request"),
        F.struct(F.struct(F.col("members").alias("categorymembers")).alias("query"))
        .alias("response"))
    calls.write.json(f"{scratch}/cats")
    back = api_json.read_category_links(spark, f"{scratch}/cats")
    assert back.exceptAll(links).count() == 0 and links.exceptAll(back).count() == 0


def test_contribution_responses_round_trip(spark, data_root, scratch):
    contribs = spark.read.schema(CONTRIBUTIONS).parquet(f"{data_root}/odd/contributions.parquet")
    item = F.struct(F.col("page_id").alias("pageid"), F.col("user_id").alias("userid"),
                    F.col("page_title").alias("title"), F.col("user_name").alias("user"),
                    F.col("iso_ts").alias("timestamp"), F.col("rev_id").alias("revid"), "size",
                    "ns", "comment", "anon", "userhidden")
    calls = contribs.groupBy("user_id").agg(F.collect_list(item).alias("items")).select(
        F.create_map(F.lit("ucuserids"), F.col("user_id").cast("string")).alias("request"),
        F.struct(F.struct(F.col("items").alias("usercontribs")).alias("query"))
        .alias("response"))
    calls.write.json(f"{scratch}/contribs")
    back = api_json.read_contributions(spark, f"{scratch}/contribs")
    assert back.exceptAll(contribs).count() == 0 and contribs.exceptAll(back).count() == 0


def test_text_lines_numbered_across_splits(spark, data_root, scratch):
    table = spark.read.schema(EDGE_LINES).parquet(f"{data_root}/sf0.01/edge_lines.parquet")
    rows = table.collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file, {})[r.line_no] = r.line
    os.makedirs(f"{scratch}/files")
    names = {}
    for i, (name, lines) in enumerate(sorted(by_file.items())):
        local = f"{scratch}/files/f{i}{os.path.splitext(name)[1]}"
        names[local] = name
        with open(local, "w", encoding="utf-8", newline="") as out:
            for n in range(len(lines)):
                out.write(lines[n] + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = read_text_lines(spark, f"{scratch}/files").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    back = {(names[r.file.removeprefix("file:")], r.line_no, r.line) for r in got}
    assert len(got) == len(rows)
    assert back == {(r.file, r.line_no, r.line) for r in rows}


def test_edge_list_with_explicit_separator(spark, scratch):
    os.makedirs(f"{scratch}/edges")
    with open(f"{scratch}/edges/a.txt", "w", newline="") as out:
        out.write("1|u:7\n2|u:8|extra\nlonely\n\n1|u:7 \r\n")
    from revgraph.sources.text_lines import read_edge_list

    pairs = {tuple(r) for r in read_edge_list(spark, f"{scratch}/edges", sep="|").collect()}
    assert pairs == {("1", "u:7", 0), ("2", "u:8", 1), ("1", "u:7", 4)}
    rejected = read_edge_list(spark, f"{scratch}/edges", sep="|", rejects=True).collect()
    assert sorted(r.line_no for r in rejected) == [2, 3]


def test_graph_from_edge_text_files(spark, scratch):
    from revgraph.plans.graph import edge_text_graph

    os.makedirs(f"{scratch}/edges")
    with open(f"{scratch}/edges/a.csv", "w", newline="") as out:
        out.write("1,7\n7,1\n1,8\nlonely\n")
    rows = edge_text_graph(spark, f"{scratch}/edges").collect()
    assert sorted(r.weight for r in rows) == [1, 2]
