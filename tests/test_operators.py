"""Hand-worked cases for the building blocks, including odd and hostile rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from revgraph.operators import categories as cat
from revgraph.operators import diffs
from revgraph.operators import landing as land
from revgraph.operators import network as nw
from revgraph.operators import page_texts
from revgraph.operators import titles as tl
from revgraph.plans import crawl
from revgraph.schemas import RAW_REVISIONS

RAW_COLS = ("page_id bigint, page_title string, rev_id bigint, parent_id bigint, iso_ts string, "
            "user_name string, raw_user_id bigint, anon string, userhidden string, size bigint, "
            "ns int, comment string, content string, diff string, landed_at timestamp")
T0 = dt.datetime(2020, 1, 1)


def raw(spark, rows):
    full = []
    for r in rows:
        base = dict(page_id=1, page_title="P", rev_id=1, parent_id=0, iso_ts="2012-03-04T05:06:07Z",
                    user_name="Ann", raw_user_id=5, anon=None, userhidden=None, size=10, ns=0,
                    comment="c", content="a\nb", diff=None, landed_at=T0)
        base.update(r)
        full.append(tuple(base.values()))
    return spark.createDataFrame(full, RAW_COLS)


def links(spark, rows):
    return spark.createDataFrame(
        [(c, t, i, m, T0) for c, t, i, m in rows],
        "category string, member_type string, member_id bigint, member_title string, "
        "fetched_at timestamp")


def test_times_honour_offsets_and_reject_impossible_dates(spark):
    df = raw(spark, [
        dict(rev_id=1, iso_ts="2012-03-04T05:06:07Z"),
        dict(rev_id=2, iso_ts="2012-03-04T07:06:07+02:00"),
        dict(rev_id=3, iso_ts="2012-13-04T05:06:07Z"),
        dict(rev_id=4, iso_ts="0000-00-00T00:00:00Z"),
        dict(rev_id=5, iso_ts=""),
        dict(rev_id=6, iso_ts=None, size=None),
    ])
    out = {r.rev_id: (r.epoch, r.size) for r in
           land.normalize_revisions(land.revision_landing(df)).collect()}
    assert out[1] == (1330837567, 10) and out[2] == (1330837567, 10)
    assert all(out[i][0] is None for i in (3, 4, 5, 6))
    assert out[6][1] == 0


def test_landing_keeps_earliest_copy_and_greatest_tie(spark):
    later = T0 + dt.timedelta(days=400)
    df = raw(spark, [
        dict(rev_id=7, comment="late replay", landed_at=later),
        dict(rev_id=7, comment="b"),
        dict(rev_id=7, comment=None),
        dict(rev_id=7, comment="a"),
    ])
    rows = land.revision_landing(df).collect()
    assert len(rows) == 1 and rows[0].comment == "b"


def test_editor_rules_first_match_wins(spark):
    df = raw(spark, [
        dict(rev_id=1, userhidden="", user_name=None, raw_user_id=None),
        dict(rev_id=2, anon="", user_name="Conversion script", raw_user_id=0),
        dict(rev_id=3, anon="", user_name="999.2.3.4abc", raw_user_id=0),
        dict(rev_id=4, anon="", user_name="10.x.XX.7", raw_user_id=0),
        dict(rev_id=5, anon="", user_name="2001:db8::1", raw_user_id=0),
        dict(rev_id=6, user_name="192.168.0.1", raw_user_id=77),
        dict(rev_id=7, anon="", user_name="١٢.3.4.5", raw_user_id=0),
    ])
    out = {r.rev_id: r for r in land.resolve_editors(land.revision_landing(df)).collect()}
    assert out[1].editor_kind == "hidden" and len(out[1].user_id) == 15
    assert out[1].user_name == out[1].user_id
    assert out[2].editor_kind == "conversion" and len(out[2].user_id) == 14
    assert (out[3].editor_kind, out[3].user_id, out[3].user_name) == (
        "ipv4", "9990020034abc", "999.2.3.4abc")
    assert out[4].editor_kind == "masked_ip" and len(out[4].user_id) == 13
    assert (out[5].editor_kind, out[5].user_id) == ("other_anon", "0")
    assert (out[6].editor_kind, out[6].user_id) == ("registered", "77")
    assert out[7].editor_kind == "ipv4"
    again = {r.rev_id: r.user_id for r in
             land.resolve_editors(land.revision_landing(df)).collect()}
    assert again[1] == out[1].user_id
    salted = {r.rev_id: r.user_id for r in
              land.resolve_editors(land.revision_landing(df), salt="s").collect()}
    assert salted[1] != out[1].user_id


def test_pooled_identities(spark):
    df = raw(spark, [
        dict(rev_id=1, userhidden="", user_name=None, raw_user_id=None),
        dict(rev_id=2, anon="", user_name="Conversion script", raw_user_id=0),
        dict(rev_id=3, anon="", user_name="10.0.0.1", raw_user_id=0),
    ])
    out = {r.rev_id: (r.user_id, r.user_name) for r in
           land.resolve_editors_pooled(land.revision_landing(df)).collect()}
    assert out[1] == ("", "userhidden")
    assert out[2] == ("Conversion script0000000000", "Conversion script")
    assert out[3] == ("0100000000010000000000", "10.0.0.1")


def test_title_preparation(spark):
    lines = spark.createDataFrame([
        ("categories", 0, "  Category:Foo_bar\t"), ("categories", 1, "Baz"),
        ("categories", 2, "category:Foo bar"), ("categories", 3, ""),
        ("mixed", 0, "-CATEGORY:Music_of_X"), ("mixed", 1, "- Talk:Affair "),
        ("users", 0, "user:Dun"), ("users", 1, "Σπαρτίλα Mihev"),
        ("exclusions", 0, "Some_page"), ("batch", 0, "Category1998 mine"),
    ], "list_name string, line_no int, value string")
    got = {tuple(r) for r in tl.prepare_titles(lines).collect()}
    assert got == {
        ("categories", "Category:Foo bar", "category", False),
        ("categories", "Category:Baz", "category", False),
        ("mixed", "Category:Music of X", "category", True),
        ("mixed", "Talk:Affair", "article", True),
        ("users", "Dun", "user", False),
        ("users", "Σπαρτίλα Mihev", "user", False),
        ("exclusions", "Some page", "article", True),
        ("batch", "Category:Category1998 mine", "category", False),
    }


def graph_links(spark):
    # R -> A, B; A -> C; C -> A (a cycle); B -> Excl (excluded)
    return cat.category_members(links(spark, [
        ("Category:R", "page", 100, "p0"), ("Category:R", "subcat", None, "Category:A"),
        ("Category:R", "subcat", None, "Category:B"), ("Category:A", "page", 1, "p1"),
        ("Category:A", "page", 2, "p2"), ("Category:B", "page", 2, "p2"),
        ("Category:B", "page", 3, "p3"), ("Category:A", "subcat", None, "Category:C"),
        ("Category:C", "subcat", None, "Category:A"), ("Category:C", "page", 4, "p4"),
        ("Category:B", "subcat", None, "Category:Excl"), ("Category:Excl", "page", 5, "p5"),
        ("category:r", "page", 100, "p0"),
    ]))


def seeds(spark, *titles):
    return spark.createDataFrame([(t,) for t in titles], "seed string")


def test_closure_depths_cycles_and_exclusions(spark):
    members = graph_links(spark)
    excl = spark.createDataFrame([("Category:Excl",)], "title string")
    got = {(r.category, r.min_depth) for r in
           cat.category_closure(members, seeds(spark, "Category:R"), 10, excl).collect()}
    assert got == {("Category:R", 0), ("Category:A", 1), ("Category:B", 1), ("Category:C", 2)}
    assert cat.category_closure(members, seeds(spark, "Category:R"), -1, excl).count() == 0
    assert cat.category_closure(members, seeds(spark, "Category:Excl"), 3, excl).count() == 0
    lone = cat.category_closure(members, seeds(spark, "Category:Nowhere"), 3, excl).collect()
    assert [(r.seed, r.category, r.min_depth) for r in lone] == [
        ("Category:Nowhere", "Category:Nowhere", 0)]


def test_unrepeated_articles_drop_repeats_per_level(spark):
    members = graph_links(spark)
    excl = spark.createDataFrame([("Category:Excl",)], "title string")
    got = {r.page_id for r in
           cat.unrepeated_articles(members, seeds(spark, "Category:R"), 1, excl).collect()}
    assert got == {100, 1, 3}
    every = {r.page_id for r in
             cat.category_articles(members, seeds(spark, "Category:R"), 1, excl).collect()}
    assert got <= every


def test_path_counts_count_walks_through_cycles(spark):
    members = graph_links(spark)
    out = {r.page_id: r.n_paths for r in
           cat.article_path_counts(members, seeds(spark, "Category:R"), 5).collect()}
    # walks R->A->C->A->C... reach A at lengths 1, 3, 5 and C at 2, 4
    assert out[1] == Decimal(3) and out[4] == Decimal(2) and out[2] == Decimal(3 + 1)
    assert out[100] == Decimal(1) and out[5] == Decimal(1)


def test_category_cycles(spark):
    members = graph_links(spark)
    got = {(r.category, r.cycle_length) for r in cat.category_cycles(members).collect()}
    assert got == {("Category:A", 2), ("Category:C", 2)}


def test_line_diffs_and_coverage(spark):
    df = raw(spark, [
        dict(rev_id=1, parent_id=0, content="a\nb\nb", size=5),
        dict(rev_id=2, parent_id=1, content="b\nc", size=3),
        dict(rev_id=3, parent_id=99, content="z", size=1),
        dict(rev_id=4, parent_id=2, content="", size=0),
        dict(rev_id=5, parent_id=4, content=None, size=None),
    ])
    landing = land.revision_landing(df)
    got = {(r.rev_id, r.line, r.delta) for r in diffs.revision_line_diffs(landing).collect()}
    assert got == {(1, "a", 1), (1, "b", 2), (2, "a", -1), (2, "b", -1), (2, "c", 1),
                   (4, "b", -1), (4, "c", -1), (4, "", 1), (5, "", -1)}
    sizes = {r.rev_id: tuple(r)[2:] for r in
             diffs.revision_change_sizes(landing, diffs.revision_line_diffs(landing)).collect()}
    assert sizes == {1: (3, 0, 5), 2: (1, 2, -2), 4: (1, 2, -3), 5: (0, 1, 0)}
    cov = diffs.history_coverage(df).collect()[0]
    assert (cov.n_revisions, cov.n_gaps, cov.is_complete, cov.resume_rev_id) == (5, 1, False, 99)


def test_line_diffs_move_texts_not_lines(spark):
    landing = land.revision_landing(raw(spark, [dict(rev_id=1, parent_id=0, content="a\nb"),
                                                dict(rev_id=2, parent_id=1, content="b")]))
    found = diffs.revision_line_diffs(landing)
    assert {(r.rev_id, r.line, r.delta) for r in found.collect()} == {
        (1, "a", 1), (1, "b", 1), (2, "a", -1)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")


def test_line_diffs_move_each_text_once_for_all_its_children(spark):
    landing = land.revision_landing(raw(spark, [
        dict(rev_id=1, parent_id=0, content="a\na\na\nb\n\n"), dict(rev_id=2, parent_id=1, content="a\nb\nb\n\n\n"),
        dict(rev_id=3, parent_id=1, content="\na\nb\na\na\n")]), ["page_id", "rev_id", "parent_id", "content"])
    found = diffs.revision_line_diffs(landing)
    assert {(r.rev_id, r.line, r.delta) for r in found.collect()} == {
        (1, "a", 3), (1, "b", 1), (1, "", 2), (2, "a", -2), (2, "b", 1), (2, "", 1)}
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_change_sizes_move_no_texts(spark, tmp_path):
    from revgraph.plans import changes

    raw(spark, [dict(rev_id=1, parent_id=0, content="a\na\nb", size=5), dict(rev_id=2, parent_id=1, content="b", size=1),
                dict(rev_id=2, parent_id=1, content="b\nc\nc", size=1), dict(rev_id=3, parent_id=2, content=None),
                dict(rev_id=4, parent_id=2, content="", size=0), dict(rev_id=5, parent_id=99, content="x")]
        ).write.parquet(f"{tmp_path}/raw_revisions.parquet")
    found = changes.revision_change_sizes(spark, str(tmp_path))
    sizes = {r.rev_id: (r.lines_added, r.lines_removed) for r in found.collect()}
    assert sizes == {1: (3, 0), 2: (2, 2), 3: (0, 3), 4: (1, 3)}
    assert "split(" not in found._jdf.queryExecution().executedPlan().toString()


def test_landing_digests_take_the_same_copies_and_move_no_texts(spark):
    df = raw(spark, [dict(rev_id=1, content="a"), dict(rev_id=1, content="b"), dict(rev_id=1, content=None),
                     dict(rev_id=2, content="c"), dict(rev_id=2, content="c"), dict(rev_id=3, content=None)])
    found = land.landing_digests(df, ["rev_id", "content"])
    expected = land.revision_landing(df, ["rev_id", "content"]).select(
        "rev_id", F.md5(F.col("content").cast("binary")))
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.toDF("rev_id", "content").collect()))


def test_server_diff_lines(spark):
    # a made-up rendered diff with one added, one deleted and one context line
    html = ('<tr><td class="diff-marker">+</td><td class="diff-addedline"><div>new &amp; '
            '<ins class="diffchange">bold</ins></div></td></tr>'
            '<tr><td class="diff-context"><div>same</div></td></tr>'
            '<tr><td class="diff-marker">−</td><td class="diff-deletedline"><div>old &lt;x&gt;'
            '</div></td></tr>')
    store = spark.createDataFrame([(1, 10, 100, html), (2, 10, 101, None)],
                                  "store_id bigint, page_id bigint, rev_id bigint, diff string")
    got = [tuple(r) for r in diffs.server_diff_lines(store).orderBy("position").collect()]
    assert got == [(1, 10, 100, 0, "added", "new & bold"), (1, 10, 100, 1, "removed", "old <x>")]


def test_server_diff_lines_of_newer_diffs(spark):
    # Made-up cells with a second class, an empty line, and wikitext that looks like a cell.
    html = ('<td class="diff-marker" data-marker="+"></td><td class="diff-addedline diff-side-added">'
            '<br /></td><td class="diff-context"><div>&lt;td class=&quot;diff-addedline&quot;&gt;</div></td>'
            '<td class="diff-deletedline diff-side-deleted"><div>a <del>Old</del>er\nline</div></td>')
    store = spark.createDataFrame([(1, 10, 100, html, T0)],
                                  "store_id bigint, page_id bigint, rev_id bigint, diff string, ts timestamp")
    assert [tuple(r)[3:] for r in diffs.server_diff_lines(store).orderBy("position").collect()] == [
        (0, "added", ""), (1, "removed", "a Older\nline")]
    words = {r["word"]: (r["n_added"], r["n_removed"]) for r in diffs.daily_word_changes(store).collect()}
    assert words == {"a": (0, 1), "older": (0, 1), "line": (0, 1)}


def test_category_cohorts_keep_template_quirks(spark):
    templates = spark.createDataFrame([("mine", "Category{0} mine"), ("storms", "Category:{0}_x")],
                                      "topic string, template string")
    members = cat.category_members(links(spark, [("Category:1999 x", "page", 1, "p")]))
    got = {tuple(r) for r in cat.category_cohorts(templates, members, 1999, 2001, 2000).collect()}
    assert ("storms", 1999, "pre", "Category:1999 x", True) in got
    assert ("mine", 2001, "post", "Category2001 mine", False) in got
    assert len(got) == 6
    assert cat.category_cohorts(templates, members, 2001, 1999).count() == 0


def test_coedit_pairs_same_with_many_blocks(spark, data_root):
    from revgraph.operators import network as nw
    from revgraph.plans.common import Inputs

    edges = nw.page_editor_edges(Inputs(spark, f"{data_root}/sf0.01").cleaned(["page_id"]))
    whole = nw.coedit_edges(edges)
    split = nw.coedit_edges(edges, block=3)
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0
    assert whole.count() > 0


def f1_members(spark, cycle=False):
    rows = [("Category:R", "subcat", None, "Category:A"), ("Category:R", "subcat", None, "Category:B"),
            ("Category:A", "subcat", None, "Category:A1"), ("Category:A", "subcat", None, "Category:A2"),
            ("Category:B", "subcat", None, "Category:X"), ("Category:R", "page", 0, "p0"),
            ("Category:A", "page", 1, "p1"), ("Category:A", "page", 2, "p2"),
            ("Category:B", "page", 2, "p2"), ("Category:B", "page", 3, "p3"),
            ("Category:A1", "page", 3, "p3"), ("Category:A1", "page", 4, "p4"),
            ("Category:A2", "page", 3, "p3"), ("Category:A2", "page", 4, "p4"),
            ("Category:X", "page", 5, "p5")]
    if cycle:
        rows.append(("Category:X", "subcat", None, "Category:R"))
    return cat.category_members(links(spark, rows))


F1_CASES = [
    (-1, None, set(), set(), set()),
    (0, None, {"R"}, {0}, {0}),
    (1, None, {"R", "A", "B"}, {0, 1, 2, 3}, {0, 1, 3}),
    (2, None, {"R", "A", "B", "A1", "A2", "X"}, {0, 1, 2, 3, 4, 5}, {0, 1, 3, 5}),
    (2, "Category:B", {"R", "A", "A1", "A2"}, {0, 1, 2, 3, 4}, {0, 1, 2}),
    (2, "p3", {"R", "A", "B", "A1", "A2", "X"}, {0, 1, 2, 4, 5}, {0, 1, 5}),
    (2, "Category:R", set(), set(), set()),
]


def test_hand_worked_selections(spark):
    members = f1_members(spark)
    for depth, excluded, cats, arts, unrep in F1_CASES:
        excl = (spark.createDataFrame([(excluded,)], "title string") if excluded else None)
        s = seeds(spark, "Category:R")
        got_c = {r.category.removeprefix("Category:") for r in
                 cat.category_closure(members, s, depth, excl).collect()}
        got_a = {r.page_id for r in cat.category_articles(members, s, depth, excl).collect()}
        got_u = {r.page_id for r in cat.unrepeated_articles(members, s, depth, excl).collect()}
        assert (got_c, got_a, got_u) == (cats, arts, unrep), (depth, excluded)


def test_cycle_back_to_the_seed_changes_nothing(spark):
    plain, looped = f1_members(spark), f1_members(spark, cycle=True)
    s = seeds(spark, "Category:R")
    for fn in (cat.category_closure, cat.category_articles):
        a = fn(plain, s, 2).drop("min_depth") if fn is cat.category_articles else fn(plain, s, 2)
        b = fn(looped, s, 10).drop("min_depth") if fn is cat.category_articles else fn(looped, s, 10)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_identity_examples(spark):
    df = raw(spark, [
        dict(rev_id=1, user_name="Alice", raw_user_id=42),
        dict(rev_id=2, anon="", user_name="192.0.2.1", raw_user_id=0),
    ])
    landing = land.revision_landing(df)
    resolved = {r.rev_id: r.user_id for r in land.resolve_editors(landing).collect()}
    pooled = {r.rev_id: r.user_id for r in land.resolve_editors_pooled(landing).collect()}
    assert resolved == {1: "42", 2: "192000002001"}
    assert pooled == {1: "42", 2: "1920000020010000000000"}


def test_json_key_counts_see_presence_flags(spark):
    from revgraph.operators.profiling import json_key_counts

    # made-up API revision items: one anonymous, one with a null comment
    records = spark.createDataFrame([('{"revid": 1, "anon": "", "user": "1.2.3.4"}',),
                                     ('{"revid": 2, "user": "Ann", "comment": null}',)], "value string")
    got = {r.key: r.n_records for r in json_key_counts(records).collect()}
    assert got == {"revid": 2, "anon": 1, "user": 2, "comment": 1}


def test_cycle_lengths_self_loop_and_long_cycle(spark):
    members = cat.category_members(links(spark, [
        ("Category:S", "subcat", None, "Category:S"),
        ("Category:P", "subcat", None, "Category:Q1"), ("Category:Q1", "subcat", None, "Category:Q2"),
        ("Category:Q2", "subcat", None, "Category:Q3"), ("Category:Q3", "subcat", None, "Category:Q1"),
        ("Category:Q3", "subcat", None, "Category:Leaf"), ("category:q2", "subcat", None, "Category:Q3"),
    ]))
    got = {(r.category, r.cycle_length) for r in cat.category_cycles(members).collect()}
    assert got == {("Category:S", 1), ("Category:Q1", 3), ("Category:Q2", 3), ("Category:Q3", 3)}


def test_coverage_ignores_null_parents(spark):
    df = raw(spark, [
        dict(page_id=1, rev_id=10, parent_id=0), dict(page_id=1, rev_id=11, parent_id=None),
        dict(page_id=1, rev_id=12, parent_id=11), dict(page_id=2, rev_id=20, parent_id=None),
        dict(page_id=3, rev_id=30, parent_id=29), dict(page_id=3, rev_id=31, parent_id=28),
    ])
    got = {r.page_id: tuple(r)[1:] for r in diffs.history_coverage(df).collect()}
    assert got == {1: (3, 0, True, None), 2: (1, 0, False, None), 3: (2, 2, False, 29)}


def test_hub_edges_are_joined_in_several_parts(spark):
    edges = spark.range(3000).select(F.lit("a").alias("src"), F.concat(
        F.lit("n"), F.col("id").cast("string")).alias("dst"))
    found = nw.connected_components(edges).select("component", "size").distinct().collect()
    assert [tuple(r) for r in found] == [("a", 3001)]


def test_titles_are_cleaned_once(spark):
    links = spark.createDataFrame([("Category:Foo_", "page", 5, "X ", None)],
                                  "category string, member_type string, member_id bigint, "
                                  "member_title string, fetched_at timestamp")
    lines = spark.createDataFrame([("categories", "Category:Foo_"), ("categories", "-Category:Baz")],
                                  "list_name string, value string")
    prepared = tl.prepare_titles(lines)
    members = cat.category_members(links)
    found = cat.category_articles(members, tl.seed_titles(prepared, "categories"), 1)
    assert [r.page_id for r in found.collect()] == [5]


def test_an_exclusion_that_ends_in_a_space_is_one(spark, scratch):
    # The title "Foo_" becomes "Foo " both in the list and in the listing.
    tables = {
        "title_lists": ("list_name string, line_no int, value string",
                        [("categories", 0, "Category:A"), ("exclusions", 0, "Foo_")]),
        "category_links": ("category string, member_type string, member_id bigint,"
                           " member_title string, fetched_at timestamp",
                           [("Category:A", "page", 1, "Foo_", None), ("Category:A", "page", 2, "B", None)]),
        "raw_revisions": (RAW_REVISIONS, [])}
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    assert [tuple(r) for r in crawl.exclusion_impact(spark, scratch).collect()] == [
        ("Category:A", 1, "excluded_title", 0)]


def test_authorship_brings_only_current_lines_to_their_page_and_no_texts(spark, monkeypatch):
    # Made-up texts: a line removed and restored, a repeated and an unnamed one, and a tie in time.
    rows = [(1, 1, 10, "a", "one\ntwo"), (1, 2, 20, "b", "two\n\nthree\nthree"), (1, 4, 30, None, "One\nfour"),
            (1, 3, 30, "c", "four"), (1, 5, 40, "d", "one\nthree\nfour\nOne\nfive é"),
            (2, 6, 10, "a", "gone"), (2, 7, 20, "b", "\n"), (3, 8, 10, None, "alone"), (None, 9, 10, "a", "lost")]
    texts = spark.createDataFrame(
        [(page, rev, ts, "registered", name, name, text) for page, rev, ts, name, text in rows],
        "page_id int, rev_id int, ts int, editor_kind string, user_id string, user_name string, content string")
    monkeypatch.setattr(page_texts, "cut_lineage", lambda df: df)
    found = page_texts.text_authorship(texts)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert not any("line#" in row for row in plan.splitlines() if "Exchange" in row or "Aggregate" in row)
    assert sorted((r["page_id"], r["user_name"] or "", r["n_lines"], r["n_chars"], r["share"])
                  for r in found.collect()) == [
        (1, "", 1, 3, 3 / 21), (1, "a", 1, 3, 3 / 21), (1, "b", 1, 5, 5 / 21), (1, "c", 1, 4, 4 / 21),
        (1, "d", 1, 6, 6 / 21), (3, "", 1, 5, 1.0)]
