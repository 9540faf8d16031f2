"""Reverts and who undoes whom, against a plain walk over each page."""

from revgraph.operators.network import with_vertices
from revgraph.plans import graph
from revgraph.plans.common import Inputs
from revgraph.testing import canonical_rows


def expected_edges(rows):
    pages, edges = {}, {}
    for r in rows:
        pages.setdefault(r.page_id, []).append(r)
    for page, revs in pages.items():
        revs.sort(key=lambda r: (r.ts, r.rev_id))
        for k, r in enumerate(revs):
            same = [j for j in range(k) if revs[j].content == r.content]
            if not same or same[-1] == k - 1:
                continue
            for undone in revs[same[-1] + 1:k]:
                if r.who and undone.who:
                    edges.setdefault((r.who, undone.who), []).append((page, r.rev_id, r.ts))
    return [(*pair, len({rev for _, rev, _ in hits}), len(hits), len({p for p, *_ in hits}),
             min(t for *_, t in hits), max(t for *_, t in hits)) for pair, hits in edges.items()]


def test_network_equals_a_plain_walk(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    kept = with_vertices(Inputs(spark, tables).cleaned(["page_id", "content"])).where(
        "content IS NOT NULL AND ts IS NOT NULL").selectExpr(
        "page_id", "rev_id", "ts", "content",
        "CASE WHEN editor_kind NOT IN ('hidden', 'conversion', 'masked_ip') THEN editor END AS who")
    expected = expected_edges(kept.collect())
    assert expected
    found = graph.revert_network(spark, tables, f"{scratch}/out")
    assert canonical_rows(found.collect()) == canonical_rows(expected)
    assert canonical_rows(graph.revert_network(spark, tables).collect()) == canonical_rows(expected)
    reverts = spark.read.parquet(f"{scratch}/out/reverts")
    assert reverts.where("restored_rev_id IS NULL").count() == 0
