"""The manifest and its proofs against a plain recursive version."""

import hashlib
import zlib

import pytest

from revgraph.llm.manifest import build_manifest, document_manifest, fold, prove

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, tree int, row string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text, *_):
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in fields])


def climb(nodes):
    """The top of a list of digests, and each one's siblings from the bottom up."""
    proofs = [[] for _ in nodes]
    members = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for own in run:
                for k in members[own]:
                    proofs[k].append(([nodes[o] for o in run if o < own],
                                      [nodes[o] for o in run if o > own]))
        members = [[k for own in run for k in members[own]] for run in runs]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], proofs


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    grown = [climb([leaf(*r) for r in trees[s]]) for s in names]
    root, upper = climb([top for top, _ in grown])
    for name, (subroot, proofs), above in zip(names, grown, upper):
        for row, proof in zip(trees[name], proofs):
            proof = proof + above
            text = row[4]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and text:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(*row[:4], text)
            for before, after in proof:
                folded = digest(*before, folded, *after)
            yield (str(row[0]), leaf(*row), subroot, root,
                   digest(*[d for b, a in proof for d in b + a]), folded, folded == root)


def documents(many):
    # Invented rows: a large source, single ones, nulls, repeated rows and columns named alike.
    rows = [(k, "hot", "en", k, f"Text É {k}", 1, "x") for k in range(many)]
    rows += [(1000 + k, f"one {k}", None, None, "ÀB c", 1, None) for k in range(20)]
    rows += [(2000, None, "de", 3, None, 2, "y"), (2001, None, "de", 0, "", 2, "y"),
             (None, "hot", None, None, "A", 3, "z")]
    return rows + [(7, "twice", "en", 1, "Same", 1, "x")] * 17


@pytest.mark.parametrize("rows", [documents(300), [(5, "s", None, 1, "B", 1, "x")],
                                  [(k, "s", None, 1, "B", 1, "x") for k in range(17)],
                                  [(k, f"s{k}", None, 1, "B", 1, "x") for k in range(17)]])
def test_equals_a_plain_tree(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = [(str(r[0]), *r[1:]) for r in document_manifest(spark, scratch).collect()]
    assert sorted(found) == sorted(expected(rows))


def test_no_rows(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert document_manifest(spark, scratch).count() == 0


def test_proofs_of_a_few_leaves(spark):
    rows = spark.createDataFrame([(k % 3, k, digest(str(k))) for k in range(100)],
                                 "part int, id int, leaf string")
    manifest = build_manifest(rows, "part", ["id"], "leaf")
    found = prove(manifest, manifest.leaves.where("row.id IN (4, 99)"))
    assert sorted(r["id"] for r in found.select("row.id").collect()) == [4, 99]
    roots = found.select(fold(found["row.leaf"], found["proof"]).alias("root")).distinct().collect()
    assert [r["root"] for r in roots] == [manifest.root]
