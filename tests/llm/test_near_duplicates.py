import random
import re

from revgraph.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id bigint, text string, component_id int"


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def expected_groups(rows):
    sets = {doc_id: shingles(text) for doc_id, text, _ in rows}
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {k: (len(sets[k]), group[k]) for k in sets}


def found_groups(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"])
            for r in near_duplicate_groups(df).collect()}


def test_groups_equal_brute_force(spark):
    # Invented words; one base text has many altered copies, all share a common passage.
    rng = random.Random(3)
    word = lambda: "w%d" % rng.randrange(5000)
    passage = " ".join(word() for _ in range(12))
    base = [word() for _ in range(90)]
    texts = [" ".join(word() for _ in range(rng.randrange(5, 120))) + " " + passage
             for _ in range(40)]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(0, 6)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [texts[0].upper(), texts[0], "one two", "ONE  two", "one", "", " \n ", None, passage]
    rows = [(k, text, None) for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found_groups(df) == expected_groups(rows)


def test_no_rows_and_null_ids(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = near_duplicate_groups(spark.createDataFrame(
        [(None, "a b c d e f", 1), (4, "a b c d e f", 1), (4, "a b c d e f", 1)], SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in rows) == [(0, 4), (4, 4), (4, 4)]


def test_near_copies_without_ids_and_pairs_around_the_limit(spark):
    # Two texts of 24 shingles; changing the last words leaves 22, 21 or 20 of them shared.
    base = [f"w{k}" for k in range(28)]
    changed = lambda n: " ".join(base[:-n] + [f"x{k}" for k in range(n)])
    rows = near_duplicate_groups(spark.createDataFrame(
        [(5, " ".join(base), 1), (None, changed(2), 1), (6, changed(3), 1)], SCHEMA)).collect()
    # 100 * 22 >= 80 * 26, but 100 * 21 < 80 * 27; the last two texts share only 21, too.
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in rows) == [(0, 5), (5, 5), (6, 6)]
    unnamed = near_duplicate_groups(spark.createDataFrame(
        [(None, " ".join(base), 1), (None, changed(2), 1)], SCHEMA)).collect()
    assert [r["component_id"] for r in unnamed] == [None, None]
