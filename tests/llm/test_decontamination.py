import random
import re

from revgraph.llm.decontamination import drop_contaminated, find_contained_items


def frames(spark, docs, items):
    return (spark.createDataFrame(docs, "doc_id bigint, text string, item_id string"),
            spark.createDataFrame(items, "item_id bigint, text string, doc_id int"))


def test_finds_items_at_the_threshold(spark):
    item = " ".join(f"word{k}" for k in range(24))  # 20 shingles
    cut = " ".join(f"word{k}" for k in range(20))  # 16 of them: exactly 80 percent
    less = " ".join(f"word{k}" for k in range(19))
    filler = " ".join(f"other{k}" for k in range(3000))
    docs, items = frames(
        spark,
        [(1, f"{filler} {item.upper()}, {filler}", "x"), (2, f"{filler} {cut} end", "x"),
         (3, f"{less} end", "x"), (4, filler, "x"), (5, None, "x"), (6, "", "x"),
         (None, item, "x"), (7, item.replace(" ", " -- "), "x"), (7, item, "x"),
         (8, "it is Too, short.", "x"), (9, "short too", "x")],
        [(10, item, 0), (11, "too short", 0), (12, None, 0), (None, item, 0)])
    found = {(r["doc_id"], r["item_id"]): r["shared"] for r in
             find_contained_items(docs, items).collect()}
    assert found == {(1, 10): 20, (2, 10): 16, (7, 10): 20, (8, 11): 1}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 4, 5, 6, 8, 9]


def test_no_rows(spark):
    docs, items = frames(spark, [], [])
    assert find_contained_items(docs, items).count() == 0


def shingle_set(text, width):
    words = re.findall(r"[a-z0-9]+", (text or "").lower())
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}


def test_equals_a_comparison_of_all_pairs(spark):
    # Invented words, few enough for chance overlaps; documents hold parts of items.
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    items = [(k, " ".join(words(rng.choice([2, 4, 5, 6, 9, 20, 47, 90]))), 0) for k in range(60)]
    docs = []
    for k in range(150):
        part = rng.choice(items)[1].split()
        cut = rng.randrange(1 + len(part) // 4)
        docs.append((k, " ".join(words(rng.randrange(60)) + part[cut:] + words(30)), "x"))
    expected = {}
    for doc_id, text, _ in docs:
        for item_id, item, _ in items:
            width = min(5, len(item.split()))
            wanted = shingle_set(item, width)
            shared = len(wanted & shingle_set(text, width))
            if 10 * shared >= 8 * len(wanted):
                expected[doc_id, item_id] = shared
    found = find_contained_items(*frames(spark, docs, items)).collect()
    assert {(r["doc_id"], r["item_id"]): r["shared"] for r in found} == expected
    assert len(expected) > 50
