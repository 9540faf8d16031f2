import hashlib
import random
from collections import Counter

from revgraph.llm.repeats import WINDOW, remove_repeats


def expected(rows):
    data = [(k, (text or "").encode()) for k, text in rows]
    seen = Counter(d[i:i + WINDOW] for _, d in data for i in range(len(d) - WINDOW + 1))
    out = []
    for k, d in data:
        gone = [False] * len(d)
        for i in range(len(d) - WINDOW + 1):
            if seen[d[i:i + WINDOW]] > 1:
                gone[i:i + WINDOW] = [True] * WINDOW
        rest = bytes(x for x, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((k, len(d), sum(gone), spans, hashlib.sha256(rest).hexdigest()))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    long, edge, short = letters(350), "x" * WINDOW, letters(150)
    rows = [(1, letters(300) + long + letters(90)), (2, long), (3, letters(40) + long[:230]),
            (4, edge), (5, "y" + edge), (6, "ab" * 180), (7, short), (8, short), (9, short + short),
            (10, letters(600)), (10, letters(500)), (11, None), (12, ""), (None, letters(220)),
            (13, edge + letters(30) + edge), (14, long + long)]
    rows += [(15, rows[9][1]), (16, rows[9][1])]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert sorted(map(tuple, remove_repeats(df).collect()), key=str) == expected(rows)


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
