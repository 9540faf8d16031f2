import random

import corpus_pipeline


def words(rng, n):
    return " ".join("w%d" % rng.randrange(3000) for _ in range(n))


def test_stages_drop_and_keep_the_right_documents(spark, scratch):
    # Invented documents: plain ones, copies, a benchmark leak, an insult and a phone number.
    rng = random.Random(4)
    rows = [(k, words(rng, 80), "xx") for k in range(60)]
    rows += [(100 + k, f"{words(rng, 30)} snorbag {words(rng, 30)}", "xx") for k in range(40)]
    item = words(rng, 30)
    rows += [(200, rows[7][1], "xx"), (201, rows[8][1] + " end", "xx"), (8, rows[8][1], "xx"),
             (202, f"{words(rng, 200)} {item} {words(rng, 200)}", "xx"),
             (203, f"call +1 (743) 555-3824 {words(rng, 40)}", "xx"), (204, None, None), (205, "", "xx")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(100 <= k < 140)) for k, *_ in rows if k < 140],
                          "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(
        f"{scratch}/benchmark.parquet")

    at = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        at = stage(spark, at, scratch)
        assert at.schema == docs.schema, name
    left = {r["doc_id"]: r["text"] for r in at.collect()}
    assert sorted(left) == [*range(60), 203, 204, 205]
    assert left[203].startswith("call <phone> w") and left[204] is None
    assert left[5] == rows[5][1]

    result = corpus_pipeline.run(spark, scratch)
    assert sorted(r["doc_id"] for r in result.where("restored").collect()) == sorted(left)


def test_different_texts_under_one_id_stay(spark, scratch):
    # Invented texts; two share an id, and two rows have none.
    rng = random.Random(5)
    a, b, c, d = (words(rng, 40) for _ in range(4))
    rows = [(1, a, "x"), (1, b, "x"), (1, b, "x"), (2, b + " end", "x"), (3, c, "x"), (3, None, "x"),
            (None, d, "x"), (None, "", "x"), (4, d, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    texts = [r["text"] for r in left.collect()]
    assert sorted(t or "" for t in texts) == sorted([a, b, c, d, "", ""]) or sorted(
        t or "" for t in texts) == sorted([a, b + " end", c, d, "", ""])
