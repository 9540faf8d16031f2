import zlib

from revgraph.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id bigint, text string, shard int"


def test_even_bytes_and_gapless_slots(spark):
    rows = [(k, "same text" * 5 if k % 3 == 0 else "é%d " % k * (k % 40), 9) for k in range(2000)]
    rows += [(None, None, 9), (5, "", 9), (5, "", 9)]
    found = assign_shards(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == len(rows)
    assert sorted((r["doc_id"] or -1, r["size"], r["text_crc32"]) for r in found) == sorted(
        (k or -1 if k != 0 else -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))
        for k, t, _ in rows)
    sizes = [sum(r["size"] for r in found if r["shard"] == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in found)
    for shard in range(8):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_no_rows_and_one_row(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r["slot"] for r in assign_shards(
        spark.createDataFrame([(1, "a", 0)], SCHEMA)).collect()] == [0]


def test_written_shards_hold_all_records(spark, scratch):
    rows = [(k, "text %d" % (k % 7), k) for k in range(60)] + [(3, "text 3", 3)]
    records = spark.createDataFrame(rows, "doc_id bigint, text string, other int")
    write_shards(records, f"{scratch}/shards", shards=4)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(tuple, back.select("doc_id", "text", "other").collect())) == sorted(rows)
    assert {r[0] for r in back.select("shard").distinct().collect()} == {0, 1, 2, 3}
