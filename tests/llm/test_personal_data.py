import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from revgraph.llm.personal_data import (
    KINDS, LOOSE_NUMBER, STRICT, SpanModel, document_personal_data, find_personal_data,
    fit_span_model, located, redact_personal_data)

NO_MODEL = SpanModel([], [], {})

# Invented addresses and numbers; 4111 1111 1111 1111 is a well-known test card number.
TEXTS = [
    "Mail a.b@example.org or x@localhost, é c_d@mail.example.com.x@y.org!",
    "a@b.com_x@y.org", "1.2.3.4.5.6.7.8 and 256.1.1.1 and 010.000.1.255 v1.2.3",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; 4111-1111-1111-1111",
    "+1 (743) 555-3824 or +12 or + 49 30 1234567 or +49 (0)30-1234567.", "é" * 50 + "+4930123456",
    "7" * 3000, "a" * 3000 + "@", "1 " * 2000, "", None, "no data at all",
    "12345678901234567890 +1234567890123456", "a@b.c" + ".d" * 3000]


def luhn(digits):
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10))
                for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+",
                 lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    return [(kind, m.start(), m.end()) for kind in KINDS
            for m in re.finditer(rules[kind][0], text or "") if rules[kind][1](m[0])]


def test_certain_spans_equal_plain_rules(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in find_personal_data(df, NO_MODEL).collect()}
    for k, text in enumerate(TEXTS):
        assert [tuple(s) for s in found[k]["certain"]] == expected(text), text
        assert found[k]["spans"] == found[k]["certain"]


def test_numbers_are_looked_for_only_where_one_can_begin(spark):
    # Made-up numbers at the start and end of texts, side by side and after brackets.
    texts = [*TEXTS, "(030) 123 45 67", "((030) 1234567(030) 1234567", "x12345678 (1234567890", "1.2.3.4(12.34.56.78)"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for pattern, plain, first in (
            (LOOSE_NUMBER, r"(?<![0-9])\(?[0-9][0-9() ./-]{6,}[0-9]", "(?=[0-9(])"),
            (STRICT["ip"], r"[0-9]+(?:\.[0-9]+){3}", "(?=[0-9])")):
        assert pattern.startswith(first)
        found = df.select("doc_id", located(F.coalesce("text", F.lit("")), pattern).alias("spans"))
        for row in found.collect():
            assert [(s["start"], s["end"]) for s in row["spans"]] == [
                m.span() for m in re.finditer(plain, texts[row["doc_id"]] or "")]


def test_redaction_keeps_the_rest_of_the_text(spark):
    df = spark.createDataFrame(
        [(1, "é call +1 (743) 555-3824 or a@b.org.", 36, "x"), (2, None, None, "y"), (3, "", 0, "z")],
        "doc_id bigint, text string, n_chars int, spans string")
    out = redact_personal_data(df, NO_MODEL)
    assert out.schema == df.schema
    assert sorted(map(tuple, out.collect())) == [
        (1, "é call <phone> or <email>.", 26, "x"), (2, None, None, "y"), (3, "", 0, "z")]


@pytest.fixture(scope="module")
def trained(spark):
    """Invented texts with phone numbers, and other long numbers in prose."""
    rows = [(k, f"please call +{k % 9 + 1} ({200 + k % 700}) 555-{1000 + k} now") for k in range(300)]
    rows += [(1000 + k, f"the value {k * 7919 % 99999999 + 10**8} was found in row") for k in range(300)]
    return fit_span_model(spark.createDataFrame(rows, "doc_id bigint, text string"))


def test_trained_model_adds_proposals_in_a_known_format(spark, trained):
    df = spark.createDataFrame(
        [(1, "please call 1 (743) 555-3824 now"), (2, "the value 123456789 was found")],
        "doc_id bigint, text string")
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in
             find_personal_data(df, trained).collect()}
    assert spans == {1: [("phone", 12, 28)], 2: []}


def test_training_without_cases_accepts_nothing(spark):
    model = fit_span_model(spark.createDataFrame([], "doc_id bigint, text string"))
    df = spark.createDataFrame([(1, "call 1 (743) 555-3824")], "doc_id bigint, text string")
    assert find_personal_data(df, model).first()["spans"] == []


def test_common_forms_outside_the_strict_patterns_are_found(spark):
    # Invented addresses and numbers; most are masked or lack the plus sign.
    rows = [(k, f"write to name{k} [at] host{k % 7}.org. Then call ({200 + k % 700}) 555-{1000 + k} now")
            for k in range(300)]
    rows += [(1000 + k, f"a{k}@example.org or +1 ({200 + k}) 555-{2000 + k}") for k in range(100)]
    values = [(2000 + k, f"the value {k * 7919 % 99999999 + 10**8} was found on 2024-01-{10 + k % 20} 10")
              for k in range(300)]
    for others in (values, []):
        docs = spark.createDataFrame(rows + others, "doc_id bigint, text string")
        out = redact_personal_data(docs, fit_span_model(docs))
        texts = {r["doc_id"]: r["text"] for r in out.collect()}
        assert {texts[k] for k in range(300)} == {"write to <email>. Then call <phone> now"}
        assert all(texts[k] == text for k, text in others)


def test_texts_with_very_many_finds(spark, trained):
    # Made-up addresses and numbers, more than are worked on at a time.
    text = " é ".join(f"+49 30 {10**7 + k}" if k % 3 else f"10.{k % 300}.0.{k % 256}" for k in range(1500))
    df = spark.createDataFrame([(1, text), (2, f"{text} and 1 (743) 555-3824")], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in find_personal_data(df, trained).collect()}
    assert [tuple(s) for s in found[1]["certain"]] == expected(text)
    assert found[2]["certain"] == found[1]["certain"]
    assert ("phone", len(text) + 5, len(text) + 21) in map(tuple, found[2]["spans"])


def test_every_document_counts_in_training(spark):
    # Invented addresses, only in the documents whose ids have the largest hashes of 6,000.
    ids = spark.range(6000).select(F.col("id").alias("doc_id"), F.row_number().over(
        Window.orderBy(F.xxhash64("id"))).alias("place"))
    docs = ids.select("doc_id", F.when(F.col("place") > 5000, F.concat(
        F.lit("write to name"), "doc_id", F.lit(" [at] host.org"))).otherwise("nothing").alias("text"))
    model = fit_span_model(docs)
    found = find_personal_data(docs.where("text != 'nothing'").limit(5), model)
    assert [len(r["spans"]) for r in found.collect()] == [1] * 5


def test_texts_are_searched_once_for_training_and_finding(spark, scratch):
    # The texts are made up; ids may repeat or be missing.
    rows = [*enumerate(TEXTS), (1, "call 1 (743) 555-3824"), (None, "a@b.org")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    out = document_personal_data(spark, scratch)
    assert "documents.parquet" not in out._jdf.queryExecution().executedPlan().toString()
    count = lambda text: tuple(sum(kind == k for k, *_ in expected(text)) for kind in KINDS)
    found = [(r["doc_id"], tuple(r[f"n_{kind}"] for kind in KINDS)) for r in out.collect()]
    assert sorted(found, key=str) == sorted(((doc_id, count(text)) for doc_id, text in rows), key=str)
