import random

from revgraph.llm import toxicity
from revgraph.llm.toxicity import (
    fit_toxicity, score_toxicity, train, training_sample, within_bounds)

#: Made-up insults and harmless words.
INSULTS = ["snorbag", "flimwit", "grubnose"]
WORDS = ["table", "river", "morning", "window", "garden", "letter", "music", "bridge", "paper",
         "summer", "cloud", "engine", "number", "people", "story", "village"]


def corpus(n, seed):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        words = [rng.choice(WORDS) + rng.choice(["", "s", "er"]) for _ in range(rng.randrange(10, 60))]
        toxic = int(k % 4 == 0)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((k, " ".join(words), toxic))
    return rows


def test_finds_insults_with_changed_letters_in_unseen_texts():
    rows = corpus(400, 1)
    model = train([t for _, t, _ in rows], [y for *_, y in rows])
    table = model.table()
    score = lambda texts: model.probabilities(model.margins(texts, table))
    unseen = corpus(400, 2)
    found = score([t for _, t, _ in unseen])
    right = sum((p >= 0.7) == bool(y) for p, (*_, y) in zip(found, unseen))
    assert right >= 396
    changed = ["you snorxbag", "a f l i m w i t there", "g.r.u.b.n.o.s.e!", "fl1mwit river"]
    assert (score(changed) > score(["the garden and the river"] * 4)).all()
    assert (score(changed) >= 0.5).sum() >= 3


def test_scores_odd_rows_and_keeps_columns(spark):
    rows = corpus(120, 3)
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows], "doc_id bigint, text string, toxic string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows] + [(1, None), (None, 1), (999, 1)],
                                   "doc_id bigint, toxic int")
    model = fit_toxicity(docs, labels)
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, "snorbag " * 40_000, "c"),
                                 (3, "日本", "d"), (3, "日本", "d")],
                                "doc_id bigint, text string, toxic string")
    found = score_toxicity(odd, model, name="score")
    assert found.columns == ["doc_id", "text", "toxic", "score"]
    scores = {r["toxic"]: r["score"] for r in found.collect()}
    assert scores["c"] > 0.7 and max(scores[k] for k in "abd") < 0.3


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert score_toxicity(docs, model).count() == 0
    assert 0 <= model.probabilities(model.margins(["any text"], model.table()))[0] < 0.7


def test_finds_insults_with_several_gaps_and_short_ones():
    rng = random.Random(5)
    # Made-up insults, the last one of three letters.
    insults = ["snorbag", "flimwit", "zug"]
    rows = [(f"{t} {rng.choice(insults)}" if y else t, y)
            for _, t, y in ((k, " ".join(rng.choices(WORDS, k=20)), int(k % 4 == 0)) for k in range(400))]
    model = train([t for t, _ in rows], [y for _, y in rows])
    table = model.table()
    score = lambda words: model.probabilities(model.margins([f"river {w} window" for w in words], table))
    assert (score(["sn.or.b.ag", "s**n**o**r**b**a**g", "fli**mw**it", "zug", "z.u.g", "z--ug"]) >= 0.7).all()
    assert (score(["snorxxbag", "fxlximxwit"]) >= 0.7).all()
    assert score(["garden"])[0] < 0.3


def test_learns_insults_in_any_script():
    rng = random.Random(6)
    # Made-up words in Cyrillic and Greek letters; the first of each list stands for an insult.
    for insult, *words in (["брюмзак", "стол", "река", "утро", "окно", "сад", "письмо", "мост"],
                           ["ζουρμπακ", "τραπέζι", "ποτάμι", "πρωί", "κήπος", "γράμμα", "γέφυρα"]):
        rows = [(" ".join(rng.choices(words, k=15) + [insult] * (k % 4 == 0)), int(k % 4 == 0))
                for k in range(200)]
        model = train([t for t, _ in rows], [y for _, y in rows])
        texts = [f"{words[0]} {insult}", f"{words[0]} {insult[:3]}.{insult[3:]}", f"{words[0]} {words[1]}"]
        scores = model.probabilities(model.margins(texts, model.table()))
        assert min(scores[:2]) >= 0.7 and scores[2] < 0.3


def test_learns_from_a_bounded_number_of_bytes(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MOST_BYTES", 5000)
    docs = spark.createDataFrame([(k, "é" * 500) for k in range(60)] * 2, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)], "doc_id bigint, toxic int")
    docs = docs.union(spark.createDataFrame([(61, "a" * 60_000), (62, None)], docs.schema))
    sample = training_sample(docs, labels).collect()
    assert {r["doc_id"] for r in sample} <= set(range(60))
    assert sorted(toxic for _, toxic in within_bounds(sample)) == [0] * 5 + [1] * 5


def test_numbers_are_no_insults():
    model = train([t for _, t, _ in corpus(400, 8)], [y for *_, y in corpus(400, 8)])
    codes = ["w%d" % (k * 7919 % 100_000) for k in range(3000)]
    scores = model.probabilities(model.margins(codes, model.table()))
    assert scores.max() < 0.3
