"""Personal data in texts: mail addresses, IP addresses, card and phone numbers.

Strict patterns with checks (number ranges, check digits) find what is certain.
Looser patterns propose further spans with high recall, such as numbers in other
layouts and masked mail addresses.  Boosted trees judge these from their format and
from the words around them; they are trained on the corpus itself.  Proposals that
coincide with certain finds are the positive cases, and so are those written like
personal data, however common they are.  Per kind, a threshold set on held-out proposals
decides which of them count as personal data, too.

All work on texts is done by built-in column functions; the trees become a column
expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.llm.tables import keep, read_table

KINDS = ("email", "ip", "card", "phone")

# Each pattern consumes what it can without giving back, and starts at the beginning of a
# run or where the last match ended, so that long runs of letters or digits cost little.
# Most characters are no digits: a look at the next one comes before the dearer look back.
_NAME = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:(?<!{_NAME})|\G){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this cannot hold the kind.
_NEEDS = {"email": "@", "phone": "+"}
LOOSE_NUMBER = r"(?=[0-9(])(?<![0-9])\(?[0-9][0-9() ./-]{6,}[0-9]"
LOOSE_EMAIL = (rf"(?<!{_NAME}){_NAME}++ ?(?:[(\[]at[)\]]|@) ?[A-Za-z0-9-]++"
               r"(?:(?: ?[(\[]dot[)\]] ?| ?\.(?! )| \. )[A-Za-z0-9-]++)++")
#: Endings of mail hosts, and the usual ways to write phone numbers without a plus sign.
HOST_END = r"[.)\] ][A-Za-z]{2,}$"
PHONE_LAYOUT = (r"^(?:(?:[0-9]{1,3}[ .-]?)?\([0-9]{2,5}\)[ .-]?[0-9]{2,5}(?:[ .-]?[0-9]{2,5}){1,3}"
                r"|(?:1[ .-])?[2-9][0-9]{2}([ .-])[0-9]{3}\1[0-9]{4}"
                r"|0[1-9][0-9]{1,3}[ /-][0-9]{3,8}(?:[ -][0-9]{2,5}){0,3})$")
#: Words that name the number right after them.
PHONE_NAMED = r"(?:^|[^\p{L}])(?:tel|tele(?:ph|f)one?|phone|mobile?|handy|call|fax)[.:]* *$"
CARD_NAMED = r"(?:card|karte|carte|tarjeta)(?: number| no)?[.:]* *$"
DATE = r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-]|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})"

TREES, DEPTH = 12, 3
#: No proposal below this probability counts, whatever the held-out ones say.
LEAST_PROBABILITY = 0.9
#: Share of the held-out proposals added to the certain finds that must be written like
#: personal data.
PRECISION = 0.95
CONTEXT_CHARS = 16
#: Matches of a text that are worked on together.
BLOCK = 256
FEATURES = ("digits", "groups", "longest", "dots", "hyphens", "spaces", "brackets", "slashes",
            "check_digit", "masked", "joined", "named")
_SPAN = "array<struct<start: int, end: int, value: string, before: string, after: string>>"


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def block_numbers(items: Column) -> Column:
    """Numbers of the blocks into which a long array is cut.

    Arrays are built by copying, so one grown item by item costs the square of its length.
    Work on blocks of bounded length avoids that.
    """
    return F.when(F.size(items) > 0, F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast(
        "int"))).otherwise(F.array().cast("array<int>"))


def block(items: Column, number: Column) -> Column:
    return F.slice(items, number * BLOCK + 1, F.lit(BLOCK))


def located(text: Column, pattern: str, needs: str | None = None) -> Column:
    """All matches of a pattern with their code point offsets and the text around them."""
    def block_starts(pair: Column) -> Column:
        """The offset in the text at which each block of matches begins."""
        chars = lambda items: F.aggregate(items, F.lit(0), lambda n, t: n + F.length(t))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        return F.aggregate(block_numbers(pair["matches"]), start, lambda state, b: F.struct(
            (state["at"] + chars(block(pair["matches"], b)) + chars(block(pair["gaps"], b))).alias("at"),
            F.concat(state["starts"], F.array(state["at"])).alias("starts")),
            lambda state: state["starts"])

    def walk(pair: Column, starts: Column) -> Column:
        def step(state: Column, k: Column) -> Column:
            value, gap = F.get(pair["matches"], k), F.get(pair["gaps"], k)
            begin = state["at"] + F.length(gap)
            end = begin + F.length(value)
            span = F.struct(begin.alias("start"), end.alias("end"), value.alias("value"),
                            F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
                            F.left(F.get(pair["gaps"], k + 1), F.lit(1)).alias("after"))
            return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

        def of_block(b: Column) -> Column:
            start = F.struct(F.get(starts, b).alias("at"), F.array().cast(_SPAN).alias("found"))
            last = F.least((b + 1) * BLOCK, F.size(pair["matches"])) - 1
            return F.aggregate(F.sequence(b * BLOCK, last), start, step, lambda state: state["found"])

        return F.flatten(F.transform(block_numbers(pair["matches"]), of_block))

    pair = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"),
                    F.split(text, pattern, -1).alias("gaps"))
    holds = F.regexp_like(text, F.lit(pattern))
    if needs:
        holds = F.contains(text, F.lit(needs)) & holds
    spans = bound(pair, lambda p: bound(block_starts(p), lambda starts: walk(p, starts)))
    return F.when(holds, spans).otherwise(F.array().cast(_SPAN))


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_check_digit(digits: Column) -> Column:
    """The Luhn test: every second digit from the right counts double, nines cast out."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - k, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(k % 2 == 0, digit).when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def is_certain(kind: str, value: Column) -> Column:
    """The check that a match of a strict pattern must pass."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
        return F.regexp_like(value, F.lit(rf"^{part}(?:\.{part}){{3}}$"))
    digits = only_digits(value)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), passes_check_digit(digits)).otherwise(False)
    return F.length(digits).between(8, 15)


def plain_span(kind: Column, span: Column) -> Column:
    return F.struct(kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def certain_spans(text: Column) -> Column:
    """Spans of all kinds that pass their checks, in the order of kinds, then of starts."""
    def of_kind(kind: str) -> Column:
        found = F.filter(located(text, STRICT[kind], _NEEDS.get(kind)),
                         lambda span: is_certain(kind, span["value"]))
        return F.transform(found, lambda span: plain_span(F.lit(kind), span))
    return F.concat(*map(of_kind, KINDS))


def is_typical(kind: Column, span: Column, digits: Column) -> Column:
    """Whether a proposal is written, or named by the word before it, like its kind."""
    value, before = span["value"], F.lower(span["before"])
    phone = F.length(digits).between(8, 15) & ~F.regexp_like(value, F.lit(DATE)) & (
        F.regexp_like(value, F.lit(PHONE_LAYOUT)) | F.regexp_like(before, F.lit(PHONE_NAMED)))
    card = F.when(F.length(digits).between(13, 19) & F.regexp_like(before, F.lit(CARD_NAMED)),
                  passes_check_digit(digits)).otherwise(False)
    return (F.when(kind == "email", F.regexp_like(value, F.lit(HOST_END)))
            .when(kind == "phone", phone).when(kind == "card", card).otherwise(False))


def described(span: Column) -> Column:
    """A proposal with the kind it would have and the features that the trees look at."""
    value = span["value"]
    digits = only_digits(value)
    count = lambda signs: F.length(value) - F.length(F.regexp_replace(value, signs, ""))
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    masked = F.regexp_like(value, F.lit("@|at[)\\]]"))
    kind = (F.when(masked, "email")
            .when(F.regexp_like(value, F.lit(r"^[0-9]+(?:\.[0-9]+){3}$")), "ip")
            .when(F.length(digits) >= 13, "card").otherwise("phone"))
    joined = (F.regexp_like(span["before"], F.lit(r"[\p{L}0-9_=]$"))
              | F.regexp_like(span["after"], F.lit(r"[\p{L}0-9_=]")))
    features = {
        "digits": F.length(digits), "groups": F.size(groups),
        "longest": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        "dots": count("[.]"), "hyphens": count("-"), "spaces": count(" "), "brackets": count("[()]"),
        "slashes": count("/"),
        "check_digit": F.when(F.length(digits).between(12, 19), passes_check_digit(digits))
        .otherwise(False).cast("int"),
        "masked": masked.cast("int"),
        "joined": joined.cast("int"),
        "named": F.regexp_like(F.lower(span["before"]), F.lit(
            r"tel|phone|fon|mobil|call|fax|card|karte|carte|tarjeta|mail|\bip\b")).cast("int")}
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind"),
                    (is_typical(kind, span, digits) & ~joined).alias("typical"),
                    *(features[f].cast("double").alias(f) for f in FEATURES))


def proposals(text: Column, certain: Column) -> Column:
    """Loose matches with their features; ``sure`` marks those that meet a certain span."""
    masks = F.contains(text, F.lit("@")) | F.contains(text, F.lit("at)")) | F.contains(
        text, F.lit("at]"))
    loose = F.concat(located(text, LOOSE_NUMBER), F.when(masks, located(text, LOOSE_EMAIL))
                     .otherwise(F.array().cast(_SPAN)))
    overlap = lambda one, other: (one["start"] < other["end"]) & (other["start"] < one["end"])

    def marked(some: Column) -> Column:
        """A block of proposals, compared with the certain spans in its part of the text only."""
        reach = F.struct(F.array_min(F.transform(some, lambda p: p["start"])).alias("start"),
                         F.array_max(F.transform(some, lambda p: p["end"])).alias("end"))
        near = bound(reach, lambda r: F.filter(certain, lambda c: overlap(c, r)))
        return bound(near, lambda spans: F.transform(some, lambda p: p.withField(
            "sure", F.exists(spans, lambda c: overlap(c, p)))))

    return bound(F.transform(loose, described), lambda found: F.flatten(F.transform(
        block_numbers(found), lambda b: bound(block(found, b), marked))))


def with_matches(docs: DataFrame) -> DataFrame:
    """Put ``matches``, the certain spans and the proposals of each text, in place of ``text``.

    Training and search both start from them, so a job that needs no texts afterwards can
    search these once and keep the result.
    """
    body = F.coalesce("text", F.lit(""))
    sure = docs.withColumn("_certain", certain_spans(body))
    return sure.withColumn("matches", F.struct(
        F.col("_certain").alias("certain"), proposals(body, F.col("_certain")).alias("proposals"))
        ).drop("_certain", "text")


@dataclass
class SpanModel:
    """Boosted trees as nested (feature, threshold, low side, high side), and the thresholds."""

    trees: list
    weights: list[float]
    thresholds: dict[str, float]

    def probability(self, span: Column) -> Column:
        def walk(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, low, high = node
            return F.when(span[FEATURES[feature]] <= threshold, walk(low)).otherwise(walk(high))
        margin = reduce(Column.__add__, (walk(t) * w for t, w in zip(self.trees, self.weights)))
        return 1 / (1 + F.exp(-2 * margin))

    def accepts(self, span: Column) -> Column:
        if not self.trees:
            return F.lit(False)
        least = reduce(lambda rest, kind: F.when(span["kind"] == kind, self.thresholds[kind])
                       .otherwise(rest), KINDS, F.lit(1.0))
        return self.probability(span) >= least


def read_tree(node):
    """A fitted tree's nodes; leaves are predictions."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return (split.featureIndex(), float(split.threshold()),
            read_tree(node.leftChild()), read_tree(node.rightChild()))


def least_probability(scored: list[tuple[float, float, float]]) -> float:
    """The lowest threshold that keeps ``PRECISION``, from (probability, cases, right ones).

    Without any right case no wrong one may pass.
    """
    least, cases, right = max((p for p, *_ in scored), default=0.0) + 1e-6, 0, 0
    for p, more, good in sorted(scored, reverse=True):
        cases, right = cases + more, right + good
        if right >= PRECISION * cases:
            least = p - 1e-6
    if right == cases:
        least = 0.0
    return max(LEAST_PROBABILITY, least)


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Train the trees on the proposals of all documents.

    Proposals with the same features are one case with their number as its weight.
    What is written like personal data is a positive case, but the trees do not see the rule
    for that: they have to find it again in the format and the context, and the held-out
    documents tell how well they do.
    Without positive cases the model accepts nothing, and without negative ones everything.
    ``docs`` may also come from :func:`with_matches`.
    """
    matched = docs if "text" not in docs.columns else with_matches(docs.select("doc_id", "text"))
    spans = matched.select("doc_id", F.inline("matches.proposals"))
    cases = (spans.withColumn("label", (F.col("sure") | F.col("typical")).cast("double"))
             .withColumn("held_out", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(4)) == 0)
             .groupBy("kind", "sure", "label", "held_out", *FEATURES)
             .agg(F.count("*").cast("double").alias("n")))
    rows = keep(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(cases)
                .select("kind", "sure", "label", "held_out", "n", "features"), "span-features")
    labels = {r[0] for r in rows.where("NOT held_out").select("label").distinct().collect()}
    if labels == {1.0}:
        return SpanModel([5.0], [1.0], dict.fromkeys(KINDS, LEAST_PROBABILITY))
    if len(labels) < 2:
        return SpanModel([], [], {})
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=5, weightCol="n").fit(
        rows.where("NOT held_out"))
    scored = (model.transform(rows.where("held_out AND NOT sure"))
              .groupBy("kind", vector_to_array("probability")[1].alias("p"))
              .agg(F.sum("n"), F.sum(F.col("n") * F.col("label"))).collect())
    return SpanModel([read_tree(t._call_java("rootNode")) for t in model.trees],
                     list(model.treeWeights),
                     {k: least_probability([r[1:] for r in scored if r[0] == k]) for k in KINDS})


def find_personal_data(docs: DataFrame, model: SpanModel, certain: str = "certain",
                       spans: str = "spans") -> DataFrame:
    """Add ``certain`` and ``spans``: arrays of (kind, start, end), ends exclusive.

    ``spans`` holds the certain ones and the accepted proposals that overlap none of
    them, by kind and start.  Offsets count code points of the whole text; a null
    text has no spans.  Existing columns of these names are replaced.  ``docs`` may also come
    from :func:`with_matches`.
    """
    if "text" in docs.columns:
        body = F.coalesce("text", F.lit(""))
        sure = docs.drop(certain, spans).withColumn(certain, certain_spans(body))
        proposed = proposals(body, F.col(certain))
    else:
        sure = docs.drop(certain, spans).withColumn(certain, F.col("matches.certain"))
        proposed = F.col("matches.proposals")
    accepted = F.filter(proposed, lambda p: ~p["sure"] & model.accepts(p))
    extra = F.transform(accepted, lambda p: plain_span(p["kind"], p))
    of_kind = lambda kind: F.array_sort(F.filter(F.concat(certain, "_more"),
                                                 lambda s: s["kind"] == kind))
    return (sure.withColumn("_more", extra)
            .withColumn(spans, F.concat(*map(of_kind, KINDS))).drop("_more"))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Documents with every span replaced by its kind in angle brackets.

    All columns stay; ``n_chars``, where present, follows the new text.  A null text stays
    null.  Spans that overlap are replaced together.
    """
    found = find_personal_data(docs, model, "_certain", "_spans")
    by_start = F.array_sort(F.transform("_spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(state: Column, span: Column) -> Column:
        fresh = F.substring(F.col("text"), state["at"] + 1,
                            F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("<"), span["kind"], F.lit(">")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(
            state["text"], fresh, F.coalesce(mark, F.lit(""))).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    new = F.aggregate(by_start, start, replace, lambda state: F.concat(
        state["text"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    out = found.withColumn("text", F.when(F.size("_spans") > 0, new).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text"))
                             .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    matched = keep(with_matches(docs), "matches")
    found = find_personal_data(matched, fit_span_model(matched))
    number = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *(number(kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed("certain").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
