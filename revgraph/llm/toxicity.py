"""Toxicity scores from a string-kernel support vector machine.

The kernel compares two short pieces of text by the subsequences of three and four
letters that they share.  A subsequence may skip letters, at a discount for every
letter skipped, so an insult still matches when letters are inserted into it or left
out.  Signs between letters are passed over, however many there are.  Training
compares pieces with a set of landmarks (Nystrom features) and fits a linear machine
on those.  The result is a weighted sum of kernels with the landmarks, which equals
one weight per subsequence: scoring a corpus therefore takes a few dozen table look-ups
per letter of each distinct piece.

Labels belong to documents, not to pieces.  Training starts from pieces that occur,
like their subsequences, mainly in toxic documents and then alternates: fit the
machine, and let it choose the most toxic pieces of every toxic document again.
All pieces of other documents count as clean.  A document scores as its most
toxic piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from revgraph.llm.tables import read_table, small_batches

#: Bounds of the training sample: documents, and bytes of text for each label.
MOST_TOXIC, MOST_CLEAN = 700, 1000
MOST_BYTES, LONGEST_TEXT = 4_000_000, 50_000
LANDMARKS = 256
ROUNDS = 4
THRESHOLD = 0.7
#: Offsets of the further letters from the first: any four letters among seven in a row,
#: and any three among five.
PATTERNS = (*combinations(range(1, 7), 3), *combinations(range(1, 5), 2))
DECAY = 0.7
#: Weight of three letters beside that of four.
THREE_LETTERS = 0.5
CHUNK_BYTES = 1_000_000
#: Score of a document without any piece that could be compared.
NOTHING = -2.0

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Letters with accents, in groups that share a code after the plain letters.
_ACCENTS = ("óòôöõø", "éèêë", "úùûüíìîï", "áàâäãå", "ñçß")
#: Digits and signs that stand for letters.
_LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


def letter_codes() -> np.ndarray:
    """Code of each code point: 1 to 31 for letters, 0 for all else.

    Letters past Latin-1 share the code of the plain letter that they are made of, if
    any, and else a code chosen by a hash.
    """
    codes = np.zeros(0x32400, np.uint32)
    for k, letter in enumerate(_LETTERS, 1):
        codes[[ord(letter), ord(letter.upper())]] = k
    for k, group in enumerate(_ACCENTS, 27):
        for letter in group + group.upper().replace("SS", ""):
            codes[ord(letter)] = k
    for sign, letter in _LOOKALIKES.items():
        codes[ord(sign)] = codes[ord(letter)]
    for point in range(256, len(codes)):
        if chr(point).isalpha():
            plain = ord(normalize("NFKD", chr(point))[0].lower())
            codes[point] = (codes[plain] if plain < 256
                            else 1 + (plain * 2654435761 % 2 ** 32 >> 8) % 31)
    return codes


_CODES = letter_codes()
#: A space between two single characters.
_SPELLED = re.compile(r"\s(?<!\S\S\s)(?<=\S\s)(?=\S(?!\S))")


def split_pieces(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct pieces, the number of each piece in turn, and where each text begins.

    Pieces are divided by white space, except that single letters in a row are one
    piece.  Every text has a piece, if only an empty one.
    """
    joined = pa.array([_SPELLED.sub("", t or "") for t in texts], pa.large_string())
    parts = pc.utf8_split_whitespace(pc.utf8_lower(joined))
    coded = parts.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), parts.offsets.to_numpy()[:-1]


def subsequences(pieces: list[str]) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """For every pattern its discount, and the piece and index of each match."""
    data = np.frombuffer("\n".join(pieces).encode("utf-32-le"), np.uint32)
    codes = _CODES[np.minimum(data, len(_CODES) - 1)]
    piece = np.cumsum(data == ord("\n"), dtype=np.int32)
    letter = codes > 0
    # Digits stand for letters among letters, but not in numbers and codes.
    digit = letter & (data >= ord("0")) & (data <= ord("9"))
    numeric = (2 * np.bincount(piece[digit], minlength=len(pieces))
               > np.bincount(piece[letter], minlength=len(pieces)))
    letter &= ~(digit & numeric[np.minimum(piece, len(pieces) - 1)])
    piece = piece[letter]
    codes = codes[letter]
    size = np.bincount(piece, minlength=len(pieces))
    after = (np.cumsum(size)[piece] - 1 - np.arange(len(piece))).astype(np.int32)
    for offsets in PATTERNS:
        at = np.flatnonzero(after >= offsets[-1])
        index = codes[at] << 15
        for shift, offset in zip((10, 5, 0), offsets):
            index |= codes[at + offset] << shift
        skipped = DECAY ** (offsets[-1] - len(offsets))
        yield skipped * (THREE_LETTERS if len(offsets) == 2 else 1), piece[at], index
    # Two letters count only where they are the whole piece.
    at = np.flatnonzero((after == 1) & (size[piece] == 2))
    yield 1.0, piece[at], codes[at] << 15 | codes[at + 1] << 10


@dataclass
class ToxicityModel:
    """Weights of subsequences, and the logistic curve from margin to probability."""

    index: np.ndarray
    weight: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def table(self) -> np.ndarray:
        full = np.zeros(1 << 20, np.float32)
        full[self.index] = self.weight
        return full

    def margins(self, texts: list[str | None], table: np.ndarray) -> np.ndarray:
        """The highest margin among each text's pieces."""
        pieces, order, first = split_pieces(texts)
        total, norm = np.zeros((2, len(pieces)))
        for discount, piece, index in subsequences(pieces):
            total += discount * np.bincount(piece, table[index], len(pieces))
            norm += discount ** 2 * np.bincount(piece, minlength=len(pieces))
        found = np.where(norm > 0, total / np.sqrt(np.maximum(norm, 1e-6)) + self.bias, NOTHING)
        return np.maximum.reduceat(found[order], first).clip(NOTHING)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.tanh(margins.astype(float)) + self.offset)))


@dataclass
class Vectors:
    """Subsequences of many pieces with normalised weights; ``cuts`` part the pieces."""

    cuts: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def __getitem__(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.cuts[k], self.cuts[k + 1])
        return self.features[own], self.weights[own]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums of one value per subsequence for every piece."""
        total = np.zeros(len(values) + 1)
        np.cumsum(values, out=total[1:])
        return np.diff(total[self.cuts])


def piece_vectors(pieces: list[str], at_once: int = 10_000) -> Vectors:
    """The vectors of all pieces, made for some of them at a time to save memory."""
    if len(pieces) > at_once:
        parts = [piece_vectors(pieces[i:i + at_once]) for i in range(0, len(pieces), at_once)]
        sizes = np.concatenate([np.diff(p.cuts) for p in parts])
        return Vectors(np.concatenate(([0], np.cumsum(sizes))),
                       np.concatenate([p.features for p in parts]),
                       np.concatenate([p.weights for p in parts]))
    parts = list(subsequences(pieces))
    piece = np.concatenate([p for _, p, _ in parts])
    order = np.argsort(piece, kind="stable")
    features = np.concatenate([index for *_, index in parts])[order]
    weights = np.concatenate([np.full(len(p), discount, np.float32) for discount, p, _ in parts])[order]
    piece = piece[order]
    norms = np.sqrt(np.bincount(piece, weights ** 2, len(pieces)))
    return Vectors(np.searchsorted(piece, np.arange(len(pieces) + 1)), features,
                   (weights / norms[piece]).astype(np.float32))


def altered(piece: str) -> list[str]:
    """The piece with a letter put into it, and with an inner letter left out."""
    inner = range(1, len(piece))
    return [*(piece[:i] + "xk"[i % 2] + piece[i:] for i in inner),
            *(piece[:i] + piece[i + 1:] for i in inner[:-1] if len(piece) > 5)]


def fit_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray,
              penalty: float = 2.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-3

    def cost(w: np.ndarray) -> float:
        short = np.maximum(0, 1 - y * (x @ w))
        return float(w @ ridge @ w + penalty * (weight * short ** 2).sum())

    now = cost(w)
    for _ in range(40):
        active = y * (x @ w) < 1
        scaled = x[active] * weight[active, None]
        step = np.linalg.solve(ridge + penalty * scaled.T @ x[active],
                               penalty * scaled.T @ y[active]) - w
        size = 1.0
        while (new := cost(w + size * step)) > now and size > 1e-3:
            size /= 2
        if new > now - 1e-6 * now:
            break
        w, now = w + size * step, new
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(y) over x, with the targets drawn in a little."""
    share = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    design = np.column_stack([x, np.ones(len(x))])
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p) + 1e-6)[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (p - share) + 1e-3 * w)
        w = w - np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit the machine on labelled documents; without both labels, all score alike."""
    y = np.array(toxic)
    if not (0 < y.sum() < len(y)):
        share = float(y.mean()) if len(y) else 0.0
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), 0.0, 0.0,
                             float(np.log((share + 0.01) / (1.01 - share))))

    names, order, first = split_pieces(texts)
    vectors = piece_vectors(names)
    comparable = np.diff(vectors.cuts) > 0
    docs = [own[comparable[own]] for own in map(np.unique, np.split(order, first[1:]))]
    counts, holders = np.zeros((2, 1 << 20), np.float32), np.zeros((2, len(names)), np.float32)
    for own, label in zip(docs, y):
        holders[label, own] += 1
        if len(own):
            # A subsequence counts once per document, however often it is listed.
            counts[label, np.concatenate([vectors[k][0] for k in own])] += 1

    def odds(counts: np.ndarray) -> np.ndarray:
        found = (np.log((counts[1] + 0.5) / (y.sum() + 1))
                 - np.log((counts[0] + 0.5) / (len(y) - y.sum() + 1)))
        # Evidence from a single document says nothing about its next one.
        return found.astype(np.float32) * (counts[1] / (counts[1] + 2))

    table, norm, bias = odds(counts), False, 0.0
    rng = np.random.default_rng(7)
    model = None
    for step in range(ROUNDS):
        chosen, clean = {}, {}
        best = np.full(len(docs), NOTHING)
        scores = vectors.sums(table[vectors.features] * vectors.weights) + bias
        if not norm:
            scores = scores / np.maximum(vectors.sums(vectors.weights), 1e-6) + odds(holders)
        for k, own in enumerate(docs):
            if len(own):
                ranked = own[np.argsort(-scores[own], kind="stable")]
                best[k] = scores[ranked[0]]
                if y[k]:
                    chosen[k] = ranked[:3]
                else:
                    for piece in (*ranked[:3], *rng.choice(ranked, 2)):
                        clean[names[piece]] = vectors[piece]
        # A toxic document whose best piece looks like those of clean ones teaches nothing.
        floor = np.quantile(best[y == 0], 0.98)
        toxic_pieces: dict[bytes, list] = {}
        for ranked in chosen.values():
            for piece in ranked[scores[ranked] > floor]:
                toxic_pieces.setdefault(names[piece], [0, vectors[piece]])[0] += 1
        if not toxic_pieces or not clean:
            break
        common = sorted(toxic_pieces, key=lambda p: (-toxic_pieces[p][0], p))[:LANDMARKS * 3 // 4]
        variants = [(variant, toxic_pieces[piece][0] / 8) for piece in common
                    if toxic_pieces[piece][0] > 1 for variant in altered(piece)]
        features = piece_vectors([variant for variant, _ in variants])
        for k, (variant, count) in enumerate(variants):
            toxic_pieces.setdefault(variant, [count, features[k]])
        clean = {p: v for p, v in clean.items() if p not in toxic_pieces}
        others = sorted(clean)
        others = [others[i] for i in rng.permutation(len(others))]
        marks = [toxic_pieces[p][1] for p in common] + [clean[p] for p in others[:LANDMARKS - len(common)]]
        used = np.unique(np.concatenate([f for f, _ in marks]))
        place = np.full(1 << 20, -1, np.int32)
        place[used] = np.arange(len(used))

        def rows(pieces: list) -> np.ndarray:
            out = np.zeros((len(pieces), len(used)), np.float32)
            for r, (features, weights) in enumerate(pieces):
                at = place[features]
                np.add.at(out[r], at[at >= 0], weights[at >= 0])
            return out

        spread = rows(marks)
        values, axes = np.linalg.eigh((spread @ spread.T).astype(float))
        kept = values > 1e-4
        whiten = axes[:, kept] / np.sqrt(values[kept])
        others = others[:6000]
        project = spread.T @ whiten
        cases = [v for _, v in toxic_pieces.values()] + [clean[p] for p in others]
        x = np.vstack([rows(cases[i:i + 200]) @ project for i in range(0, len(cases), 200)])
        label = np.r_[np.ones(len(toxic_pieces)), -np.ones(len(others))]
        weight = np.r_[[float(n) for n, _ in toxic_pieces.values()], np.ones(len(others))]
        w = fit_hinge(x, label, weight)
        model = ToxicityModel(used, (project @ w[:-1]).astype(np.float32), float(w[-1]))
        table, norm, bias = model.table(), True, model.bias
    if model is None:
        return train([], [])
    full = model.table()
    margins = np.concatenate([model.margins(texts[i:i + 200], full)
                              for i in range(0, len(texts), 200)])
    model.slope, model.offset = fit_logistic(np.tanh(margins), y)
    return model


def in_training(doc_id: Column) -> Column:
    """Whether labels of this document may be learned from; every third is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of a bounded number of labelled documents.

    At most ``MOST_TOXIC`` toxic and ``MOST_CLEAN`` other documents are used, those
    with the smallest hashes of their ids.  Rows without id, text or label, held-out
    documents and texts above ``LONGEST_TEXT`` bytes are left out.
    """
    marked = (labels.select("doc_id", "toxic").where("toxic IN (0, 1)")
              .where(in_training(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = [marked.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for k, most in ((1, MOST_TOXIC), (0, MOST_CLEAN))]
    return (docs.select("doc_id", "text").where(F.octet_length("text") <= LONGEST_TEXT)
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"))


def within_bounds(rows: Iterable[tuple[int, str, int]]) -> list[tuple[str, int]]:
    """Texts and labels of a sample, up to ``MOST_BYTES`` of text for each label.

    A repeated id counts once, with its smallest text, however many rows it has.
    """
    texts: dict[tuple[int, int], str] = {}
    for doc_id, text, toxic in rows:
        key = (doc_id, toxic)
        texts[key] = min(text, texts.get(key, text))
    left, found = [MOST_BYTES, MOST_BYTES], []
    for (_, toxic), text in sorted(texts.items()):
        left[toxic] -= len(text.encode())
        if left[toxic] >= 0:
            found.append((text, toxic))
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample (see :func:`training_sample`), in a task of its own."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (map(pa.Array.to_pylist, batch.columns) for batch in batches)
        rows = within_bounds(row for batch in columns for row in zip(*batch))
        model = train([text for text, _ in rows], [toxic for _, toxic in rows])
        yield pa.RecordBatch.from_pylist([{
            "index": model.index.tolist(), "weight": model.weight.tolist(), "bias": model.bias,
            "slope": model.slope, "offset": model.offset}], pa.schema({
                "index": pa.list_(pa.int64()), "weight": pa.list_(pa.float32()),
                "bias": pa.float64(), "slope": pa.float64(), "offset": pa.float64()}))

    found = (training_sample(docs, labels).repartition(1).mapInArrow(
        learn, "index array<bigint>, weight array<float>, bias double, slope double, offset double")
        .first())
    if found is None:  # no task runs where there are no rows
        return train([], [])
    return ToxicityModel(np.array(found["index"], np.int64), np.array(found["weight"], np.float32),
                         found["bias"], found["slope"], found["offset"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   name: str = "toxicity") -> DataFrame:
    """Add ``name``, the probability that a row's whole text is toxic.

    Null and empty texts have no piece to judge and get the lowest score.  An
    existing column called ``name`` is replaced; all other columns stay.
    """
    docs = docs.drop(name)
    schema = StructType([*docs.schema.fields, StructField(name, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in small_batches(batches, text, CHUNK_BYTES):
            margins = model.margins(batch.column(text).to_pylist(), table)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.probabilities(margins), pa.float64())],
                names=[*batch.schema.names, name])

    return docs.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with a mark on those held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model, name="score").select(
        "doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
