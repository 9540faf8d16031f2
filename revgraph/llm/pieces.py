"""SentencePiece encoding and decoding on the tokenizers library.

The model file is a protobuf message.  Its normaliser settings, piece scores and
byte pieces are rebuilt as a tokenizers pipeline, which encodes batches of texts
on several threads.  Unigram models keep their scores; for BPE models the scores
give the order of the merges.
"""

from __future__ import annotations

import gc
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, StringType, StructField, StructType)
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as messages
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from revgraph.llm.tables import read_table, small_batches

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: A word with the spaces before it.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CHUNK_BYTES = 500_000
#: Marks the rest of a word that was cut.
JOINED = "\x01"
#: Threads of each task; a task usually has one core, or few.
THREADS = 2
#: Words that a task remembers before it starts afresh.
MOST_WORDS = 500_000
#: Words encoded at a time; the library keeps offsets and strings with each until then.
WORD_BATCH = 5_000
#: Piece types and model types of the message.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def read_model(path: str | None = None) -> bytes:
    """The model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def merge_rules(scores: dict[str, float]) -> list[tuple[str, str]]:
    """All pairs of pieces that join into a piece, the best resulting piece first."""
    rules = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in scores and right in scores:
                rules.append((-score, cut, left, right))
    return [(left, right) for *_, left, right in sorted(rules)]


def build_tokenizer(model: bytes) -> tuple[Tokenizer, messages.ModelProto]:
    """The tokenizers pipeline that works as the model file says, and the parsed file."""
    spec = messages.ModelProto.FromString(model)
    pieces = [(p.piece, p.score) for p in spec.pieces]
    has_bytes = any(p.type == BYTE for p in spec.pieces)
    unknown = next((k for k, p in enumerate(spec.pieces) if p.type == UNKNOWN), None)
    if spec.trainer_spec.model_type == UNIGRAM:
        core = models.Unigram(pieces, unknown, has_bytes)
    elif spec.trainer_spec.model_type == BPE:
        whole = {p.piece: p.score for p in spec.pieces if p.type in (NORMAL, USER_DEFINED)}
        core = models.BPE(vocab={p: k for k, (p, _) in enumerate(pieces)},
                          merges=merge_rules(whole), byte_fallback=has_bytes, fuse_unk=True,
                          unk_token=None if unknown is None else pieces[unknown][0])
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")

    rules = spec.normalizer_spec
    steps = []
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""),
                  normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    steps.append(normalizers.Replace(" ", SPACE))
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(SPACE in p.lstrip(SPACE) for p, _ in pieces):
        # No piece holds a space after a letter, so words can be encoded one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex(WORD.pattern), "isolated")
    ends = [decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *ends])
    return tokenizer, spec


def copied(values: np.ndarray, sizes: np.ndarray, picks: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``picks`` of ``values`` in a row, and where each begins and the last ends.

    ``sizes`` says how ``values`` is divided into stretches.
    """
    length = sizes[picks]
    ends = np.concatenate(([0], np.cumsum(length)))
    shift = (np.cumsum(sizes) - sizes)[picks] - ends[:-1]
    return values[np.repeat(shift, length) + np.arange(ends[-1])], ends


def one_space_apart(text: str) -> str | None:
    """The text with single spaces between words; further spaces belong to the next word."""
    if SPACE in text or "  " in text or text[:1] == " " or text[-1:] == " ":
        return " ".join(w[1:] for w in WORD.findall(SPACE + text.replace(" ", SPACE)))
    return text or None


class PieceCoder:
    """Encodes and decodes whole texts, each distinct word only once.

    Where no piece reaches from one word into the next, a text's pieces are
    those of its words; other models encode whole texts.
    """

    def __init__(self, model: bytes, parity: bool = False):
        self.library = SentencePieceProcessor(model_proto=model) if parity else None
        self.differing: set[str] = set()
        self.tokenizer, self.spec = build_tokenizer(model)
        self.by_word = self.tokenizer.pre_tokenizer is not None and not (
            self.spec.normalizer_spec.remove_extra_whitespaces
            or self.spec.normalizer_spec.precompiled_charsmap
            or not self.spec.normalizer_spec.add_dummy_prefix)
        self.prefix = " " if self.spec.normalizer_spec.add_dummy_prefix else ""
        if self.by_word:
            self.tokenizer.normalizer = None
        # Signs that no piece joins to a letter before them: words can be cut there, too,
        # which leaves fewer distinct ones.
        joined = {b for p in self.spec.pieces if p.type != BYTE
                  for a, b in zip(p.piece, p.piece[1:]) if a.isalpha()}
        signs = "".join(re.escape(c) for c in ",.\n!?:;" if c not in joined)
        self.cut = rf"(\pL)([{signs}])" if signs and SPACE + "a" in self.names() else ""
        self.known: dict[str, bytes] = {}
        pieces = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE
                  else p.piece.replace(SPACE, " ").encode() for p in self.spec.pieces]
        self.letters = np.frombuffer(b"".join(pieces), np.uint8)
        self.sizes = np.array(list(map(len, pieces)), np.int64)

    def names(self) -> set[str]:
        return {p.piece for p in self.spec.pieces}

    def run(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(ids if text else [], np.int32)
                    for ids, text in zip(self.run(texts), texts)]
        marked = [k for k, text in enumerate(texts) if JOINED in text]
        if marked:  # the sign that cut words begin with; such texts are encoded whole
            rest = self.encode([text.replace(JOINED, "") for text in texts])
            for k, ids in zip(marked, self.run([SPACE + texts[k].replace(" ", SPACE)
                                                for k in marked])):
                rest[k] = np.array(ids, np.int32)
            return rest
        spaced = pa.array(map(one_space_apart, texts), pa.string())
        if self.cut:
            spaced = pc.replace_substring_regex(spaced, self.cut, rf"\1 {JOINED}\2")
        words = pc.split_pattern(spaced, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        new = [word for word in distinct if word not in self.known]
        # Many small lists come and go here; looking for cycles among them takes long.
        gc.disable()
        for k in range(0, len(new), WORD_BATCH):
            self.learn(new[k:k + WORD_BATCH])
        gc.enable()

        parts = [self.known[word] for word in distinct]
        out, ends = copied(np.frombuffer(b"".join(parts), np.int32),
                           np.array([len(p) // 4 for p in parts], np.int64),
                           coded.indices.to_numpy())
        last = np.cumsum(pc.fill_null(pc.list_value_length(words), 0).to_numpy())
        return np.split(out, ends[last[:-1]]) if texts else []

    def learn(self, new: list[str]) -> None:
        """Encode words, given without the space before them."""
        found = self.run([word[1:] if word[:1] == JOINED else SPACE + word for word in new])
        if self.library:
            # The library puts a space before each text; a letter keeps it from a cut word.
            expected = self.library.encode([w.replace(JOINED, "a") for w in new], num_threads=1)
            self.differing.update(
                word for word, ids, same in zip(new, found, expected)
                if word and ids != (same[1:] if word[0] == JOINED else same))
        self.known.update((word, array("i", ids).tobytes()) for word, ids in zip(new, found))

    def agrees(self, text: str, ids: np.ndarray) -> bool:
        """Whether the SentencePiece library gives the same ids."""
        if self.by_word and not self.differing:
            return True
        return self.library.encode(text) == ids.tolist()

    def decode(self, rows: list[np.ndarray]) -> list[str]:
        """The texts that rows of ids stand for."""
        if not rows:
            return []
        data, ends = copied(self.letters, self.sizes, np.concatenate(rows))
        bounds = ends[np.cumsum([0, *map(len, rows)])]
        data = data.tobytes()
        return [data[a:b].decode("utf-8", "replace").removeprefix(self.prefix)
                for a, b in zip(bounds[:-1], bounds[1:])]


def encode_pieces(df: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids",
                  parity: str | None = None, restored: str | None = None) -> DataFrame:
    """Add the piece ids of the whole text; null and empty texts have none.

    With ``parity``, a column of that name says whether the SentencePiece library
    itself gives the same ids.  It encodes every distinct word for this, and whole
    texts as soon as any word differs.  With ``restored``, a column says whether
    decoding gives the text back.  Existing columns of these names are replaced.
    """
    checks = [name for name in (parity, restored) if name]
    df = df.drop(ids, *checks)
    added = [StructField(ids, ArrayType(IntegerType(), False)),
             *(StructField(name, BooleanType()) for name in checks)]
    names = [*df.columns, *(f.name for f in added)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        coder = PieceCoder(model, parity is not None)
        for batch in small_batches(batches, text, CHUNK_BYTES):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            found = coder.encode(texts)
            arrays = [pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                pa.array(np.concatenate(found), pa.int32()))]
            if parity:
                arrays.append(pa.array(map(coder.agrees, texts, found), pa.bool_()))
            if restored:
                arrays.append(pa.array(map(str.__eq__, coder.decode(found), texts), pa.bool_()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=names)

    return df.mapInArrow(encode, StructType([*df.schema.fields, *added]))


def decode_pieces(df: DataFrame, model: bytes, ids: str = "piece_ids",
                  text: str = "decoded") -> DataFrame:
    """Add the text that the piece ids stand for; null ids give an empty text."""
    df = df.drop(text)
    names = [*df.columns, text]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model)
        for batch in batches:
            column = batch.column(ids)
            values, bounds = column.values.to_numpy(), column.offsets.to_numpy()
            texts = coder.decode([values[a:b] for a, b in zip(bounds[:-1], bounds[1:])])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=names)

    return df.mapInArrow(decode, StructType([*df.schema.fields, StructField(text, StringType())]))


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode whole documents, decode them again and compare both ways.

    Returns one row per document: ``doc_id``, ``n_pieces``, ``piece_ids``,
    ``same_as_library`` (the SentencePiece library gives the same ids) and
    ``restored`` (decoding gives the text back; a normalising model or a text
    that itself holds the space marker can change it).  Null counts as empty.
    """
    coded = encode_pieces(docs.select("doc_id", "text"), model, parity="same_as_library",
                          restored="restored")
    return coded.select("doc_id", F.size("piece_ids").cast("bigint").alias("n_pieces"),
                        "piece_ids", "same_as_library", "restored")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as SentencePiece ids, checked against the library and by decoding."""
    return encode_documents(read_table(spark, tables_dir, "documents"), read_model())
