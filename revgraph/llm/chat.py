"""Chat conversations as a prefix tree of tokens, for training without repetition.

Conversations that begin with the same turns share them: each turn is a node of a
tree, its tokens are stored once, and the nodes lie in depth-first order in one
long token sequence.  A node carries the position of its first token within
its conversation and the intervals of the sequence that hold its ancestors, which
are what its tokens may attend to besides their own node.

The template marks a turn as ``<turn role>``, a line end, the text and ``</turn>``.
Texts that contain such marks are escaped with backslashes, so reading a
sequence back gives the turns as they were.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revgraph.llm.tables import keep
from revgraph.operators.sequence import global_row_number

TOKENIZER_FILE = "byte_bpe_50k.json"
LEARNED_ROLE = "assistant"
#: Offsets are summed per block of this many conversations first.
BLOCK = 4096

_ESCAPED = re.compile(r"\\|<(?=/?turn)|\n(?=\Z)")
_CODES = {"\\": "\\\\", "<": "\\l", "\n": "\\n"}
_PLAIN = {code: sign for sign, code in _CODES.items()}
_NODE = re.compile(r"<turn (.*?)>\n(.*)</turn>\n", re.S)


def read_tokenizer(path: str | None = None) -> str:
    """A byte-level tokenizer file; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)) as file:
        return file.read()


def escape(text: str) -> str:
    """The text without any mark of the template."""
    return _ESCAPED.sub(lambda m: _CODES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\[\\ln]", lambda m: _PLAIN[m[0]], text)


def escape_role(role: str) -> str:
    return escape(role).replace("\n", "\\n").replace(">", "\\g")


def unescape_role(role: str) -> str:
    return re.sub(r"\\[\\lng]", lambda m: ">" if m[0] == "\\g" else _PLAIN[m[0]], role)


def turn_nodes(conversations: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation and its node of the tree.

    The node (``node``, two hashes) stands for the turn and all turns before it.
    """
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "depth", F.row_number().over(so_far))
    part = [F.bit_xor(F.xxhash64(F.lit(seed), "depth", "role", "text")).over(so_far)
            for seed in (1, 2)]
    return turns.select("conv_id", "depth", "role", "text",
                        F.struct(part[0].alias("a"), part[1].alias("b")).alias("node"))


def add_tokens(nodes: DataFrame, tokenizer: str) -> DataFrame:
    """``tokens`` of each formatted turn and the part of them that is learned from."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        coder = Tokenizer.from_str(tokenizer)
        coder.encode_special_tokens = True
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            parts = [p for role, text in zip(roles, texts)
                     for p in (f"<turn {escape_role(role)}>\n", escape(text), "</turn>\n")]
            ids = [e.ids for k in range(0, len(parts), 3072) for e in coder.encode_batch_fast(
                parts[k:k + 3072], add_special_tokens=False)]
            head, body, tail = ids[::3], ids[1::3], ids[2::3]
            start = [len(h) for h in head]
            learned = [r == LEARNED_ROLE for r in roles]
            yield pa.RecordBatch.from_arrays([
                batch.column("node"), batch.column("depth"), batch.column("owner"),
                pa.array([h + b + t for h, b, t in zip(head, body, tail)], pa.list_(pa.int32())),
                pa.array(start, pa.int32()),
                pa.array([s + len(b) * own for s, b, own in zip(start, body, learned)],
                         pa.int32())],
                names=["node", "depth", "owner", "tokens", "loss_start", "loss_end"])

    return nodes.mapInArrow(encode, "node struct<a: bigint, b: bigint>, depth int, owner bigint, "
                            "tokens array<int>, loss_start int, loss_end int")


def prefix_tree(conversations: DataFrame, tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """The token tree, and the path of every conversation through it.

    Nodes: ``node``, ``start`` (place of its first token in the whole depth-first
    sequence), ``position`` (of that token in its conversation), ``tokens``,
    ``loss_start`` and ``loss_end`` (the learned tokens, those of assistant texts,
    counted within the node), ``ancestors`` (intervals ``start`` to ``end``).  Paths:
    ``conv_id``, ``depth`` from 1, ``node``.

    Rows are ordered by turn, then by role and text; a repeated turn counts again.
    Null roles and texts are empty, and rows without ``conv_id`` form one conversation.
    Extra columns are ignored.
    """
    turns = keep(turn_nodes(conversations), "turns")
    paths = turns.groupBy("conv_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("depth", "node"))),
                    lambda t: t["node"]).alias("path"))
    # In the order of their paths, conversations walk the tree depth-first.
    order = keep(global_row_number(paths.select("path").distinct(), [F.col("path")], "owner"),
                 "walk")
    steps = order.select("owner", F.posexplode("path").alias("depth", "node"))
    owners = steps.groupBy("node").agg(F.min("owner").alias("owner"))
    texts = turns.groupBy("node").agg(F.first("depth").alias("depth"),
                                      F.first(F.struct("role", "text")).alias("turn"))
    nodes = keep(add_tokens(texts.join(owners, "node").select(
        "node", "depth", "owner", "turn.role", "turn.text"), tokenizer), "nodes")

    block = F.floor(F.col("owner") / BLOCK)
    size = F.size("tokens").cast("bigint")
    sums = nodes.groupBy(block.alias("block")).agg(F.sum(size).alias("size"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("block").orderBy("owner", "depth")
    placed = keep(
        nodes.select("node", "depth", "owner", size.alias("size"), block.alias("block"))
        .withColumn("end", F.sum("size").over(within)).join(offsets, "block")
        .select("node", "depth", "owner", (F.col("offset") + F.col("end") - F.col("size"))
                .alias("start"), (F.col("offset") + F.col("end")).alias("end")), "node-places")

    lines = (steps.select("node", F.col("owner").alias("walker"))
             .join(placed, "node").groupBy(F.col("walker").alias("owner"))
             .agg(F.array_sort(F.collect_list(F.struct("depth", "start", "end"))).alias("line")))
    above = F.slice("line", 1, F.col("depth") - 1)
    context = (placed.join(lines, "owner")
               .select("node", "start", F.transform(above, lambda t: F.struct(
                   t["start"].alias("start"), t["end"].alias("end"))).alias("ancestors")))
    tree = nodes.join(context, "node").select(
        "node", "start",
        F.aggregate("ancestors", F.lit(0).cast("bigint"),
                    lambda total, t: total + t["end"] - t["start"]).alias("position"),
        "tokens", "loss_start", "loss_end", "ancestors")
    return tree, turns.select("conv_id", "depth", "node")


def read_turns(tree: DataFrame, tokenizer: str) -> DataFrame:
    """Decode nodes: ``role`` and ``text`` as they were, the ``learned`` text, and ``chars``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        coder = Tokenizer.from_str(tokenizer)
        for batch in batches:
            tokens = batch.column("tokens").to_pylist()
            bounds = zip(*(batch.column(c).to_pylist() for c in ("loss_start", "loss_end")))
            whole = coder.decode_batch(tokens, skip_special_tokens=False)
            learned = coder.decode_batch([t[a:b] for t, (a, b) in zip(tokens, bounds)],
                                         skip_special_tokens=False)
            turns = [_NODE.fullmatch(text).groups() for text in whole]
            yield pa.RecordBatch.from_arrays([
                batch.column("node"), pa.array([unescape_role(r) for r, _ in turns], pa.string()),
                pa.array([unescape(t) for _, t in turns], pa.string()),
                pa.array([unescape(t) for t in learned], pa.string()),
                pa.array([len(t) for t in whole], pa.int64())],
                names=["node", "role", "text", "learned", "chars"])

    return tree.select("node", "tokens", "loss_start", "loss_end").mapInArrow(
        decode, "node struct<a: bigint, b: bigint>, role string, text string, learned string, "
        "chars bigint")


def formatted_conversations(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """What the token tree holds of every conversation, read back from its tokens.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line end, text and line
    end per turn), ``loss_chars`` and ``loss_sha256`` (of all learned text) and
    ``formatted_chars``.
    """
    tokenizer = tokenizer or read_tokenizer()
    tree, paths = prefix_tree(conversations, tokenizer)
    turns = keep(read_turns(tree, tokenizer), "read-turns")
    listed = (paths.join(turns, "node").groupBy("conv_id")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "depth", "role", "text", "learned", "chars"))).alias("t")))
    text = F.array_join(F.transform("t", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("t", lambda t: t["learned"]), "")
    return listed.select(
        "conv_id", F.size("t").cast("bigint").alias("n_turns"),
        F.sha2(text.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.aggregate("t", F.lit(0).cast("bigint"), lambda n, t: n + t["chars"])
        .alias("formatted_chars"))
