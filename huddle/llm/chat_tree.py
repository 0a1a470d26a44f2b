r"""Formats conversations as a tree in which shared first turns are written once.

Two conversations share all turns up to the first one that differs. A node is a
run of turns that no conversation leaves or ends within. The tree's text is laid out depth first. Each node carries the position at
which its text stands within its own conversation, and the stretches of the
layout that belong to its ancestors: all that it may attend to besides itself.

A turn is written as `### Role: text</turn>` and a line break. Within roles and
texts a backslash becomes `\\`, `###` becomes `\h` and `</turn>` becomes `\t`,
so no text can pose as a mark and reading gives back the exact turns.

Turns are ordered by number, then role and text; repeated rows are repeated
turns. Null roles and texts are empty. Positions count code points.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.llm.common import column_type, stored

TURN = re.compile(r"### ([^:]*(?::(?! )[^:]*)*): (.*?)</turn>\n", re.S)
MARKS = {"\\": "\\\\", "###": "\\h", "</turn>": "\\t", ": ": "\\c"}
_ESCAPED = {v: k for k, v in MARKS.items()}
NODE_BYTES = 16


def escaped(text: str, marks=("\\", "###", "</turn>")) -> str:
    for mark in marks:
        text = text.replace(mark, MARKS[mark])
    return text


def unescaped(text: str) -> str:
    return re.sub(r"\\[\\htc]", lambda m: _ESCAPED[m[0]], text)


def formatted_turn(role: str, text: str) -> str:
    return f"### {escaped(role, MARKS)}: {escaped(text)}</turn>\n"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in TURN.findall(formatted)]


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, nodes, texts): each conversation's formatted turns, and a key of all turns up to each."""
    turns = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    whole = conversations.groupBy("conv_id").agg(turns.alias("turns"))

    def formatted(batches):
        for batch in batches:
            nodes, texts = [], []
            for turns in batch.column(1).to_pylist():
                texts.append([formatted_turn(turn["role"], turn["text"]) for turn in turns])
                nodes.append([])
                above = b""
                for text in texts[-1]:
                    above = hashlib.blake2b(above + text.encode(), digest_size=NODE_BYTES).digest()
                    nodes[-1].append(above)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.list_(pa.binary())), pa.array(texts, pa.list_(pa.string()))], ["conv_id", "nodes", "texts"]
            )

    return whole.mapInArrow(formatted, f"conv_id {column_type(conversations, 'conv_id')}, nodes array<binary>, texts array<string>")


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, position, text) of every run of turns.

    A conversation is cut into runs only where others leave it, so a long one
    has few. A path has NODE_BYTES for each run up to its own.
    """
    turns = stored(conversation_turns(conversations), "chat-turns")
    steps = turns.select("conv_id", F.posexplode("nodes").alias("at", "node"), "nodes").where("at > 0").select(
        "conv_id", "at", F.expr("nodes[at - 1]").alias("above"), "node"
    )
    # A conversation that ends where another goes on also marks a fork: its last turn has no next one.
    ends = turns.select(F.expr("element_at(nodes, -1)").alias("above"), F.lit(b"").alias("node"))
    forks = steps.select("above", "node").unionByName(ends).groupBy("above").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    cuts = steps.join(forks.where("low != high").select("above"), "above").groupBy(F.col("conv_id").alias("id")).agg(F.collect_list("at").alias("cuts"))

    def runs(batches):
        for batch in batches:
            rows, out = [], []
            for row, (nodes, texts, cuts) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)))):
                path, position, edges = b"", 0, [0, *sorted(cuts or []), len(nodes)]
                for start, stop in zip(edges, edges[1:]):
                    text = "".join(texts[start:stop])
                    path += nodes[start]
                    rows.append(row)
                    out.append((path, position, text))
                    position += len(text)
            columns = list(zip(*out)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), *map(pa.array, columns, (pa.binary(), pa.int64(), pa.string()))],
                ["conv_id", "path", "position", "text"],
            )

    whole = turns.join(cuts, F.col("conv_id").eqNullSafe(F.col("id")), "left").select("conv_id", "nodes", "texts", "cuts")
    return whole.mapInArrow(runs, f"conv_id {column_type(turns, 'conv_id')}, path binary, position long, text string")


def chat_tree(paths: DataFrame) -> DataFrame:
    """The tree's nodes, depth first: (path, position, start, stop, ancestors, text).

    `start` and `stop` place the text in the layout; `ancestors` lists the
    (start, stop) of the runs before it, first run first.
    """
    nodes = paths.groupBy("path").agg(F.first("position").alias("position"), F.first("text").alias("text"))

    def laid_out(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            starts = []
            for text in batch.column(2).to_pylist():
                starts.append(start)
                start += len(text)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * batch.num_rows, pa.int32()), pa.array(starts, pa.int64())], ["path", "position", "text", "part", "start"]
            )

    ordered = nodes.repartitionByRange("path").sortWithinPartitions("path")
    placed = stored(ordered.mapInArrow(laid_out, "path binary, position long, text string, part int, start long"), "chat-nodes")
    sizes = placed.groupBy("part").agg(F.max(F.col("start") + F.length("text")).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    start = F.col("start") + F.col("before")
    placed = placed.join(before, "part").select("path", "position", start.alias("start"), (start + F.length("text")).alias("stop"), "text")
    above = placed.select("path", F.explode(F.expr(f"sequence({NODE_BYTES}, length(path), {NODE_BYTES})")).alias("size")).where("size < length(path)")
    above = above.select(F.col("path").alias("below"), F.expr("substring(path, 1, size)").alias("path"))
    spans = above.join(placed.select("path", "start", "stop"), "path").groupBy(F.col("below").alias("path")).agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("ancestors")
    )
    none = F.array().cast("array<struct<start: bigint, stop: bigint>>")
    return placed.join(spans, "path", "left").select("path", "position", "start", "stop", F.coalesce("ancestors", none).alias("ancestors"), "text")


def read_conversations(paths: DataFrame, tree: DataFrame) -> DataFrame:
    """(conv_id, formatted): each conversation's text, gathered from its last node and that node's ancestors."""
    last = paths.groupBy("conv_id").agg(F.max_by("path", F.length("path")).alias("path"))
    own = last.join(tree.select("path", "ancestors", "start"), "path")
    parts = own.select("conv_id", F.explode(F.concat(F.col("ancestors.start"), F.array("start"))).alias("start"))
    texts = parts.join(tree.select("start", "text"), "start")
    # Ancestors stand before their descendants in the layout, so the starts order the turns.
    ordered = F.array_sort(F.collect_list(F.struct("start", "text")))
    return texts.groupBy("conv_id").agg(F.array_join(ordered.text, "").alias("formatted"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back from the stored tree, and digest turns and trained text.

    The loss covers exactly the texts of assistant turns.
    """
    paths = stored(conversation_paths(conversations), "chat-paths")
    tree = stored(chat_tree(paths), "chat-tree")

    def digests(batches):
        for batch in batches:
            out = []
            for formatted in batch.column(1).to_pylist():
                turns = read_turns(formatted)
                loss = "".join(text for role, text in turns if role == "assistant")
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                out.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(formatted)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, list(zip(*out)) or [[]] * 5, kinds)],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return read_conversations(paths, tree).mapInArrow(digests, f"conv_id {column_type(conversations, 'conv_id')}, {schema}")
