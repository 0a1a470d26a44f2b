"""Finds credentials in texts with one automaton for all rules.

Each rule is a regular expression over bytes. All rules together become one
deterministic automaton by subset construction, reduced to its fewest states,
as a flat array of transitions. A text is read once, byte by byte; when the
automaton says that a match of some rule ends, that rule's own small automata
walk back to the match's start and on to its longest end.

Matches of one rule do not overlap; matches of different rules may. Spans count
code points and exclude their end. A null text is empty and has no spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import column_type, table, text_bytes


@dataclass(frozen=True)
class Rule:
    """Syntax: literals, \\xNN, [classes], (a|b), and ? * + {n,} after any of them."""

    name: str
    pattern: str
    any_case: bool = False
    # A match has to fit this regular expression too, such as a least length; one that
    # does not is passed over. Long counted repeats here keep the automaton small.
    tail: str = ""


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", True,
         r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""),
    Rule("access", r"AKIA[A-Z0-9]+", tail=r"^.{20}"),
    Rule("hex", r"[0-9a-f]{6,}", tail=r"^.{24}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", tail=r"^.{15}"),
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)?PRIVATE\x20KEY-----"),
)
BASE_RULES = ("assign", "access", "hex")


class Pattern:
    """A rule as a graph: `steps` (node, bytes, node) and `skips` (node, node) that read nothing."""

    def __init__(self, rule: Rule):
        self.tokens = re.findall(r"\\x[0-9A-Fa-f]{2}|\[[^]]+\]|\{\d+,\}|.", rule.pattern)
        self.any_case, self.steps, self.skips, self.nodes = rule.any_case, [], [], 2
        self.choice(0, 1)
        assert not self.tokens, f"cannot read the rest of rule {rule.name}: {self.tokens}"

    def node(self) -> int:
        self.nodes += 1
        return self.nodes - 1

    def choice(self, start: int, stop: int) -> None:
        while True:
            at = start
            while self.tokens and self.tokens[0] not in ("|", ")"):
                at = self.repeated(at)
            self.skips.append((at, stop))
            if not self.tokens or self.tokens[0] == ")":
                return
            self.tokens.pop(0)

    def repeated(self, start: int) -> int:
        before = list(self.tokens)
        stop = self.single(start)
        own = before[:len(before) - len(self.tokens)]
        mark = self.tokens[0] if self.tokens else ""
        if mark in ("?", "*", "+") or mark.startswith("{"):
            self.tokens.pop(0)
            if mark.startswith("{"):
                rest = self.tokens
                for _ in range(int(mark[1:-2]) - 1):
                    self.tokens = list(own)
                    start, stop = stop, self.single(stop)
                self.tokens = rest
            if mark != "?":
                self.skips.append((stop, start))
            if mark in ("?", "*"):
                self.skips.append((start, stop))
            after = self.node()
            self.skips.append((stop, after))
            return after
        return stop

    def single(self, start: int) -> int:
        token, stop = self.tokens.pop(0), self.node()
        if token == "(":
            entry = self.node()
            self.skips.append((start, entry))
            self.choice(entry, stop)
            self.tokens.pop(0)
            return stop
        chosen = re.compile(token.encode() if len(token) > 1 else re.escape(token.encode()), re.I * self.any_case)
        self.steps.append((start, frozenset(b for b in range(256) if chosen.fullmatch(bytes([b]))), stop))
        # A fresh node behind every step keeps repeats from leaking into what came before.
        after = self.node()
        self.skips.append((stop, after))
        return after


def automaton(graphs: list[tuple[list, list, int, int]], anywhere: bool) -> tuple[list[int], list[tuple[int, ...]]]:
    """Transitions and accepted rules of the least automaton for graphs (steps, skips, start, stop).

    `transitions[state + byte]` is the next state; states are multiples of 256
    and begin at 0, and those that accept come last. With `anywhere` a match
    may begin at every byte; otherwise state -1 means that none can follow.
    """
    reach: dict = {}
    for g, (_, skips, *_rest) in enumerate(graphs):
        for a, b in skips:
            reach.setdefault((g, a), []).append((g, b))
    moves: dict = {}
    for g, (steps, *_rest) in enumerate(graphs):
        for a, chosen, b in steps:
            moves.setdefault((g, a), []).append((chosen, (g, b)))

    def closed(nodes):
        found, open_ = set(nodes), list(nodes)
        while open_:
            for n in reach.get(open_.pop(), ()):
                if n not in found:
                    found.add(n)
                    open_.append(n)
        return frozenset(n for n in found if n in moves or n[1] == graphs[n[0]][3])

    kinds = sorted({c for steps, *_ in graphs for _, c, _ in steps}, key=sorted)
    alike: dict = {}
    for b in range(256):
        alike.setdefault(tuple(b in c for c in kinds), []).append(b)
    start = closed([(g, graph[2]) for g, graph in enumerate(graphs)])
    numbers, queue, rows = {start: 0}, [start], []
    for state in queue:
        row = np.zeros(256, np.int64)
        for some in alike.values():
            after = {to for n in state for chosen, to in moves.get(n, ()) if some[0] in chosen}
            after = closed(after) | start if anywhere else closed(after)
            if after not in numbers:
                numbers[after] = len(queue)
                queue.append(after)
            row[some] = numbers[after]
        rows.append(row)
    step = np.array(rows)
    accepts = [tuple(sorted({n[0] for n in s if n[1] == graphs[n[0]][3]})) for s in queue]
    kinds = {a: k for k, a in enumerate(sorted(set(accepts)))}
    dead = numbers.get(frozenset(), -1)
    group = np.array([kinds[a] for a in accepts])
    while True:  # split groups until their members behave alike on every byte
        _, finer = np.unique(np.column_stack([group, group[step]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    first = {g: i for i, g in reversed(list(enumerate(group.tolist())))}
    order = sorted(first, key=lambda g: (bool(accepts[first[g]]), g != group[0], g))
    place = {g: 256 * n for n, g in enumerate(order)}
    if dead >= 0:
        place[int(group[dead])] = -1
    transitions = [place[g] for kept in order for g in group[step[first[kept]]].tolist()]
    return transitions, [accepts[first[g]] for g in order]


class Scanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        graphs = []
        for rule in rules:
            pattern = Pattern(rule)
            graphs.append((pattern.steps, pattern.skips, 0, 1))
        backward = [([(b, c, a) for a, c, b in steps], [(b, a) for a, b in skips], stop, start) for steps, skips, start, stop in graphs]
        self.rules = rules
        self.tails = [re.compile(rule.tail.encode()) for rule in rules]
        self.transitions, self.accepts = automaton(graphs, True)
        self.ending = 256 * next(n for n, a in enumerate(self.accepts) if a)
        self.forward, self.backward = [automaton([g], False) for g in graphs], [automaton([g], False) for g in backward]

    def furthest(self, walker, text: bytes, positions) -> int | None:
        """The last position up to which a rule's automaton accepts."""
        transitions, accepts = walker
        state, found = 0, None
        for at in positions:
            state = transitions[state + text[at]]
            if state < 0:
                break
            if accepts[state >> 8]:
                found = at
        return found

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) in bytes, in that order."""
        transitions, ending, state = self.transitions, self.ending, 0
        found, done = [], [0] * len(self.rules)
        for at, byte in enumerate(text):
            state = transitions[state + byte]
            if state >= ending:
                for rule in self.accepts[state >> 8]:
                    if at < done[rule]:
                        continue
                    start = self.furthest(self.backward[rule], text, range(at, done[rule] - 1, -1))
                    if start is None:  # it would overlap the match before
                        continue
                    done[rule] = end = self.furthest(self.forward[rule], text, range(start, len(text))) + 1
                    if self.tails[rule].search(text[start:end]):
                        found.append((start, rule, end))
        return sorted(found)


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) with an array of (kind, start, stop) by start, then by the rules' order."""
    sent = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    def scanned(batches):
        scanner = sent.value
        for batch in batches:
            out = []
            for text in text_bytes(batch.column(1)):
                spans = scanner.spans(text)
                if not text.isascii():
                    points = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) if spans else None
                    spans = [(int(points[a]) - 1, rule, int(points[b - 1])) for a, rule, b in spans]
                out.append([{"kind": rules[rule].name, "start": a, "stop": b} for a, rule, b in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], ["doc_id", "spans"])

    schema = f"doc_id {column_type(docs, 'doc_id')}, spans array<struct<kind: string, start: long, stop: long>>"
    return docs.select("doc_id", "text").mapInArrow(scanned, schema)


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and a digest of those of the main kinds."""
    found = secret_spans(table(spark, source_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_RULES))
    return found.select("doc_id", *map(count, BASE_RULES), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
