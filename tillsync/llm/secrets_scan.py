"""Search for secrets with one automaton for all rules.

The rules' expressions become one deterministic automaton by subset construction and minimisation,
stored as a transition array. One pass over the bytes of a text tells where any rule's match ends;
only there are the rule's own small automata run, backwards to the leftmost start and forwards to the
longest end. Matches of a rule don't overlap, and those with too short a value are dropped.

Defined results: a null or empty text has no secrets; repeated rows are searched each; other columns
are ignored whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm.common import map_batches, table

#: Bytes; expressions use literals, \\xNN, classes, groups, |, ?, *, + and {n,}.
ANY = frozenset(range(256))


@dataclass(frozen=True)
class Rule:
    """A match is ``head`` followed by ``value``, which must have ``least`` characters."""

    kind: str
    head: str
    value: str
    least: int


RULES = (
    Rule("assign", r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]"""
                   r"""|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
                   r"""["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 12),
    Rule("access", "", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", "", r"[0-9a-f]{16,}", 16),
    Rule("github", "", r"gh[opsru]_[A-Za-z0-9]+", 40),
    Rule("slack", "", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("private_key", "", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----", 0),
)
#: The kinds that every scan reports in columns of their own.
BASE = ("assign", "access", "hex")


class _Parser:
    """An expression as a tree: sets of bytes, ``("cat" | "or", parts)`` or ``("many", part)``."""

    def __init__(self, source: str):
        self.source, self.at = source, 0

    def peek(self) -> str:
        return self.source[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.source[self.at - 1]

    def choice(self):
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        return ("or", parts)

    def sequence(self):
        parts = []
        while self.peek() and self.peek() not in "|)":
            parts.append(self.repeated(self.atom()))
        return ("cat", parts)

    def repeated(self, part):
        if self.peek() == "{":
            end = self.source.index(",}", self.at)
            least, self.at = int(self.source[self.at + 1:end]), end + 2
            return ("cat", [part] * least + [("many", part)])
        if self.peek() and self.peek() in "?*+":
            return {"?": ("or", [part, ("cat", [])]), "*": ("many", part),
                    "+": ("cat", [part, ("many", part)])}[self.take()]
        return part

    def char(self) -> int:
        c = self.take()
        if c == "\\":
            c = self.take()
            if c == "x":
                self.at += 2
                return int(self.source[self.at - 2:self.at], 16)
        return ord(c)

    def atom(self):
        if self.peek() == "(":
            self.take()
            part = self.choice()
            self.take()
            return part
        if self.peek() != "[":
            return frozenset([self.char()])
        self.take()
        found = set()
        while self.peek() != "]":
            first = last = self.char()
            if self.peek() == "-" and self.source[self.at + 1] != "]":
                self.take()
                last = self.char()
            found.update(range(first, last + 1))
        self.take()
        return frozenset(found)


class _Nfa:
    """States with free moves and moves on sets of bytes."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset, int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, tree, start: int, backwards: bool = False) -> int:
        """Add a tree after a state; returns the state behind it."""
        if isinstance(tree, frozenset):
            here, end = self.state(), self.state()
            self.free[start].append(here)
            self.moves[here] = (tree, end)
            return end
        kind, parts = tree
        if kind == "cat":
            for part in reversed(parts) if backwards else parts:
                start = self.add(part, start, backwards)
            return start
        end = self.state()
        if kind == "many":
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(parts, loop, backwards)].append(loop)
            self.free[loop].append(end)
        else:
            for part in parts:
                self.free[self.add(part, start, backwards)].append(end)
        return end

    def closure(self, states) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


@dataclass
class Automaton:
    """``step[state, byte]`` is the next state; bit r of ``accepts[state]`` tells a match of r."""

    step: np.ndarray
    accepts: np.ndarray
    start: int

    def rows(self) -> list:
        """The array as linked lists, the fastest to walk in Python; item 256 has the matches."""
        rows = [[None] * 257 for _ in self.step]
        for row, following, accepts in zip(rows, self.step.tolist(), self.accepts.tolist(),
                                           strict=True):
            row[:256] = [rows[s] for s in following]
            # None: no match can follow any more.
            row[256] = accepts if accepts or any(r is not row for r in row[:256]) else None
        return rows[self.start]


def automaton(trees: list, anywhere: bool = False, backwards: bool = False) -> Automaton:
    """The smallest deterministic automaton for some expressions; ``anywhere`` lets text precede."""
    nfa = _Nfa()
    start = nfa.state()
    if anywhere:
        nfa.moves[start] = (ANY, start)
    ends = [nfa.add(t, start, backwards) for t in trees]
    first = nfa.closure([start])
    known, todo, step, accepts = {first: 0}, [first], [], []
    while todo:  # breadth first, so that rows come in the order of their numbers
        states = todo.pop(0)
        moves = [m for s in states if (m := nfa.moves[s])]
        row = []
        targets: dict[frozenset, int] = {}
        for byte in range(256):
            on = frozenset(t for chars, t in moves if byte in chars)
            if on not in targets:
                to = nfa.closure(on)
                if to not in known:
                    known[to] = len(known)
                    todo.append(to)
                targets[on] = known[to]
            row.append(targets[on])
        step.append(row)
        accepts.append(sum(1 << r for r, e in enumerate(ends) if e in states))
    step, accepts = np.array(step), np.array(accepts)
    groups = np.unique(accepts, return_inverse=True)[1]
    while True:  # split groups whose members step into different groups
        finer = np.unique(np.column_stack((groups, groups[step])), axis=0, return_inverse=True)[1]
        finer = finer.reshape(-1)
        if finer.max() == groups.max():
            break
        groups = finer
    first = np.unique(groups, return_index=True)[1]
    return Automaton(groups[step[first]], accepts[first], int(groups[0]))


class Scanner:
    """All rules, ready to search texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        heads = [_Parser(r.head).choice() for r in rules]
        values = [_Parser(r.value).choice() for r in rules]
        whole = [("cat", [h, v]) for h, v in zip(heads, values, strict=True)]
        self.all = automaton(whole, anywhere=True).rows()
        self.back = [automaton([t], backwards=True).rows() for t in whole]
        self.ahead = [automaton([t]).rows() for t in whole]
        self.heads = [automaton([t]).rows() for t in heads]

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """``(start, end, rule)`` of every match, by start and rule."""
        state, ends = self.all, []
        for at, byte in enumerate(text, 1):
            state = state[byte]
            if state[256]:
                ends.append((at, state[256]))
        found = []
        for r, rule in enumerate(self.rules) if ends else ():
            done = 0
            for end, accepts in ends:
                if end > done and accepts >> r & 1:
                    size = _longest(self.back[r], reversed(text[done:end]))
                    if size:
                        start = end - size
                        done = start + _longest(self.ahead[r], memoryview(text)[start:])
                        head = _longest(self.heads[r], memoryview(text)[start:done])
                        if done - start - head >= rule.least:
                            found.append((start, done, r))
        return sorted(found, key=lambda m: (m[0], m[2]))


def _longest(state: list, text) -> int:
    """Length of the longest prefix that an automaton accepts."""
    longest = 0
    for at, byte in enumerate(text, 1):
        state = state[byte]
        if state[256]:
            longest = at
        elif state[256] is None:
            break
    return longest


@cache
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """The scanner of this worker process."""
    return Scanner(rules)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document the secrets found: ``kind``, ``start`` and ``end`` in characters."""
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        find, found = scanner(rules).find, []
        for text in batch.column("text").to_pylist():
            matches = find(text or b"")
            if matches and not text.isascii():
                matches = [(len(text[:a].decode("utf-8", "replace")),
                            len(text[:b].decode("utf-8", "replace")), r) for a, b, r in matches]
            found.append([{"kind": rules[r].kind, "start": a, "end": b} for a, b, r in matches])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                   ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)],
                                          ["doc_id", "secrets"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", F.col("text").cast("binary").alias("text")), rows,
                       f"doc_id {id_type}, secrets array<struct<kind: string, start: long, end: long>>")


def secrets_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the base kinds and places of all secrets, for every document."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE))
    return find_secrets(table(spark, base_dir, "documents")).select(
        "doc_id",
        *[number(k).alias(f"n_{k}") for k in BASE],
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))
