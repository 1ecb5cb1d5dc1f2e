"""Repair of the turn structure of conversations at least cost.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Turns are kept, given another role or deleted, and empty turns are inserted.
What an edit costs depends on a turn's role and fault alone, so a conversation is read as a
string of symbols. Each symbol stands for a min-plus matrix: the least cost of getting from one
state of the structure to another, and the edits that do it. Re-Pair gives symbols that often
follow each other a rule of their own, whose matrix is the product of the two. So a stretch that
many conversations share is worked out once.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from literalake.llm.exact_copies import WHITE_SPACE
from literalake.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Added for a turn that stays although its text stops in the middle of a sentence.
TRUNCATED_COST = 1

#: States of the structure: nothing yet, after system, after user, after assistant. The first and the last may end it.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "o": {}}
#: State after a turn whose role can be chosen, and the turns that close the structure.
FREE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
CLOSING = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}

#: Initials of the roles (o: any other) for turns that are whole, truncated, and blank or repeated.
WHOLE, CUT_SHORT, WORTHLESS = "suao", "SUAO", "wxyz"
_ROLE = str.maketrans(CUT_SHORT + WORTHLESS, WHOLE + WHOLE)
LEGAL_PAIRS = {"su", "ua", "au"}
#: Turns of one conversation that lie in the same aligned stretch of this many rows form a block.
BLOCK_BITS = 8
NEVER = 1 << 60


class Transfer(NamedTuple):
    """Getting from state to state over some turns.

    ``cost[s][e]`` is least; ``rank[s][e]`` orders the edits of row ``s`` as strings. ``rope[s][e]`` is the edits
    themselves for one turn, and for a rule the state between its two halves. Edits always end with that of
    a turn, so none is the beginning of another from the same state, and ranks settle ties for all that follows.
    """

    cost: list[list[int]]
    rank: list[list[int]]
    rope: list[list]


def turn_transfer(symbol: str) -> Transfer:
    """The matrix of one turn, with turns inserted before it."""
    best: list[list[tuple[int, str]]] = [[(NEVER, "")] * 4 for _ in STATES]
    kept = TRUNCATED_COST if symbol in CUT_SHORT else 0
    for s in STATES:
        at = s
        for inserted in range(3):
            edits = [(DELETE, at, 0)]
            if symbol not in WORTHLESS:
                edits.append((REROLE, FREE[at], kept))
                edits += [(KEEP, e, kept) for e in [NEXT[symbol.lower()].get(at)] if e is not None]
            for edit, e, more in edits:
                best[s][e] = min(best[s][e], (inserted * COST[INSERT] + COST[edit] + more, INSERT * inserted + edit))
            at = FREE[at]
    order = [sorted(STATES, key=lambda e: row[e][1]) for row in best]
    return Transfer([[c for c, _ in row] for row in best], [[o.index(e) for e in STATES] for o in order], [[t for _, t in row] for row in best])


def product(a: Transfer, b: Transfer) -> Transfer:
    """``a``, then ``b``."""
    mid = [[min(STATES, key=lambda m: (a.cost[s][m] + b.cost[m][e], a.rank[s][m])) for e in STATES] for s in STATES]
    cost = [[min(NEVER, a.cost[s][mid[s][e]] + b.cost[mid[s][e]][e]) for e in STATES] for s in STATES]
    order = [sorted(STATES, key=lambda e: (a.rank[s][mid[s][e]], b.rank[mid[s][e]][e])) for s in STATES]
    return Transfer(cost, [[o.index(e) for e in STATES] for o in order], mid)


class Grammar:
    """Rules that each replace two neighbouring symbols by one, with the transfers of all symbols."""

    def __init__(self) -> None:
        self.rules: dict[str, str] = {}
        self.transfers = {symbol: turn_transfer(symbol) for symbol in WHOLE + CUT_SHORT + WORTHLESS}

    def add(self, pair: str) -> None:
        symbol = chr(0x4E00 + len(self.rules))
        self.rules[pair] = symbol
        self.transfers[symbol] = product(*(self.transfers[half] for half in pair))

    def parse(self, symbols: str) -> str:
        for pair, symbol in self.rules.items():
            symbols = symbols.replace(pair, symbol)
        return symbols

    def reader(self):
        """A function giving the edits of a symbol between two states; what it worked out stays at hand."""
        halves = {symbol: pair for pair, symbol in self.rules.items()}

        @cache
        def edits(symbol: str, s: int, e: int) -> str:
            rope = self.transfers[symbol].rope[s][e]
            if symbol not in halves:
                return rope
            left, right = halves[symbol]
            return edits(left, s, rope) + edits(right, rope, e)

        return edits


def learn_grammar(sequences: DataFrame, passes: int = 8, batch: int = 32) -> Grammar:
    """Re-Pair over all ``sequences`` (symbols, n): the most frequent pairs get rules, pass by pass.

    A pass takes up to ``batch`` pairs that can't overlap each other, so the rules stay at most ``passes * batch``.
    Symbols left without a rule are read one by one.
    """
    grammar = Grammar()
    for _ in range(passes):

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: Counter[str] = Counter()
            for rows in batches:
                for symbols, n in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                    symbols = grammar.parse(symbols)
                    for a, b in zip(symbols, symbols[1:]):
                        seen[a + b] += n
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["pair", "n"])

        pairs = sequences.select("symbols", "n").mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1")
        lefts: set[str] = set()
        rights: set[str] = set()
        for (a, b), _ in pairs.orderBy(F.desc("n"), "pair").limit(batch).collect():
            if a not in rights and b not in lefts:
                lefts.add(a)
                rights.add(b)
                grammar.add(a + b)
        if not lefts:
            break
    return grammar


def cheapest_edits(grammar: Grammar, edits, blocks: list[str]) -> tuple[int, list[tuple[int, str]]]:
    """Least cost of a conversation, and for each of its blocks the state it starts in and its edits."""
    cost, rank = [0, NEVER, NEVER, NEVER], [0, 1, 2, 3]
    steps: list[tuple[str, list[int]]] = []
    ends = []
    for block in blocks:
        for symbol in grammar.parse(block):
            t = grammar.transfers[symbol]
            come = [min(STATES, key=lambda s: (cost[s] + t.cost[s][e], rank[s])) for e in STATES]
            order = sorted(STATES, key=lambda e: (rank[come[e]], t.rank[come[e]][e]))
            cost = [min(NEVER, cost[come[e]] + t.cost[come[e]][e]) for e in STATES]
            rank = [order.index(e) for e in STATES]
            steps.append((symbol, come))
        ends.append(len(steps))
    closing = [cost[e] + COST[INSERT] * len(CLOSING[e]) for e in STATES]
    state = min(STATES, key=lambda e: (closing[e], rank[e]))
    total, tail, out = closing[state], CLOSING[state], []
    for first, last in reversed(list(zip([0, *ends], ends))):
        parts = [tail]
        for symbol, come in reversed(steps[first:last]):
            parts.append(edits(symbol, come[state], state))
            state = come[state]
        out.append((state, "".join(reversed(parts))))
        tail = ""
    return total, out[::-1]


class Repair(NamedTuple):
    """``report``: one row per conversation; ``turns``: the repaired turns, ordered by ``at`` and ``place``."""

    report: DataFrame
    turns: DataFrame


def _numbered(turns: DataFrame, conv_col: str) -> DataFrame:
    """The turns with ``at``, a number that follows their order and has no gaps inside a partition."""
    rows = turns.select(F.col(conv_col).alias("conv"), "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = rows.repartitionByRange("conv", "turn").sortWithinPartitions("conv", "turn", "role", "text")
    return stored(ordered.withColumn("at", F.monotonically_increasing_id()), "turns")


def _judged(rows: DataFrame) -> DataFrame:
    """Each turn's first fault and its symbol."""
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    said = rows.select("conv", "turn", "at", "role", F.sha2("text", 256).alias("sha"), ending.alias("ending"))
    key = {c: F.col(f"{c}_again") for c in ("conv", "role", "sha")}
    several = said.groupBy(*[F.col(c).alias(f"{c}_again") for c in key]).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    conv, role, sha = (F.col(c).eqNullSafe(again) for c, again in key.items())
    fault = (
        F.when(F.col("ending") == "", "blank").when(F.col("at") > F.col("first"), "duplicate").when(~F.col("ending").isin(*".!?"), "truncated").otherwise("none")
    )
    initial = F.substring("role", 1, 1)
    who = F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("who")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), F.translate("who", WHOLE, WORTHLESS)).when(F.col("fault") == "truncated", F.upper("who"))
    judged = said.join(several, conv & role & sha, "left").select("conv", "turn", "at", fault.alias("fault"), who)
    return stored(judged.withColumn("symbol", F.coalesce(symbol, "who")).drop("who"), "judged")


def _columns(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


def _edited(blocks: DataFrame, grammar: Grammar) -> DataFrame:
    """The blocks with the state each starts in and its edits; the first of a conversation has the totals of all."""
    names = ["conv", "start", "symbols", "state", "edits", "cost", "illegal"]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = grammar.reader()
        held: list[tuple] = []
        out: list[tuple] = []

        def close() -> None:
            sequences = [symbols for _, _, symbols in held]
            cost, edits = cheapest_edits(grammar, reader, sequences)
            roles = "".join(sequences).translate(_ROLE)
            totals = cost, sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))
            for block, done in zip(held, edits):
                out.append((*block, *done, *totals))
                totals = 0, 0
            held.clear()

        for batch in batches:
            types = [batch.schema.field("conv").type, pa.int64(), pa.string(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
            for block in zip(*(batch.column(c).to_pylist() for c in names[:3])):
                if held and block[0] != held[0][0]:
                    close()
                held.append(block)
            if out:
                yield _columns(out, names, types)
                out.clear()
        if held:
            close()
            yield _columns(out, names, types)

    rows = blocks.select(*names[:3]).repartition("conv").sortWithinPartitions("conv", "start")
    kind = blocks.schema["conv"].dataType.simpleString()
    return stored(rows.mapInArrow(edit, f"conv {kind}, start long, symbols string, state int, edits string, cost long, illegal long"), "edits")


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that the edits leave: the row each stands at, its place there, its role if that is new, and whether it was inserted."""
    for batch in batches:
        out: list[tuple] = []
        for start, symbols, state, edits in zip(*(batch.column(c).to_pylist() for c in ("start", "symbols", "state", "edits"))):
            row, last = 0, len(symbols) - 1
            for place, edit in enumerate(edits):
                if edit != DELETE:
                    state = NEXT[symbols[row].lower()][state] if edit == KEEP else FREE[state]
                    role = None if edit == KEEP else "user" if state == USER else "assistant"
                    out.append((start + min(row, last), place, role, edit == INSERT))
                row += edit != INSERT
        if out:
            yield _columns(out, ["at", "place", "role", "inserted"], [pa.int64(), pa.int32(), pa.string(), pa.bool_()])


def repair(turns: DataFrame, conv_col: str = "conv_id") -> Repair:
    """Count the faults of every conversation and repair it at least cost.

    ``turns`` has the conversation, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by
    ``turn``, those without one first, then by role and text. A null role or text counts as a blank. Rows without a
    conversation form one. An empty table gives an empty result.

    The report has one row per conversation: ``gaps`` (turn numbers missing between the least and the greatest),
    ``blank``, ``duplicate`` (role and text came before) and ``truncated`` (no ``.!?`` at the end) turns, each counted by its first
    fault, ``illegal`` (neighbours that can't follow each other), ``cost`` and ``audit``: the initials of the edits
    Keep, Rerole, Delete and Insert in order. Blank and repeated turns are always deleted. Of edits of equal cost the
    first in alphabetical order is taken. The repaired turns have ``conv_id``, ``at``, ``place``, ``role`` and ``text``.
    """
    rows = _numbered(turns, conv_col)
    judged = _judged(rows)
    blocks = judged.groupBy("conv", F.shiftright("at", BLOCK_BITS).alias("block")).agg(
        F.min("at").alias("start"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "symbol"))), lambda t: t["symbol"]), "").alias("symbols")
    )
    blocks = stored(blocks, "blocks")
    grammar = learn_grammar(stored(blocks.groupBy("symbols").agg(F.count(F.lit(1)).alias("n")), "sequences"))
    edited = _edited(blocks, grammar)

    def of(fault: str):
        return F.count_if(F.col("fault") == fault).alias(fault)

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    counts = judged.groupBy("conv").agg(gaps, of("blank"), of("duplicate"), of("truncated"))
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "edits"))), lambda b: b["edits"]), "").alias("audit")
    costs = edited.groupBy(F.col("conv").alias("of")).agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit)
    report = counts.join(costs, F.col("conv").eqNullSafe(F.col("of"))).drop("of").withColumnRenamed("conv", conv_col)

    plan = edited.mapInArrow(_plan, "at long, place int, new string, inserted boolean")
    text = F.when(F.col("inserted"), "").otherwise(F.col("text")).alias("text")
    repaired = rows.join(plan, "at").select(F.col("conv").alias(conv_col), "at", "place", F.coalesce("new", "role").alias("role"), text)
    return Repair(report, repaired)


def transcript_digests(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines, from its repaired turns.

    A digest needs its bytes in order, so one task reads a whole conversation, but holds only a batch of turns.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = sha = None
        for batch in batches:
            out: list[tuple] = []
            kind = batch.schema.field(0).type
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in range(3))):
                if sha is None or conv != current:
                    if sha is not None:
                        out.append((current, sha.hexdigest()))
                    current, sha = conv, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            if out:
                yield _columns(out, [conv_col, "sha256"], [kind, pa.string()])
        if sha is not None:
            yield _columns([(current, sha.hexdigest())], [conv_col, "sha256"], [kind, pa.string()])

    ordered = turns.repartition(conv_col).sortWithinPartitions(conv_col, "at", "place").select(conv_col, "role", "text")
    return ordered.mapInArrow(digest, f"`{conv_col}` {turns.schema[conv_col].dataType.simpleString()}, sha256 string")
