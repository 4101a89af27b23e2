"""Repair of conversation structure at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Every turn is kept, given another role, or deleted, and
empty turns are inserted where one is missing; blank and repeated turns always go.

What a conversation costs to repair depends only on the roles and faults of its
turns, so each turn becomes one symbol and each conversation a short string of
them. Re-Pair gives symbols of their own to frequent neighbours, over all
distinct strings, and rules are shared by all conversations: one min-plus matrix
per rule holds the cheapest repair between any two states of the target
structure, composed from the matrices of its halves. An entry stores where the
halves meet instead of the edits themselves (a rope), so its size is constant.

Of equally cheap repairs the one whose edits come first in the alphabet wins.
Edits of equally many turns are never prefixes of each other, so the left halves
decide between two repairs, or the right ones where the left are the same;
comparing ranks is enough.

Defined results: a null role counts as an unknown one and a null text as blank; turns
without a number come first; turns of equal number are ordered by role and by digest of the
text; rows that share a null ``conv_id`` form one conversation. A conversation of any length
is repaired in a stream, with one character per turn in memory; its turns pass through one
task, since its digest covers all of them in order. No turns give no rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from repolens.session import ship_package
from repolens.sinks.tables import stored

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
UNFINISHED = 5
CLEAN, BLANK, TRUNCATED, DUPLICATE = range(4)
# A turn's symbol: four faults for each of the roles system, user, assistant and any other.
FIRST = ord("A")
ROLES = "suax"
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
# States of the target structure by what came last: nothing, system, user, assistant.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
STATES = range(4)
SOUND = (0, 3)
FULL_NAME = {"u": "user", "a": "assistant"}
NEVER = float("inf")
# Rules are named by characters from here on. A round replaces pairs that make up at least
# this share of all pairs, and phrases can double in length with each round.
RULES, SHARE, ROUNDS = 0xE000, 0.01, 12


def _wanted(state: int) -> str:
    return "a" if state == 2 else "u"


class Repairs:
    """Cheapest repairs of strings of symbols, by rules ``(name, left, right)``."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        self.rules = rules
        # Per symbol: cost[i][j] and rank[i][j] of the best repair from state i to j, and its edits or meeting state.
        self.cost, self.rank, self.how = {}, {}, {}
        for code in range(16):
            self._add_turn(chr(FIRST + code), ROLES[code // 4], code % 4)
        self.halves = {}
        for name, left, right in rules:
            self._add_rule(name, left, right)
        self.solve = lru_cache(maxsize=1 << 14)(self._solve)
        self._edits = lru_cache(maxsize=1 << 14)(self._edits_of)

    def _add_turn(self, symbol: str, role: str, fault: int) -> None:
        best = [[(NEVER, "")] * 4 for _ in STATES]
        for start in STATES:
            state = start
            for inserted in range(3):
                choices = [(DELETE, "D", state)]
                if fault in (CLEAN, TRUNCATED):
                    extra = UNFINISHED if fault == TRUNCATED else 0
                    choices.append((REROLE + extra, "R", NEXT[state, _wanted(state)]))
                    if (state, role) in NEXT:
                        choices.append((KEEP + extra, "K", NEXT[state, role]))
                for cost, edit, end in choices:
                    best[start][end] = min(best[start][end], (inserted * INSERT + cost, "I" * inserted + edit))
                state = NEXT[state, _wanted(state)]
        self.cost[symbol] = [[cost for cost, _ in row] for row in best]
        self.how[symbol] = [[edits for _, edits in row] for row in best]
        self.rank[symbol] = [[sorted(edits for _, edits in row).index(row[j][1]) for j in STATES] for row in best]

    def _add_rule(self, name: str, left: str, right: str) -> None:
        rows = [self._extend(self.cost[left][i], self.rank[left][i], right) for i in STATES]
        self.cost[name], self.rank[name], self.how[name] = ([row[k] for row in rows] for k in range(3))
        self.halves[name] = left, right

    def _extend(self, costs: list[float], ranks: list[int], symbol: str) -> tuple[list[float], list[int], list[int]]:
        """Costs, ranks and previous states after one more symbol."""
        more, ranks_after = self.cost[symbol], self.rank[symbol]
        via = [min(STATES, key=lambda k: (costs[k] + more[k][j], ranks[k])) for j in STATES]
        order = sorted(STATES, key=lambda j: (ranks[via[j]], ranks_after[via[j]][j]))
        return [costs[via[j]] + more[via[j]][j] for j in STATES], [order.index(j) for j in STATES], via

    def _edits_of(self, symbol: str, start: int, end: int) -> str:
        how = self.how[symbol][start][end]
        if symbol not in self.halves:
            return how
        left, right = self.halves[symbol]
        return self._edits(left, start, how) + self._edits(right, how, end)

    def _solve(self, codes: str) -> tuple[int, str]:
        """The least cost of repairing ``codes``, and the edits."""
        for name, left, right in self.rules:
            codes = codes.replace(left + right, name)
        costs, ranks, steps = [0, NEVER, NEVER, NEVER], [0, 1, 2, 3], []
        for symbol in codes:
            costs, ranks, via = self._extend(costs, ranks, symbol)
            steps.append(via)
        # Turns missing at the end: an assistant's, or a whole pair after a system turn.
        missing = [0, 2, 1, 0]
        state = min(STATES, key=lambda j: (costs[j] + INSERT * missing[j], ranks[j]))
        total, edits = int(costs[state] + INSERT * missing[state]), ["I" * missing[state]]
        for symbol, via in zip(reversed(codes), reversed(steps)):
            edits.append(self._edits(symbol, via[state], state))
            state = via[state]
        return total, "".join(reversed(edits))


def _marked(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, digest, fault`` with faults seen from one turn alone, next to its ``text``."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    body = F.rtrim(text, F.lit(BLANKS))
    fault = F.when(body == "", BLANK).when(~F.right(body, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(CLEAN)
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                        F.unhex(F.md5(text)).alias("digest"), fault.alias("fault"))


def _symbol(fault: Column) -> Column:
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return F.char(FIRST + 4 * role + fault)


def _sequences(marked: DataFrame, known: DataFrame | None) -> DataFrame:
    """Per conversation: ``codes``, one symbol for each turn, and how many turn numbers are missing."""
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    repeated = (F.row_number().over(copies) > 1) & (F.col("fault") != BLANK)
    turns = marked.drop("text").repartition("conv_id").select(
        "conv_id", "turn", "role", "digest", _symbol(F.when(repeated, DUPLICATE).otherwise(F.col("fault"))).alias("code"))
    if known is not None:
        # A row without a symbol makes a conversation appear and changes nothing else.
        nothing = known.select("conv_id").distinct().select(
            "conv_id", F.lit(None).cast(marked.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"),
            F.lit(None).cast("binary").alias("digest"), F.lit("").alias("code"))
        turns = turns.union(nothing)
    # Copies within one turn number are alike in all but the symbol: the first is no duplicate and sorts first.
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "code"))).alias("rows"))
    numbers = F.filter(F.transform("rows", lambda r: r["turn"].cast("long")), lambda n: n.isNotNull())
    span = F.try_add(F.try_subtract(F.array_max("n"), F.array_min("n")), F.lit(1))
    return rows.select("conv_id", F.array_join(F.transform("rows", lambda r: r["code"]), "").alias("codes"), numbers.alias("n")).select(
        "conv_id", "codes", F.coalesce(span - F.size(F.array_distinct("n")), F.lit(0)).cast("long").alias("gaps"))


def _count_pairs(rules: list[tuple[str, str, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = Counter()
        for batch in batches:
            for codes in batch["codes"].to_pylist():
                for name, left, right in rules:
                    codes = codes.replace(left + right, name)
                pairs.update(map("".join, zip(codes, codes[1:])))
        yield pa.record_batch({"pair": pa.array(list(pairs), pa.string()), "n": pa.array(list(pairs.values()), pa.int64())})
    return run


def learn_rules(sequences: DataFrame) -> list[tuple[str, str, str]]:
    """Re-Pair rules ``(name, left, right)`` for the strings in ``codes``, in the order they apply.

    A round takes several frequent pairs that have no symbol in common, so their places
    never overlap. Only counts of pairs of symbols reach the driver.
    """
    ship_package(sequences.sparkSession)
    sequences = stored(sequences.select("codes").where(F.length("codes") > 1).distinct(), "turn-sequences")
    rules = []
    for _ in range(ROUNDS):
        pairs = {r.pair: r.n for r in sequences.mapInArrow(_count_pairs(rules), "pair string, n long").groupBy("pair").agg(
            F.sum("n").alias("n")).collect()}
        least, used = max(2, SHARE * sum(pairs.values())), set()
        for pair in sorted(pairs, key=lambda p: (-pairs[p], p)):
            if pairs[pair] >= least and used.isdisjoint(pair):
                used.update(pair)
                rules.append((chr(RULES + len(rules)), *pair))
        if not used:
            break
    return rules


def _counts(codes: str) -> dict[str, int]:
    faults = Counter((ord(c) - FIRST) % 4 for c in codes)
    roles = [ROLES[(ord(c) - FIRST) // 4] for c in codes]
    return {"blank": faults[BLANK], "duplicate": faults[DUPLICATE], "truncated": faults[TRUNCATED],
            "illegal": sum(pair not in LEGAL for pair in zip(roles, roles[1:]))}


def _repaired(rules: list[tuple[str, str, str]], batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conv_id, header, None)`` for each conversation, then ``(conv_id, role, text)`` for each turn it has after repair.

    A conversation's rows begin with one that holds its symbols, followed by its turns in order.
    """
    repairs = Repairs(rules)
    conv_id, edits, at, state = None, "", 0, 0

    def put(role: str, text: str) -> tuple:
        nonlocal state
        state = NEXT[state, role[0]]
        return conv_id, role, text

    def missing() -> Iterator[tuple]:
        nonlocal at
        while edits[at : at + 1] == "I":
            at += 1
            yield put(FULL_NAME[_wanted(state)], "")

    for batch in batches:
        for owner, codes, gaps, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "codes", "gaps", "role", "text"))):
            if codes is not None:
                yield from missing()
                cost, edits = repairs.solve(codes)
                conv_id, at, state = owner, 0, 0
                yield conv_id, {"gaps": gaps, **_counts(codes), "cost": cost, "audit": edits}, None
                continue
            yield from missing()
            edit, at = edits[at], at + 1
            if edit != "D":
                yield put(role if edit == "K" else FULL_NAME[_wanted(state)], text)
    yield from missing()


def _reports(rules: list[tuple[str, str, str]], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, digest, first = [], None, True
        for conv_id, role, text in _repaired(rules, batches):
            if text is None:
                if digest is not None:
                    done[-1]["repaired_sha256"] = digest.hexdigest()
                if len(done) >= 5000:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done = []
                done.append({"conv_id": conv_id, **role})
                digest, first = hashlib.sha256(), True
            else:
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        if done:
            done[-1]["repaired_sha256"] = digest.hexdigest()
            yield pa.RecordBatch.from_pylist(done, schema)
    return run


def _turns(rules: list[tuple[str, str, str]], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, place = [], 0, 0
        for conv_id, role, text in _repaired(rules, batches):
            if text is None:
                place = 0
                continue
            rows.append({"conv_id": conv_id, "turn": place, "role": role, "text": text})
            place, held = place + 1, held + len(text) + 100
            if held > 4 << 20:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def _run(turns: DataFrame, known: DataFrame | None, task, columns: str) -> DataFrame:
    columns = StructType([StructField("conv_id", turns.schema["conv_id"].dataType), *StructType.fromDDL(columns)])
    marked = _marked(turns)
    sequences = stored(_sequences(marked, known), "conversation-symbols")
    rules = learn_rules(sequences)
    heads = sequences.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast(marked.schema["turn"].dataType).alias("turn"),
                             F.lit("").alias("role"), F.lit(None).cast("binary").alias("digest"), F.lit("").alias("text"), "codes", "gaps")
    bodies = marked.select("conv_id", F.lit(1).alias("part"), "turn", "role", "digest", "text",
                           F.lit(None).cast("string").alias("codes"), F.lit(None).cast("long").alias("gaps"))
    rows = heads.union(bodies).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "digest")
    return rows.select("conv_id", "codes", "gaps", "role", "text").mapInArrow(task(rules, to_arrow_schema(columns)), columns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of all conversations after repair, with turns numbered from 0."""
    return _run(turns, None, _turns, "turn long, role string, text string")


def audit_conversations(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults, what repair costs, the edits and a digest of the result.

    ``gaps`` are turn numbers that are missing between the first and the last; a turn counts as blank, duplicate or
    truncated by its first fault; ``illegal`` counts neighbouring roles that cannot follow each other; ``audit`` has
    one letter for each edit (keep, rerole, delete, insert). Conversations in ``known`` that have no turns appear too.
    """
    return _run(turns, known, _reports, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                        "audit string, repaired_sha256 string")
