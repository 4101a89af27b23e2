"""Conversation repair against a search through all edits, on made-up chat turns."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from repolens.llm import conversations as C

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(codes: str) -> tuple[int, str]:
    """Least cost and edits, from every way to edit ``codes``."""
    partial = {("", ""): 0}
    for code in codes:
        role, fault = C.ROLES[(ord(code) - C.FIRST) // 4], (ord(code) - C.FIRST) % 4
        more = {}
        for (edits, roles), cost in partial.items():
            for inserted in itertools.chain.from_iterable(itertools.product("ua", repeat=k) for k in range(3)):
                choices = [("D", "", 2)]
                if fault in (C.CLEAN, C.TRUNCATED):
                    extra = 5 * (fault == C.TRUNCATED)
                    choices += [("K", role, extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
                for edit, kept, price in choices:
                    key = edits + "I" * len(inserted) + edit, roles + "".join(inserted) + kept
                    more[key] = min(more.get(key, 99), cost + 5 * len(inserted) + price)
        partial = more
    ends = [(cost + 5 * k, edits + "I" * k) for (edits, roles), cost in partial.items() for k in range(3)
            for tail in itertools.product("ua", repeat=k) if SOUND.fullmatch(roles + "".join(tail))]
    return min(ends)


def test_repairs_equal_full_search():
    rng = random.Random(3)
    symbols = [chr(C.FIRST + i) for i in range(16)]
    rules = [(chr(C.RULES), "E", "I"), (chr(C.RULES + 1), "G", "K"), (chr(C.RULES + 2), chr(C.RULES), chr(C.RULES + 1))]
    for text in ["", *symbols, *("".join(rng.choices("EIEIAGKM" + "".join(symbols), k=rng.randint(2, 3))) for _ in range(100))]:
        wanted = cheapest(text)
        assert C.Repairs([]).solve(text) == wanted
        assert C.Repairs(rules).solve(text) == wanted


def test_rules_change_no_repair():
    rng = random.Random(4)
    rules = [(chr(C.RULES + i), a, b) for i, (a, b) in enumerate(["EI", "GK", "AE"])]
    rules += [(chr(C.RULES + 3), chr(C.RULES), chr(C.RULES + 1)), (chr(C.RULES + 4), chr(C.RULES + 3), chr(C.RULES + 3))]
    plain, packed = C.Repairs([]), C.Repairs(rules)
    for _ in range(500):
        text = "".join(rng.choices(["EI", "GK", "A", "M", "F", "H", "AEI", "EIGK"], k=40))
        assert plain.solve(text) == packed.solve(text)


TURNS = [
    (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hello."), (1, 2, "user", "And then?"), (1, 2, "user", "And then?"),
    (1, 4, "assistant", "It stops in the"), (2, 3, "assistant", "Only this."), (3, None, "system", "Be brief."), (3, 0, None, "Who?"),
    (3, 7, "assistant", None), (4, 0, "user", " \n"), (None, 1, "user", "Nobody's."), (5, 0, "tool", "Result!"), (5, 1, "user", "Fine. "),
]


@pytest.fixture(scope="module")
def turns(spark):
    long = [(9, i, "ua"[i % 2 == 0 and i % 50 != 0].replace("u", "user").replace("a", "assistant"), f"turn {i}.") for i in range(3000)]
    return spark.createDataFrame([(*t, 0) for t in TURNS + long], "conv_id long, turn int, role string, text string, gaps int")


def expected(rows):
    """Report of one conversation, by plain code; the edits are tested above."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    rows = [(n, role or "", text or "") for n, role, text in rows]
    seen, codes = set(), ""
    for _, role, text in rows:
        fault = C.CLEAN
        if not text.strip(C.BLANKS):
            fault = C.BLANK
        elif (role, text) in seen:
            fault = C.DUPLICATE
        elif text.strip(C.BLANKS)[-1] not in ".!?":
            fault = C.TRUNCATED
        seen.add((role, text))
        codes += chr(C.FIRST + 4 * ("sua".find(role[:1]) if role[:1] and role[:1] in "sua" else 3) + fault)
    cost, audit = C.Repairs([]).solve(codes)
    out, at = [], 0
    for edit in audit:
        role = "assistant" if out and out[-1][0][0] == "u" else "user"
        if edit == "I":
            out.append((role, ""))
            continue
        if edit != "D":
            out.append((rows[at][1] if edit == "K" else role, rows[at][2]))
        at += 1
    numbers = {n for n, _, _ in rows if n is not None}
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **C._counts(codes), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(":".join(t) for t in out).encode()).hexdigest()}


def test_reports(turns, spark):
    known = spark.createDataFrame([(1,), (77,)], "conv_id long")
    found = {r.conv_id: {k: v for k, v in r.asDict().items() if k != "conv_id"} for r in C.audit_conversations(turns, known).collect()}
    groups = defaultdict(list)
    for conv_id, *turn in TURNS:
        groups[conv_id].append(turn)
    long = found.pop(9)
    assert len(long["audit"]) >= 3000 and long["gaps"] == 0
    assert found == {k: expected(v) for k, v in groups.items()} | {77: expected([])}


def test_repaired_turns_are_sound(turns):
    rows = C.repair_conversations(turns).collect()
    groups = defaultdict(dict)
    for r in rows:
        groups[r.conv_id][r.turn] = r.role
    for roles in groups.values():
        assert SOUND.fullmatch("".join(roles[i][0] for i in range(len(roles))))


def test_no_turns(turns):
    assert C.audit_conversations(turns.limit(0)).collect() == []
