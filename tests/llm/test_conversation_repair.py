"""Repair of conversations against trying all edits, on conversations made up for the tests."""

import hashlib
import itertools
import random
import re

from literalake.llm import conversation_repair as repairs
from literalake.llm.queries import repair_conversations

#: Edits of one turn, with up to two turns inserted before it.
CHOICES = ["I" * k + e for k in range(3) for e in "KRD"]
COST = {"K": 0, "R": 2, "D": 3, "I": 2}


def replayed(turns, faults, edits):
    """The repaired lines and the cost, or None if ``edits`` don't give an allowed conversation."""
    lines, cost, rest = [], 0, list(zip(turns, faults))
    for e in edits:
        cost += COST[e]
        (role, text), fault = rest.pop(0) if e != "I" else ((None, ""), None)
        if e == "D":
            continue
        if fault in ("blank", "duplicate"):
            return None
        cost += fault == "truncated"
        if e != "K":
            role = "assistant" if lines and lines[-1].startswith("u") else "user"
        lines.append(f"{role}:{text}")
    return (cost, lines) if re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines)) else None


def faults_of(turns):
    seen, out = set(), []
    for turn in turns:
        said = re.findall(r"[^\x20\x09-\x0D]", turn[1])
        out.append("blank" if not said else "duplicate" if turn in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add(turn)
    return out


def brute_force(turns):
    faults, best = faults_of(turns), None
    for body in itertools.product(CHOICES, repeat=len(turns)):
        for end in ("", "I", "II"):
            edits = "".join(body) + end
            done = replayed(turns, faults, edits)
            if done and (best is None or (done[0], edits) < best[:2]):
                best = (done[0], edits, done[1])
    return best


def made_up(rng, n):
    """``n`` turns with every kind of fault; the texts repeat, so that some are duplicates."""
    texts = ["Yes.", "No!", "Why?", "Well", "so \n", "", " \t", "Right. "]
    return [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", " "]), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.") for _ in range(n)]


def test_repairs_equal_trying_all_edits(spark):
    rng = random.Random(11)
    talks = {c: made_up(rng, rng.randint(1, 4)) for c in range(60)}
    rows = [(c, t, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == set(talks)
    for c, turns in talks.items():
        cost, edits, lines = brute_force(turns)
        r, faults = found[c], faults_of(turns)
        assert (r.cost, r.audit) == (cost, edits), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[0] for role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_long_conversation_spans_blocks(spark):
    rng = random.Random(4)
    talk = [(("user", "assistant")[t % 2], f"{t}." if rng.random() < 0.9 else "") for t in range(700)]
    r = repair_conversations(spark.createDataFrame([(1, t, *x) for t, x in enumerate(talk)], "conv_id long, turn long, role string, text string")).first()
    # The same sum turn by turn, without rules or blocks.
    best = {0: (0, "")}
    symbol = {"user": "u", "assistant": "a"}
    for role, text in talk:
        step = repairs.turn_transfer(symbol[role] if text else "x")
        moves = [(e, (c + step.cost[s][e], edits + step.rope[s][e])) for s, (c, edits) in best.items() for e in range(4) if step.cost[s][e] < repairs.NEVER]
        best = {e: min(v for to, v in moves if to == e) for e in {to for to, _ in moves}}
    cost, edits = min((c + 2 * len(repairs.CLOSING[s]), text + repairs.CLOSING[s]) for s, (c, text) in best.items())
    assert (r.cost, r.audit) == (cost, edits)
    assert r.repaired_sha256 == hashlib.sha256("\n".join(replayed(talk, faults_of(talk), edits)[1]).encode()).hexdigest()


def test_rules_do_not_change_the_edits():
    rng = random.Random(5)
    plain, ruled = repairs.Grammar(), repairs.Grammar()
    for pair in ("ua", "au", chr(0x4E00) * 2, "ux"):
        ruled.add(pair)
    for _ in range(300):
        talk = "".join(rng.choices("uuaasoUAxy", k=rng.randint(1, 30)))
        cut = rng.randint(0, len(talk) - 1)
        blocks = [b for b in (talk[:cut], talk[cut:]) if b]
        results = [repairs.cheapest_edits(g, g.reader(), blocks) for g in (plain, ruled)]
        assert results[0] == results[1]


def test_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string, at int, symbol string"
    rows = [
        (1, None, None, None, 0, "x"), (1, 3, "user", "Hi.", 0, "x"), (1, 7, "assistant", "Hello.", 0, "x"),
        (None, 0, "user", "a.", 0, "x"), (None, 0, "user", "a.", 0, "x"), (None, 0, "assistant", "b.", 0, "x"),
        (2, None, "user", "x" * 100_000 + ".", 0, "x"),
    ]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert (found[1].gaps, found[1].blank, found[1].audit) == (3, 1, "DKK")
    assert (found[None].duplicate, found[None].gaps, found[None].audit) == (1, 0, "IKKDI")
    assert (found[2].gaps, found[2].audit, found[2].cost) == (0, "KI", 2)
    assert repair_conversations(spark.createDataFrame([], schema)).collect() == []
