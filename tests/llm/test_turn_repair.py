"""Repairs equal a search over all edits. All conversations are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from berthwise.llm import turn_repair as tr

SPACE = "\x20\t\n\x0b\x0c\r"


def cheapest_edits(letters: str) -> tuple[int, str]:
    """The cheapest, then first of all sequences of edits: a search that knows nothing of ends in common."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(letters) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        key = (at, roles[-1:])
        if (key, cost, edits) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((key, cost, edits))
        for role in "au":
            if len(roles) < 2 * len(letters) + 2:
                heapq.heappush(queue, (cost + 3, edits + "I", at, roles + role))
        if at < len(letters):
            letter = letters[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, roles))
            if letter != "d":
                extra = 3 if letter.isupper() else 0
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + letter.lower()))
                for role in "au":
                    heapq.heappush(queue, (cost + 3 + extra, edits + "R", at + 1, roles + role))


def test_automaton_finds_the_cheapest_and_first_edits():
    rng = random.Random(2)
    signatures = {"".join(rng.choices("suaxSUAXd", k=rng.randint(0, 5))) for _ in range(400)} | {"", "ua", "s", "a", "uaua"}
    automaton = tr.Automaton()
    for signature in sorted(signatures, key=lambda s: s[::-1]):
        cost, edits = automaton.repair(signature)
        assert (cost, "".join(e for e, _ in edits)) == cheapest_edits(signature), signature


def test_states_are_shared():
    automaton = tr.Automaton()
    for n in range(1, 200):
        assert automaton.repair("ua" * n)[0] == 0
    assert len(automaton.states) < 10
    assert automaton.repair("ua" * 100_000)[0] == 0


def by_hand(rows: list[tuple]) -> tuple:
    """Faults and repair of one conversation whose turns are given in order."""
    seen, faults, letters = set(), [], ""
    for _, role, text in rows:
        role, text = role or "", text or ""
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        first = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += "d" if fault in ("blank", "duplicate") else first.upper() if fault else first
    cost, audit = cheapest_edits(letters)
    lines, at, last = [], 0, ""
    for edit in audit:
        role, text = (rows[at][1] or "", rows[at][2] or "") if edit != "I" else ("", "")
        at += edit != "I"
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        lines.append(f"{role}:{text}")
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [(r or "")[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest


@pytest.fixture(scope="module")
def conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(4)
    texts = ["Where is berth 4?", "By the crane.", "cut off in the", "", None, " \n", "Really?! ", "naïve…", "ok.\t"]
    out = {}
    for conv in [None, *range(60)]:
        numbers = sorted(rng.sample(range(12), rng.randint(1, 5)))
        if conv == 7:
            numbers = [None]
        out[conv] = [(n, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""]), rng.choice(texts)) for n in numbers]
        if conv and conv % 5 == 0:
            out[conv].append(out[conv][-1])
    return out


def test_digests_equal_repair_by_hand(spark, conversations):
    rows = [(conv, *turn, "mine") for conv, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 1000, 1000]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in tr.repair_digests(turns, ids).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {conv: by_hand(turns) for conv, turns in conversations.items()} | {1000: nothing}


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert tr.repair_digests(turns, turns).collect() == []
