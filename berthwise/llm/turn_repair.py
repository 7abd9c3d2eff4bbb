"""Cheapest repair of conversations whose turns are out of order, empty, repeated or cut off.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted; each
edit has a cost, and of the cheapest repairs the one whose edits come first in
the alphabet counts.

A conversation is written as a signature with one letter a turn: its role, or that it
has to go. What a repair costs from some turn on depends only on the letters that follow,
so signatures are sorted by their ends, and those that end alike share the states of an
automaton that is built from the end. States with the same costs and edits are one. The
costs to go and the best edit are found once for each state and each point of the
grammar; a repair is then read off from the start. Equal signatures are repaired once.

Faults, in the order in which they are looked for: blank (no visible character),
duplicate (an earlier turn has the same role and text), truncated (the last visible
character doesn't end a sentence).

Texts are spread by conversation, role and text. Only the signature, with one letter
a turn, and the order of the turns need one task per conversation.

Defined results: null texts and roles are empty; a role counts by its first letter, and
others than s, u and a have no place in a sound conversation. Turns go by number, null
first, then by role and text. Rows without an id form one conversation. Columns of other
names are not read; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANK = r"^[\x20\x09-\x0D]*\z"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What a truncated turn costs when it stays.
TRUNCATED_COST = 3

#: Points of the grammar: at the start, after a system, a user and an assistant turn.
#: For each, the point after a turn of each role that may follow, and the role that an edit would give.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
WANTED = ("u", "u", "a", "u")
ENDS = (0, 3)
#: The role that a turn gets when an edit leads to a point.
ROLES = {2: "user", 3: "assistant"}
REPAIR = "signature cost edits sources roles"

#: A state: for each point of the grammar the cost to go, the best edit, and the point after it.
State = tuple[tuple[int, str, int], ...]


def with_insertions(options: list[list[tuple[int, str, int]]]) -> State:
    """The best option at each point, when a turn may also be inserted before any other edit."""
    best = [min(o, default=(1 << 60, DELETE, 0)) for o in options]
    # Two insertions in a row lead from any point to any other that insertions can reach.
    for _ in range(3):
        best = [min(best[p], (COSTS[INSERT] + best[NEXT[p][WANTED[p]]][0], INSERT, NEXT[p][WANTED[p]])) for p in range(4)]
    return tuple(best)


LAST: State = with_insertions([[(0, "", p)] if p in ENDS else [] for p in range(4)])


def state_before(letter: str, after: State) -> State:
    """The state in front of a turn. Capitals are truncated turns, ``d`` has to be deleted."""
    role, extra = letter.lower(), TRUNCATED_COST if letter.isupper() else 0
    options = []
    for point in range(4):
        edits = [(COSTS[DELETE] + after[point][0], DELETE, point)]
        if letter != "d":
            if role in NEXT[point]:
                then = NEXT[point][role]
                edits.append((COSTS[KEEP] + extra + after[then][0], KEEP, then))
            then = NEXT[point][WANTED[point]]
            edits.append((COSTS[REROLE] + extra + after[then][0], REROLE, then))
        options.append(edits)
    return with_insertions(options)


class Automaton:
    """States shared by all signatures that end alike; each holds costs relative to its smallest."""

    def __init__(self) -> None:
        self.before: dict[tuple[str, State], tuple[int, State]] = {}
        self.states: dict[State, State] = {}
        #: From the end of the last signature to its start: cost so far and state.
        self.path: list[tuple[int, State]] = [(0, LAST)]
        self.last = ""

    def repair(self, signature: str) -> tuple[int, list[tuple[str, int]]]:
        """Cost, and the edits with the point of the grammar after each. Signatures should come sorted by their ends."""
        end = signature[::-1]
        shared = next((i for i, (a, b) in enumerate(zip(end, self.last, strict=False)) if a != b), min(len(end), len(self.last)))
        del self.path[shared + 1 :]
        for letter in end[shared:]:
            cost, after = self.path[-1]
            if (letter, after) not in self.before:
                state = state_before(letter, after)
                least = min(cost_to_go for cost_to_go, _, _ in state)
                state = tuple((cost_to_go - least, edit, then) for cost_to_go, edit, then in state)
                self.before[letter, after] = (least, self.states.setdefault(state, state))
            more, state = self.before[letter, after]
            self.path.append((cost + more, state))
        self.last = end
        edits, point, left = [], 0, len(end)
        while (step := self.path[left][1][point])[1]:
            _, edit, point = step
            edits.append((edit, point))
            left -= edit != INSERT
        return self.path[-1][0] + self.path[-1][1][0][0], edits


def read_off(signature: str, cost: int, edits: list[tuple[str, int]]) -> dict:
    """The repair as columns: for each turn that results, the number of its source (0: inserted) and its new role, if any."""
    sources, roles, at = [], [], 0
    for edit, point in edits:
        at += edit != INSERT
        if edit != DELETE:
            sources.append(0 if edit == INSERT else at)
            roles.append("" if edit == KEEP else ROLES[point])
    return {"signature": signature, "cost": cost, "edits": "".join(e for e, _ in edits), "sources": sources, "roles": roles}


def repaired_signatures(signatures: DataFrame) -> DataFrame:
    """``cost`` and ``edits`` of each distinct signature, with the ``sources`` and new ``roles`` of the turns that result."""

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = Automaton()
        for batch in batches:
            yield pd.DataFrame([read_off(s, *automaton.repair(s)) for s in batch["signature"]], columns=REPAIR.split())

    end = F.reverse("signature")
    by_end = signatures.select("signature").distinct().repartitionByRange(end).sortWithinPartitions(end)
    return by_end.mapInPandas(repair, "signature string, cost long, edits string, sources array<int>, roles array<string>")


def initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def marked_turns(turns: DataFrame) -> DataFrame:
    """Each turn without its text: its ``place`` in the conversation, ``fault`` and ``letter``."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(text).alias("key"),
        text.rlike(BLANK).alias("_blank"), text.rlike(ENDED).alias("_ended"),
    )
    copies = Window.partitionBy("conv_id", "role", "key").orderBy("turn")
    rows = rows.withColumn("_copy", F.row_number().over(copies))
    fault = F.when(F.col("_blank"), "blank").when(F.col("_copy") > 1, "duplicate").when(~F.col("_ended"), "truncated")
    first = F.when(initial(F.col("role")).isin("s", "u", "a"), initial(F.col("role"))).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(first)).otherwise(first)
    rows = rows.withColumn("fault", fault).withColumn("letter", letter)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "key", "_copy")
    before = F.lag(F.struct("role", "turn")).over(order)
    rows = rows.withColumns({"place": F.row_number().over(order), "_before": before})
    follows = F.concat(initial(F.col("_before.role")), initial(F.col("role"))).isin("su", "ua", "au")
    return rows.select(
        "conv_id", "turn", "role", "key", "place", "fault", "letter",
        (F.col("_before").isNotNull() & ~follows).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_before.turn"))).alias("new_number"),
    )


def conversation_repairs(marked: DataFrame) -> DataFrame:
    """One row per conversation of :func:`marked_turns`: its faults, and what :func:`repaired_signatures` says of it.

    ``gaps`` counts the numbers that are missing between its first and its last turn.
    """
    gaps = F.max("turn").cast("long") - F.min("turn") + 1 - F.count_if("new_number")
    letters = F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"])
    summary = marked.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0).cast("long")).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(letters, "").alias("signature"),
    )
    return summary.join(repaired_signatures(summary), "signature")


def repaired_turns(turns: DataFrame, marked: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after repair: ``conv_id``, ``place``, ``role`` and ``text``, one row a turn."""
    steps = repairs.select("conv_id", F.posexplode(F.arrays_zip("sources", "roles")).alias("place", "_step"))
    steps = steps.select("conv_id", "place", F.col("_step.sources").alias("source"), F.col("_step.roles").alias("new_role"))
    sources = marked.select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"), F.col("role").alias("_role"), "key")
    steps = steps.join(sources, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("source") == F.col("_place")), "left")
    # A turn that stays is the only one of its role and text that does, so these find it.
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    texts = turns.select(F.col("conv_id").alias("_of"), role.alias("_old_role"), F.xxhash64(text).alias("_key"), text.alias("text"))
    texts = texts.groupBy("_of", "_old_role", "_key").agg(F.first("text").alias("text"))
    same = F.col("conv_id").eqNullSafe(F.col("_of")) & (F.col("_role") == F.col("_old_role")) & (F.col("key") == F.col("_key"))
    kept_role = F.when(F.col("new_role") == "", F.col("_role")).otherwise(F.col("new_role"))
    return steps.join(texts, same, "left").select("conv_id", "place", kept_role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For every id in ``conversations``: its faults, the cost and edits of its repair, and a hash of the repaired turns.

    An id without turns has no faults, no edits and the hash of an empty text.
    """
    marked = marked_turns(turns)
    repairs = conversation_repairs(marked)
    line = F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = F.transform(F.array_sort(F.collect_list(line)), lambda t: t["line"])
    whole = repaired_turns(turns, marked, repairs).groupBy("conv_id").agg(F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
    found = repairs.alias("r").join(whole.alias("w"), F.col("r.conv_id").eqNullSafe(F.col("w.conv_id")), "left")
    ids = conversations.select("conv_id").distinct().alias("c")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return ids.join(found, F.col("c.conv_id").eqNullSafe(F.col("r.conv_id")), "left").select(
        "c.conv_id",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("edits", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
