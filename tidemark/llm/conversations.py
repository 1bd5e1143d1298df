"""Repair of chat logs: turns dropped, given another role or added so that users and assistants alternate.

A conversation is sound when its roles read ``(system)? (user assistant)+`` or
it has no turns.  The repair is the cheapest path through a lattice whose
nodes are (turns read, what the repaired conversation ends with) and whose
edges are edits.  It is found by two searches, one from each end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.layout import SPACE

# Costs of edits; keeping a turn is free, but one that was cut off adds its own cost.
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# What a repaired conversation ends with so far.  After START and ASSISTANT it may end.
START, SYSTEM, USER, ASSISTANT = range(4)
# By that state: the role that is missing, and the state once it is there.
WANTED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
INITIALS = "uas"
FAULTS = ("none", "truncated", "duplicate", "blank")
LEGAL_PAIRS = {"su", "ua", "au"}
# Conversations up to this many turns are remembered by a task, as many look alike.
REMEMBERED_TURNS = 40


def _after(state: int, initial: str) -> int | None:
    """The state once a turn with this role follows, or None where it may not."""
    if initial == "s":
        return SYSTEM if state == START else None
    role, following = WANTED[state]
    return following if initial == role[0] else None


def _edits(node: int, turns: bytes) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and target of every edit at a node, in the order of the letters.

    Nodes are numbered 4 * turns read + state; each letter leads to one node.
    """
    at, state = divmod(node, 4)
    following = WANTED[state][1]
    if at < len(turns):
        yield "D", DELETE, node + 4
    yield "I", INSERT, 4 * at + following
    if at < len(turns):
        initial, fault = divmod(turns[at], 4)
        if fault < 2:
            kept = _after(state, (INITIALS + " ")[initial])
            if kept is not None:
                yield "K", fault * CUT_OFF, 4 * at + 4 + kept
            yield "R", RELABEL + fault * CUT_OFF, 4 * at + 4 + following


def _edits_into(node: int, turns: bytes) -> Iterator[tuple[int, int]]:
    """Cost and origin of every edit that ends at a node."""
    at = node // 4
    for before in (*range(4 * at, 4 * at + 4), *range(4 * at - 4, 4 * at)):
        if before >= 0:
            yield from ((cost, before) for _, cost, target in _edits(before, turns) if target == node)


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost and the letters of the edits that repair a conversation.

    ``turns`` holds 4 * role + fault for each turn, by INITIALS (3: another
    role) and FAULTS.  A forward search from the start and a reverse search
    from both possible ends take turns at their nearest node.  They go on
    until no path through unvisited nodes can be as cheap as the best one, so
    every crossing of equal cost is known; among those paths the one whose
    letters come first is taken.
    """
    ends = (4 * len(turns) + START, 4 * len(turns) + ASSISTANT)
    near, heaps, done = ({START: 0}, dict.fromkeys(ends, 0)), ([(0, START)], [(0, end) for end in ends]), ({}, {})
    best = min((near[1][node] for node in near[0] if node in near[1]), default=float("inf"))
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int((heaps[1][0][0], len(done[1])) < (heaps[0][0][0], len(done[0])))
        distance, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side][node] = distance
        edges = _edits_into(node, turns) if side else ((cost, target) for _, cost, target in _edits(node, turns))
        for cost, other in edges:
            reached = distance + cost
            if reached < near[side].get(other, float("inf")):
                near[side][other] = reached
                heappush(heaps[side], (reached, other))
                best = min(best, reached + near[1 - side].get(other, float("inf")))

    # What is left to pay, for the nodes on cheapest paths: from the reverse search, then back through the forward one.
    left = done[1] | dict.fromkeys(ends, 0)
    for node, paid in sorted(done[0].items(), key=lambda item: (-item[1], -item[0] // 4)):
        rest = min((cost + left[target] for _, cost, target in _edits(node, turns) if target in left), default=None)
        if node not in left and rest is not None and paid + rest == best:
            left[node] = rest
    letters, node = [], START
    while node < ends[0] or left[node]:
        letter, _, node = next(e for e in _edits(node, turns) if e[2] in left and e[1] + left[e[2]] == left[node])
        letters.append(letter)
    return best, "".join(letters)


def _edited(texts: Iterator[tuple[str, str]], letters: str) -> Iterator[tuple[str, str]]:
    """Role and text of the repaired turns, given those before the repair."""
    state = START
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(texts)
        if letter == "D":
            continue
        if letter == "K":
            state = _after(state, role[:1])
        else:
            role, state = WANTED[state]
        yield role, text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, dict, Iterator[tuple[str, str]]]]:
    """Id, findings and repaired turns of each conversation; turns are read while they are used.

    Rows come sorted: of each conversation first all turns without text, then all again with it.
    """
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    remembered_edits = lru_cache(100_000)(cheapest_edits)
    for conversation, parts in groupby(rows, key=itemgetter(0)):
        codes, numbers, illegal, before = bytearray(), [], 0, None
        parts = groupby(parts, key=itemgetter(1))
        for _, _, turn, initial, fault, _, _ in next(parts)[1]:
            illegal += before is not None and before + initial not in LEGAL_PAIRS
            before = initial
            codes.append(4 * (INITIALS + initial).index(initial) + fault if initial in INITIALS and initial else 12 + fault)
            if turn is not None:
                numbers = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
        solve = remembered_edits if len(codes) <= REMEMBERED_TURNS else cheapest_edits
        cost, letters = solve(bytes(codes))
        faults = codes.translate(bytes(i % 4 for i in range(256)))
        found = {
            "gaps": numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0,
            **{name: faults.count(FAULTS.index(name)) for name in ("blank", "duplicate", "truncated")},
            "illegal": illegal,
            "cost": cost,
            "audit": letters,
        }
        yield conversation, found, _edited((row[5:] for row in next(parts)[1]), letters)


def _prepared(turns: DataFrame) -> DataFrame:
    """All turns twice, in the order that ``_conversations`` reads; a conversation is in one partition.

    Only what a search needs is held for a whole conversation, a byte for each
    turn; texts pass by one batch at a time.  So a conversation may be longer
    than memory, though one task reads it, as its turns depend on each other.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    # These windows keep the partitions by conversation, as their keys begin with it.
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    fault = (
        F.when(~F.col("text").rlike(SPACE.replace("[", "[^")), FAULTS.index("blank"))
        .when(F.col("copy") > 1, FAULTS.index("duplicate"))
        .when(~F.col("text").rlike(rf"[.!?]{SPACE}*\z"), FAULTS.index("truncated"))
        .otherwise(FAULTS.index("none"))
    )
    rows = rows.withColumn("place", place).withColumn("copy", copy)
    none = F.lit(None).cast("string")
    facts = F.struct(F.lit(0).alias("part"), "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), none.alias("role"), none.alias("text"))
    texts = F.struct(F.lit(1).alias("part"), "turn", none.alias("initial"), fault.alias("fault"), "role", "text")
    both = rows.select("conv_id", "place", F.inline(F.array(facts, texts))).sortWithinPartitions("conv_id", "part", "place")
    return both.select("conv_id", "part", "turn", "initial", "fault", "role", "text")


def _batches(rows: Iterator[tuple], schema: pa.Schema, limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of up to 10,000 rows or ``limit`` characters."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(block) >= 10_000 or size >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)
            block, size = [], 0
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)


def _mapped(turns: DataFrame, columns: str, rows) -> DataFrame:
    """The rows that ``rows`` makes of each conversation, after its id."""
    added = StructType.fromDDL(columns)
    schema = StructType([turns.schema["conv_id"], *added.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((one[0], *row) for one in _conversations(batches) for row in rows(*one[1:])), arrow)

    return _prepared(turns).mapInArrow(run, schema)


def repair(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``.

    ``turns`` has these columns too; others are left out.  Turns are taken by
    number, NULL first, equal numbers by role and text.  Blank turns and copies
    of earlier turns go.  A NULL role or text counts as one space, and a NULL
    ``conv_id`` as a conversation of its own.  A conversation of which nothing
    is left has no rows.
    """
    return _mapped(turns, "turn long, role string, text string", lambda found, edited: ((i, *turn) for i, turn in enumerate(edited)))


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and how ``repair`` mends it.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts
    neighbours whose roles don't follow each other.  ``cost`` and ``audit``
    are those of the edits: K keep, R new role, D delete, I insert.
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """

    def report(found: dict, edited: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for i, (role, text) in enumerate(edited):
            digest.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
        yield *found.values(), digest.hexdigest()

    counts = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return _mapped(turns, f"{counts}, audit string, repaired_sha256 string", report)
