"""Repair the structure of conversations with the fewest edits.

A sound conversation has an optional system message and then user and assistant in turns. Messages
are kept, given another role or deleted, and empty ones inserted, at the least total cost. The
cheapest edits are found by divide and conquer: cost vectors over the four states of a conversation
run forward from its start and backward from its end, meet in the middle, and fix the state there;
each half is then solved alone. So no table of all costs is kept. Long conversations are cut into
segments that tasks solve in parallel, after the same search over whole segments has fixed the
states between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.storage import stored

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5

# States: nothing yet, after a system, a user and an assistant message.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
# The state after the only message, other than a system message, that can follow.
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}

# A message is written as one letter that tells the first letter of its role and its fault.
_INITIALS = "sua?"
_FAULTS = ("none", "blank", "duplicate", "truncated")
_END = "z"
_SEGMENT_BITS = 12
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _letter(initial: str, fault: str) -> str:
    return chr(ord("a") + _INITIALS.index(initial) * len(_FAULTS) + _FAULTS.index(fault))


_MESSAGES = {_letter(initial, fault): (initial, fault) for initial in _INITIALS for fault in _FAULTS}


def _steps(letter: str) -> list[list[tuple[int, str] | None]]:
    """For each state before and after a message the cheapest edits, with their cost.

    Inserted messages come before it. Equal costs are decided by the letters of the edits. The end
    of a conversation is a step to the start state.
    """
    steps = [[None] * 4 for _ in range(4)]
    for before in range(4):
        state, cost, edits = before, 0, ""
        for _ in range(3):
            if letter == _END:
                found = [(_START, 0, "")] if state in (_START, _ASSISTANT) else []
            else:
                initial, fault = _MESSAGES[letter]
                found = [(state, DELETE_COST, "D")]
                if fault in ("none", "truncated"):
                    extra = TRUNCATED_COST if fault == "truncated" else 0
                    found.append((_NEXT[state], REROLE_COST + extra, "R"))
                    if initial == "s" and state == _START:
                        found.append((_SYSTEM, extra, "K"))
                    if initial == _ROLES[_NEXT[state]][0]:
                        found.append((_NEXT[state], extra, "K"))
            for after, more, edit in found:
                step = (cost + more, edits + edit)
                steps[before][after] = min(steps[before][after] or step, step)
            state, cost, edits = _NEXT[state], cost + INSERT_COST, edits + "I"
    return steps


_STEPS = {letter: _steps(letter) for letter in [*_MESSAGES, _END]}


def _forward(vector: list, steps: list) -> list:
    """Cost and rank of the best edits up to each state, one step further.

    The rank orders the letters of the edits so far among the four states. As every step ends with
    the edit of a message, none is the beginning of another, so what follows can't change the order.
    """
    best = [
        min(((v[0] + s[after][0], v[1], s[after][1]) for v, s in zip(vector, steps) if v and s[after]), default=None)
        for after in range(4)
    ]
    ranked = sorted({found[1:] for found in best if found})
    return [(found[0], ranked.index(found[1:])) if found else None for found in best]


def _backward(costs: list, steps: list) -> list:
    """Least cost from each state to the end, one step earlier."""
    return [min((s[0] + c for s, c in zip(row, costs) if s and c is not None), default=None) for row in steps]


def cheapest_states(steps: Sequence[list], first: int, last: int) -> list[int]:
    """The states before, between and after the steps on the cheapest way from ``first`` to ``last``.

    Of several cheapest ways it is the one whose edits come first in the alphabet.
    """
    states = [first] + [last] * len(steps)

    def solve(low: int, high: int) -> None:
        if high - low < 2:
            return
        middle = (low + high) // 2
        vector = [(0, 0) if state == states[low] else None for state in range(4)]
        for i in range(low, middle):
            vector = _forward(vector, steps[i])
        costs = [0 if state == states[high] else None for state in range(4)]
        for i in reversed(range(middle, high)):
            costs = _backward(costs, steps[i])
        states[middle] = min(
            (v[0] + c, v[1], state) for state, (v, c) in enumerate(zip(vector, costs)) if v and c is not None
        )[2]
        solve(low, middle)
        solve(middle, high)

    solve(0, len(steps))
    return states


@lru_cache(maxsize=1 << 14)
def cheapest_edits(letters: str, first: int = _START, last: int = _START) -> tuple[int, list[tuple[int, str, str | None]]]:
    """The cost and the edits of a run of messages: place of the message, letter, new role."""
    steps = [_STEPS[letter] for letter in letters]
    states, cost, edits = cheapest_states(steps, first, last), 0, []
    for place, (step, state, after) in enumerate(zip(steps, states, states[1:])):
        cost += step[state][after][0]
        for edit in step[state][after][1]:
            if edit in "IR":
                state = _NEXT[state]
            edits.append((place, edit, _ROLES[state] if edit in "IR" else None))
    return cost, edits


def order_messages(conversations: DataFrame) -> DataFrame:
    """Store and return the messages in order, as (conversation, turn, role, text, place, initial, fault, digest).

    They are ordered by turn, NULL first, and then by role and the beginning of the text. ``place`` counts on within a
    partition; a very long conversation can lie in several. NULL roles and texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    words = F.rtrim(text, F.lit(_WHITE_SPACE))
    initial = F.substring(role, 1, 1)
    fault = F.when(words == "", "blank").when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("none")
    rows = conversations.select(
        F.struct("conv_id").alias("conversation"), "turn", role.alias("role"), text.alias("text"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"), fault.alias("fault"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Short keys, as Spark samples them to find the bounds of the partitions.
    key = ["conversation", F.col("turn").asc_nulls_first(), "role", F.left("text", F.lit(32)), "digest", "row"]
    ordered = rows.repartitionByRange(*key).sortWithinPartitions(*key)
    return stored(ordered.drop("row").withColumn("place", F.monotonically_increasing_id()), "messages")


def repair_segments(messages: DataFrame) -> DataFrame:
    """Store and return the cheapest edits of ordered messages, one row per segment of a conversation.

    Columns: conversation, segment, first (place of its first message), letters, previous (the last
    letter before the segment), cost, edits (offset from first, edit, role).
    """
    light = messages.select("conversation", "place", "initial", "fault", "digest")
    repeated = light.groupBy("conversation", "digest").agg(F.min("place").alias("first_place"), F.count("*").alias("n"))
    seen = light.join(repeated.where("n > 1").drop("n"), ["conversation", "digest"], "left")
    fault = F.when((F.col("fault") != "blank") & (F.col("place") > F.col("first_place")), "duplicate").otherwise(F.col("fault"))
    codes = F.create_map(*(F.lit(x) for letter, message in _MESSAGES.items() for x in (":".join(message), letter)))
    letter = codes[F.concat_ws(":", "initial", fault)]
    runs = seen.groupBy("conversation", F.shiftright("place", _SEGMENT_BITS).alias("segment")).agg(
        F.min("place").alias("first"), F.sort_array(F.collect_list(F.struct("place", letter.alias("letter")))).alias("run")
    )
    # One row per 4,096 messages at most, so that a window can hold a conversation.
    order = "partition by conversation order by segment"
    segments = stored(
        runs.withColumn("letters", F.array_join("run.letter", "")).drop("run").selectExpr(
            "*", f"lag(right(letters, 1)) over ({order}) as previous", f"lead(segment) over ({order}) is null as ends"
        ).withColumn("letters", F.when(F.col("ends"), F.concat("letters", F.lit(_END))).otherwise(F.col("letters"))),
        "segments",
    )
    between = _states_between(segments.where("not (ends and previous is null)"))
    solved = segments.join(between, ["conversation", "segment"], "left").withColumn(
        "solved", _solve("letters", F.coalesce("before", F.lit(_START)), F.coalesce("after", F.lit(_START)))
    )
    return stored(solved.select("conversation", "segment", "first", "letters", "previous", "solved.cost", "solved.edits"), "edits")


def repaired_messages(messages: DataFrame, segments: DataFrame) -> DataFrame:
    """(conversation, place, number, turn, role, text, edit) of all messages, with inserted ones and without deleted ones.

    In a conversation they are ordered by place and number.
    """
    edits = segments.select("conversation", "first", F.posexplode("edits").alias("number", "edit")).select(
        "conversation", (F.col("first") + F.col("edit.offset")).alias("place"), "number", "edit.edit", F.col("edit.role").alias("new_role")
    )
    inserted = edits.where("edit = 'I'").select(
        "conversation", "place", "number", F.lit(None).cast("long").alias("turn"), F.col("new_role").alias("role"), F.lit("").alias("text"), "edit"
    )
    changed = edits.where("edit in ('K', 'R')").drop("conversation").join(messages, "place").select(
        "conversation", "place", "number", F.col("turn").cast("long"), F.coalesce("new_role", "role").alias("role"), "text", "edit"
    )
    return changed.union(inserted)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repair a table of (conv_id, turn, role, text); see ``repaired_messages`` for the result.

    Blank messages, and those whose role and text came before, are always deleted. A message
    without closing punctuation costs extra if it stays. Other columns play no part.
    """
    messages = order_messages(conversations)
    return repaired_messages(messages, repair_segments(messages)).withColumn("conversation", F.col("conversation.conv_id"))


def report_repairs(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost and letters of its edits, and a digest of the repaired text.

    ``audit`` has a letter for each edit in order: K keep, R other role, D delete, I insert. ``gaps``
    counts missing turns, ``illegal`` neighbours whose roles can't follow each other. A table
    without rows gives none.
    """
    messages = order_messages(conversations)
    segments = repair_segments(messages)
    turns = messages.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    counted = segments.select(
        "conversation", "segment", "cost", F.array_join("edits.edit", "").alias("audit"), _count_faults("letters", "previous").alias("faults")
    )
    pieces = F.sort_array(F.collect_list(F.struct("segment", "audit")))
    faults = ["blank", "duplicate", "truncated", "illegal"]
    totals = counted.groupBy("conversation").agg(
        *(F.sum(f"faults.{name}").alias(name) for name in faults), F.sum("cost").alias("cost"),
        F.array_join(F.transform(pieces, lambda piece: piece["audit"]), "").alias("audit"),
    )
    digests = _text_digests(repaired_messages(messages, segments))
    return turns.join(totals, "conversation").join(digests, "conversation", "left").select(
        "conversation.conv_id", "gaps", *faults, "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def _states_between(segments: DataFrame) -> DataFrame:
    """(conversation, segment, before, after): the states around the segments of long conversations."""
    step = "array<array<struct<cost: long, rank: long>>>"

    @F.arrow_udf(step)
    def whole_segment(letters: pa.Array) -> pa.Array:
        """For each state before and after a segment its least cost, and the rank of the edits."""
        found = []
        for run in letters.to_pylist():
            rows = []
            for before in range(4):
                vector = [(0, 0) if state == before else None for state in range(4)]
                for letter in run:
                    vector = _forward(vector, _STEPS[letter])
                rows.append([v and {"cost": v[0], "rank": v[1]} for v in vector])
            found.append(rows)
        return pa.array(found, pa.list_(pa.list_(pa.struct([("cost", pa.int64()), ("rank", pa.int64())]))))

    @F.arrow_udf("array<int>")
    def states(steps: pa.Array) -> pa.Array:
        found = []
        for conversation in steps.to_pylist():
            tables = [[[s and (s["cost"], s["rank"]) for s in row] for row in table] for table in conversation]
            found.append(cheapest_states(tables, _START, _START))
        return pa.array(found, pa.list_(pa.int32()))

    listed = segments.select("conversation", "segment", whole_segment("letters").alias("step")).groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("segment", "step"))).alias("steps")
    )
    around = listed.select("conversation", "steps.segment", states(F.col("steps.step")).alias("states"))
    return around.select("conversation", F.posexplode("segment").alias("i", "segment"), "states").select(
        "conversation", "segment", F.get("states", F.col("i")).alias("before"), F.get("states", F.col("i") + 1).alias("after")
    )


def _solve(letters: str, before: Column, after: Column) -> Column:
    """Column of the cost and the edits of segments, given the states around them."""

    @F.arrow_udf("struct<cost: long, edits: array<struct<offset: int, edit: string, role: string>>>")
    def solve(letters: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        solved = [cheapest_edits(*run) for run in zip(letters.to_pylist(), before.to_pylist(), after.to_pylist())]
        edit = pa.struct([("offset", pa.int32()), ("edit", pa.string()), ("role", pa.string())])
        edits = [[dict(zip(("offset", "edit", "role"), e)) for e in edits] for _, edits in solved]
        return pa.StructArray.from_arrays(
            [pa.array([cost for cost, _ in solved], pa.int64()), pa.array(edits, pa.list_(edit))], ["cost", "edits"]
        )

    return solve(letters, before, after)


def _count_faults(letters: str, previous: str) -> Column:
    """Column of how many messages of a segment have each fault, and how many can't follow the one before."""

    @F.arrow_udf("struct<blank: long, duplicate: long, truncated: long, illegal: long>")
    def count(letters: pa.Array, previous: pa.Array) -> pa.Array:
        counts = []
        for run, before in zip(letters.to_pylist(), previous.to_pylist()):
            messages = [_MESSAGES[letter] for letter in (before or "") + run.rstrip(_END)]
            initials = [initial for initial, _ in messages]
            faults = [fault for _, fault in messages[len(before or "") :]]
            counts.append({fault: faults.count(fault) for fault in _FAULTS[1:]} | {
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            })
        return pa.array(counts, pa.struct([(name, pa.int64()) for name in (*_FAULTS[1:], "illegal")]))

    return count(letters, previous)


def _text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read as a stream, so that any length fits in memory."""
    schema = repaired.select("conversation").schema.add("repaired_sha256", "string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            keys, lines = batch["conversation"].to_pylist(), batch["line"].to_pylist()
            for key, line in zip(keys, lines):
                if key != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield _digest_rows(done, batch["conversation"].type)
        if state:
            yield _digest_rows([(current, state.hexdigest())], batch["conversation"].type)

    lines = repaired.select("conversation", "place", "number", F.concat_ws(":", "role", "text").alias("line"))
    grouped = lines.repartition("conversation").sortWithinPartitions("conversation", "place", "number")
    return grouped.select("conversation", "line").mapInArrow(digest, schema)


def _digest_rows(done: list[tuple[dict, str]], key_type: pa.DataType) -> pa.RecordBatch:
    columns = [pa.array([key for key, _ in done], key_type), pa.array([value for _, value in done], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["conversation", "repaired_sha256"])
