"""Conversation repair against a search over all edits. All messages are made up for the tests."""

import hashlib
import itertools
import random

import pytest

from starforge.llm import conversation_repair
from starforge.llm.conversation_repair import cheapest_edits

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def all_repairs(messages, end="", inserts=2):
    """Every way to repair (initial, fault) messages, as (cost, edits)."""
    if not messages:
        tails = {"": "", "a": "", "u": "I", "s": "II"}
        yield 5 * len(tails[end]), tails[end]
    if inserts:
        for role in set(FOLLOWS[end]) - {"s"}:
            yield from ((5 + cost, "I" + edits) for cost, edits in all_repairs(messages, role, inserts - 1) if messages)
    if messages:
        (initial, fault), rest = messages[0], messages[1:]
        yield from ((2 + cost, "D" + edits) for cost, edits in all_repairs(rest, end))
        if fault in ("none", "truncated"):
            extra = 5 * (fault == "truncated")
            if initial in FOLLOWS[end]:
                yield from ((extra + cost, "K" + edits) for cost, edits in all_repairs(rest, initial))
            for role in set(FOLLOWS[end]) - {"s"}:
                yield from ((1 + extra + cost, "R" + edits) for cost, edits in all_repairs(rest, role))


def test_edits_are_cheapest_and_first_in_the_alphabet():
    kinds = list(itertools.product("sua?", ("none", "blank", "truncated")))
    rng = random.Random(3)
    cases = [[], *([kind] for kind in kinds), *(rng.choices(kinds, k=rng.randint(2, 5)) for _ in range(300))]
    for messages in cases:
        letters = "".join(conversation_repair._letter(*message) for message in messages) + "z"
        cost, edits = cheapest_edits(letters)
        assert (cost, "".join(edit for _, edit, _ in edits)) == min(all_repairs(messages)), messages


def conversation_rows(rng, count):
    texts = ["Hello.", "Hello.", "Why?", "cut off", "", " \n", None, "Sure! ", "No."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None]
    return [
        (rng.choice([1, 1, 1, 2, 3, None]), rng.choice([*range(40), None]), rng.choice(roles), f"{rng.choice(texts)}{i % 7 or ''}"
         if rng.random() < 0.5 else rng.choice(texts), "extra")
        for i in range(count)
    ]


SCHEMA = "conv_id long, turn long, role string, text string, place string"


@pytest.mark.parametrize("segment_bits", [1, 12])
def test_report_and_repaired_messages(spark, monkeypatch, segment_bits):
    monkeypatch.setattr(conversation_repair, "_SEGMENT_BITS", segment_bits)
    frame = spark.createDataFrame(conversation_rows(random.Random(8), 150), SCHEMA).repartition(3)
    ordered = conversation_repair.order_messages(frame).orderBy("place").collect()
    report = {row.conv_id: row for row in conversation_repair.report_repairs(frame).collect()}
    repaired = conversation_repair.repair_conversations(frame).orderBy("place", "number").collect()
    assert report.keys() == {1, 2, 3, None}
    for conv_id, row in report.items():
        own = [m for m in ordered if m.conversation.conv_id == conv_id]
        seen, letters, faults = set(), "", []
        for m in own:
            faults.append("duplicate" if m.fault != "blank" and (m.role, m.text) in seen else m.fault)
            letters += conversation_repair._letter(m.initial, faults[-1])
            seen.add((m.role, m.text))
        cost, edits = cheapest_edits(letters + "z")
        assert (row.cost, row.audit) == (cost, "".join(edit for _, edit, _ in edits))
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        initials = "".join(m.initial for m in own)
        assert row.illegal == sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(own) - 1))
        turns = [m.turn for m in own if m.turn is not None]
        assert row.gaps == max(turns) - min(turns) + 1 - len(set(turns))
        lines = [f"{role or own[place].role}:{'' if edit == 'I' else own[place].text}" for place, edit, role in edits if edit != "D"]
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [f"{m.role}:{m.text}" for m in repaired if m.conversation == conv_id] == lines


def test_an_empty_table_gives_no_rows(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.report_repairs(frame).count() == conversation_repair.repair_conversations(frame).count() == 0
