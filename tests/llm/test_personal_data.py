import random
import re
import time

import pytest

from starforge.llm.personal_data import KINDS, find_identifiers, identifier_spans, mask_documents, mask_identifiers
from tests.llm.texts import documents

# All addresses and numbers here are made up for the tests.


def plain_spans(text):
    """The patterns as written, without any shortcut."""
    digits = lambda s: [int(c) for c in s if c in "0123456789"]

    def luhn(d):
        return sum(x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for i, x in enumerate(reversed(d))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(k, *m.span()) for k in KINDS for m in re.finditer(rules[k][0], text) if rules[k][1](m[0])]


def test_plain_identifiers_match_the_patterns():
    rng = random.Random(3)
    for alphabet in ("0123456789. ", "a1.@ -b", "+0123456789 ()-.", "40 -", "aA@.é+1 "):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randrange(60)))
            assert [s[:3] for s in find_identifiers(text) if s.plain] == plain_spans(text), text


@pytest.mark.parametrize("written, kind", [
    ("jane.doe (at) mail.example.com", "email"),
    ("jane.doe [at] mail [dot] example [dot] com", "email"),
    ("jane at mail dot example dot com", "email"),
    ("jane dot doe at example dot com", "email"),
    ("jane＠example．com", "email"),
    ("jаne@exаmple.com", "email"),
    ("ja​ne@exam​ple.com", "email"),
    ("jane.55 at mail.example.com", "email"),
    ("jane arobase exemple point fr", "email"),
    ("jane at example dot ch", "email"),
    ("jane at mail dot example dot nl", "email"),
    ("jane at mail.example dot museum", "email"),
    ("jane at exemple point ch", "email"),
    ("jane arroba ejemplo punto mx", "email"),
    ("192 dot 168 dot 1 dot 7", "ip"),
    ("192 punkt 168.1 Punkt 7", "ip"),
    ("+１ (５５５) １２３-４５６７", "phone"),
    ("plus one five five five one two three four five six seven", "phone"),
    ("five five five zero one two three four five six", "phone"),
    ("four one one one one one one one one one one one one one one one", "card"),
    ("4111–1111–1111–1111", "card"),
    ("ten.20.30 192[.]168[.]10[.]7", "ip"),
])
def test_disguised_identifiers_are_found_in_place(written, kind):
    text = f"Straße é, {written}, and more."
    found = [s for s in find_identifiers(text) if s.kind == kind and not s.plain]
    assert found, find_identifiers(text)
    start = text.index(written)
    assert start <= found[0].start and found[-1].end == start + len(written)


@pytest.mark.parametrize("text", [
    "We met at some point in time at noon.", "It was found at example.com today.", "Look at this dot on the map.", "one, two, three, four", None, "",
    "Un point de vue, deux ou trois idées.", "He stood at dot matrix printers.", "1 2 3 4 5 6 7 8 9 10 11 12",
    "Looking at quantum dot lasers, we stopped at that point we knew.", "He won at match point on Sunday.", "At 3 point 5 percent.",
])
def test_prose_is_left_alone(text):
    assert find_identifiers(text) == []
    assert mask_identifiers(text) == text


def test_long_runs_take_linear_time():
    for text in ("1" * 200_000, "1." * 100_000, "a" * 200_000 + "@", "+1" + " " * 200_000, "@" * 200_000,
                 "a at " + "b dot " * 40_000, "1 dot " * 40_000, "a at b" + " " * 20_000, "a at " + "b." * 80_000):
        find_identifiers(text)


@pytest.mark.parametrize("shape", [
    lambda n: "a@b.c" + " b dot" * n, lambda n: " b dot" * n + " x@y.z", lambda n: "@" + " b dot b" * n,
    lambda n: "1 dot 2 " * n + "@", lambda n: "a at b dot " * n,
])
def test_spelled_dots_take_linear_time(shape):
    def seconds(text):
        start = time.process_time()
        find_identifiers(text)
        return time.process_time() - start

    # Sixteen times the text may take at most about thirty times as long; a search per dot takes 256 times.
    short = min(seconds(shape(5_000)) for _ in range(3))
    assert seconds(shape(80_000)) < 30 * short + 1


def test_columns(spark):
    frame = documents(spark, ["to jane@example.com or jane (at) example.com", None, ""])
    rows = frame.select("doc_id", identifier_spans(frame["text"]).alias("s")).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end, s.plain) for s in row.s] for row in rows] == [
        [("email", 3, 19, True), ("email", 23, 44, False)], [], []
    ]
    masked = mask_documents(frame)
    assert masked.columns == frame.columns
    assert [(r.text, r.n_chars) for r in masked.orderBy("doc_id").collect()] == [
        ("to [email] or [email]", 21), (None, None), ("", 0)
    ]
