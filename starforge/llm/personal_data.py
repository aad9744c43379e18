"""Find and mask personal identifiers, also when they are written in disguise.

Plain e-mail addresses, IP addresses, card and phone numbers are found by pattern. For
disguised ones, a chain of rewriting steps normalises lookalike characters, "(at)" and "dot"
spellings and spelled-out digits, keeping for each character the part of the source that it
stands for. The same patterns then run on the normalised text, and what they find is mapped back.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.tables import read_parquet

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches every run of digits, so that the search never starts again inside one.
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like the Latin ones below them.
_LOOKALIKE_LETTERS = dict(zip(
    "АВЕКМНОРСТУХаеорсухіјѕԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧανορυ",
    "ABEKMHOPCTYXaeopcyxijsdhqwABEZHIKMNOPTYXavopu",
))
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_DASHES = "\u2010\u2011\u2012\u2013\u2014\u2212"
_SPACES = "\u00a0\u2007\u2009\u202f"
# Invisible characters, dashes, spaces, lookalikes, digits of other scripts, full-width and
# mathematical forms, and letters that stand for 0 and 1 between digits.
_UNUSUAL = re.compile(
    f"[{_INVISIBLE}{_DASHES}{_SPACES}{''.join(_LOOKALIKE_LETTERS)}٠-٩۰-۹०-९"
    "․﹒﹫！-～\U0001d400-\U0001d7ff]|(?<=[0-9])[OoIl](?=[0-9])"
)

# Runs of white space are entered at their start only, which keeps the search linear.
_BRACKETED = re.compile(
    r"(?<!\s)\s*[\[({<]\s*(?:(at|@|arroba|arobase)|dot|\.|punkt|punto|point)\s*[\])}>]\s*", re.IGNORECASE
)
_DOT = r"(?:\.|(\s)\s*(?:dot|punkt|punto|point)\s+)"
# "at this dot", "at some point" and "at quantum dot" are prose, not the start of a host name.
_PROSE = (
    r"(?:an?|the|that|this|these|those|each|every|one|some|any|no|which|what|another|my|your|his|her|its|our|their"
    r"|polka|quantum)\s+(?:dot|point)\s"
)
# English words of two letters, which follow "point" in prose.
_SHORT_WORDS = "am|an|as|at|be|by|do|go|he|if|in|is|it|me|my|no|of|on|or|so|to|up|us|we"


def _host(dot: str, ending: str) -> str:
    """A host name with at least one spelled dot, before its ending."""
    return rf"[\w-]++(?:\.[\w-]++|\s+{dot}\s+[\w-]++)*?(\s)\s*{dot}\s+{ending}\b"


# " at " between words is an address sign before a host name with a spelled dot, whatever its
# ending, or with a common ending. English prose has "at ... point", which needs a short ending.
_SPOKEN_AT = re.compile(
    r"(?<=\w)\s+(?:"
    rf"at\s+(?!{_PROSE})(?={_host('(?:dot|punkt|punto)', r'[^\W\d_]{2,}')}|{_host('point', rf'(?!(?:{_SHORT_WORDS})\b)[a-z]{{2}}')})"
    rf"|(?:arroba|arobase)\s+(?={_host('(?:dot|punkt|punto|point)', r'[^\W\d_]{2,}')})"
    rf"|(?:at|arroba|arobase)\s+(?=[\w-]+(?:{_DOT}[\w-]+)*?{_DOT}(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)\b)"
    r")",
    re.IGNORECASE,
)
_ACCOUNT = re.compile(r"[\w+-]*[0-9._][\w.+-]*")
_SPOKEN_DOT = re.compile(r"(?<!\s)\s+(?:dot|punkt|punto|point)\s+", re.IGNORECASE)
_DOT_BETWEEN_NUMBERS = re.compile(r"[0-9]\s+(?:dot|punkt|punto|point)\s+[0-9]", re.IGNORECASE)
_NAME_PART = re.compile(r"[\w-]++")
_NAME_PARTS = re.compile(r"[\w.-]++")

# Digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}
_DIGIT_WORD = "(?:" + "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True)) + r"|[0-9]+)(?!\w)"
_SPELLED_NUMBER = re.compile(
    rf"(?:\bplus\s+|\+\s*)?(?<!\w){_DIGIT_WORD}(?:[\s,()-]{{1,3}}{_DIGIT_WORD}){{2,}}", re.IGNORECASE
)
_DIGIT_OR_WORD = re.compile(_DIGIT_WORD, re.IGNORECASE)
_LEAST_PHONE, _MOST_PHONE = 9, 15


class Span(NamedTuple):
    """A found identifier; positions count code points, the end is exclusive."""

    kind: str
    start: int
    end: int
    plain: bool


def find_identifiers(text: str | None) -> list[Span]:
    """All identifiers of a text, by kind in the order of KINDS and then by start.

    Plain ones are always listed. One found after normalising is added unless a plain one of
    its kind covers it. NULL and empty texts have none.
    """
    if not text:
        return []
    plain = [Span(kind, start, end, True) for kind, start, end in _matches(text)]
    found = set()
    for kind, start, end in _disguised(text):
        if not any(kind == p.kind and p.start <= start and end <= p.end for p in plain):
            found.add(Span(kind, start, end, False))
    return sorted([*plain, *found], key=lambda span: (KINDS.index(span.kind), span.start, span.end))


def mask_identifiers(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in brackets; NULL stays NULL."""
    if not text:
        return text
    parts, done = [], 0
    for span in sorted(find_identifiers(text), key=lambda span: (span.start, -span.end)):
        if span.start >= done:
            parts += [text[done : span.start], f"[{span.kind}]"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def identifier_spans(text: Column) -> Column:
    """Column of the identifiers of a text, an array of (kind, start, end, plain)."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, plain: boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]
        return pa.array(
            [[span._asdict() for span in find_identifiers(text.as_py())] for text in texts], pa.list_(pa.struct(fields))
        )

    return spans(text)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, plain identifiers by kind, a digest of their places, and all places found."""
    documents = read_parquet(spark, f"{folder}/documents.parquet")
    found = documents.select("doc_id", identifier_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda span: span["plain"])

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("plain", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("plain", plain).select(
        "doc_id",
        *map(count_of, KINDS),
        F.sha2(places(F.col("plain")), 256).alias("base_sha256"),
        places(F.col("found")).alias("spans"),
    )


def mask_documents(documents: DataFrame) -> DataFrame:
    """The documents with identifiers masked in ``text`` and ``n_chars`` counted anew."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask_identifiers(text.as_py()) for text in texts], pa.string())

    return documents.withColumn("text", masked(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def _matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Identifiers in plain spelling: leftmost, without overlap within a kind."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield "email", start, (done := domain.end())
        at = text.find("@", max(at + 1, done))
    for match in _IP.finditer(text):
        if match[1] and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _digits(match[0])) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if _LEAST_PHONE <= len(_digits(match[0])) <= _MOST_PHONE:
            yield "phone", *match.span()


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


class _Edit(NamedTuple):
    start: int
    end: int
    new: str


def _disguised(text: str) -> Iterator[tuple[str, int, int]]:
    """Identifiers of the normalised text, at their places in the source."""
    starts = ends = None
    for step in _STEPS:
        edits = list(step(text))
        if not edits:
            continue
        if starts is None:
            starts, ends = list(range(len(text))), list(range(1, len(text) + 1))
        text, starts, ends = _rewrite(text, starts, ends, edits)
    if starts is not None:
        for kind, start, end in _matches(text):
            yield kind, starts[start], ends[end - 1]


def _rewrite(text: str, starts: list[int], ends: list[int], edits: list[_Edit]) -> tuple[str, list[int], list[int]]:
    """Apply edits in order; every new character stands for all that its edit replaces."""
    parts, new_starts, new_ends, done = [], [], [], 0
    for start, end, new in edits:
        parts += [text[done:start], new]
        new_starts += starts[done:start] + [starts[start]] * len(new)
        new_ends += ends[done:start] + [ends[end - 1]] * len(new)
        done = end
    return "".join([*parts, text[done:]]), new_starts + starts[done:], new_ends + ends[done:]


def _usual_characters(text: str) -> Iterator[_Edit]:
    if text.isascii() and not any(c in text for c in "0123456789"):
        return
    for match in _UNUSUAL.finditer(text):
        yield _Edit(*match.span(), _usual(match[0]))


def _usual(character: str) -> str:
    if character in _INVISIBLE:
        return ""
    if character in _DASHES:
        return "-"
    if character in _SPACES:
        return " "
    if character in "Oo":
        return "0"
    if character in "Il":
        return "1"
    if character in _LOOKALIKE_LETTERS:
        return _LOOKALIKE_LETTERS[character]
    digit = unicodedata.digit(character, None)
    return unicodedata.normalize("NFKC", character) if digit is None else str(digit)


def _bracketed_signs(text: str) -> Iterator[_Edit]:
    for match in _BRACKETED.finditer(text):
        yield _Edit(*match.span(), "@" if match[1] else ".")


def _spoken_at_signs(text: str) -> Iterator[_Edit]:
    """The word "at" before a spelled host name, or between an account name and a plain host name."""
    for match in _SPOKEN_AT.finditer(text):
        account = text[max(0, match.start() - 64) : match.start()].rsplit(maxsplit=1)[-1]
        if match.lastindex or _ACCOUNT.fullmatch(account):
            yield _Edit(*match.span(), "@")


def _spoken_dots(text: str) -> Iterator[_Edit]:
    """Spelled dots, within an address or between numbers only."""
    if "@" not in text and not _DOT_BETWEEN_NUMBERS.search(text):
        return
    dots = [match.span() for match in _SPOKEN_DOT.finditer(text)]
    in_address = [a or b for a, b in zip(_dots_after_at(text, dots), _dots_before_at(text, dots))]
    for (start, end), inside in zip(dots, in_address):
        if inside or _DOT_BETWEEN_NUMBERS.match(text, start - 1):
            yield _Edit(start, end, ".")


def _dots_after_at(text: str, dots: list[tuple[int, int]]) -> list[bool]:
    """Which dots follow an address sign with only parts of a name and other such dots between."""
    found, done = [], 0
    for start, end in dots:
        sign = text.rfind("@", done, start)
        if sign >= 0:
            name = _NAME_PARTS.match(text, sign + 1, start)
            found.append(name is not None and name.end() == start)
        else:
            name = _NAME_PART.match(text, done, start)
            found.append(bool(found) and found[-1] and name is not None and name.end() == start)
        done = end
    return found


def _dots_before_at(text: str, dots: list[tuple[int, int]]) -> list[bool]:
    """Which dots come before an address sign with only parts of a name and other such dots between."""
    found, after, plain = [], len(text), False
    for start, end in reversed(dots):
        # The part right after a dot may have plain dots too, those after further spelled dots not.
        ends = [name.end() if (name := part.match(text, end, after)) else -1 for part in (_NAME_PARTS, _NAME_PART)]
        reached = [stop > 0 and (text[stop : stop + 1] == "@" or (stop == after and plain)) for stop in ends]
        found.append(reached[0])
        after, plain = start, reached[1]
    return found[::-1]


def _spelled_digits(text: str) -> Iterator[_Edit]:
    """Numbers with spelled digits, as long as a phone or card number."""
    for match in _SPELLED_NUMBER.finditer(text):
        tokens = list(_DIGIT_OR_WORD.finditer(text, *match.span()))
        digits = [_DIGIT_WORDS.get(token[0].lower(), token[0]) for token in tokens]
        number = "".join(digits)
        if len(number) < _LEAST_PHONE or all(token[0].isdigit() for token in tokens):
            continue
        is_card = 13 <= len(number) <= 19 and _passes_luhn(number)
        done = match.start()
        for i, (token, new) in enumerate(zip(tokens, digits)):
            # A number that can't be a card number is read as a phone number.
            yield _Edit(done if i or not is_card else token.start(), token.end(), "+" * (not i and not is_card) + new)
            done = token.end()


_STEPS: tuple[Callable[[str], Iterator[_Edit]], ...] = (
    _usual_characters, _bracketed_signs, _spoken_at_signs, _spoken_dots, _spelled_digits
)
