"""Small made-up documents for the text preparation tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string"


def documents(spark: SparkSession, texts, first_id: int = 0, sources=("a", "b", None), languages=("en",)) -> DataFrame:
    """A document table with two further columns whose names clash with those of results."""
    rows = [
        (first_id + i, text, languages[i % len(languages)], sources[i % len(sources)], len(text or ""), 0.5, "x")
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int = 1, count: int = 60) -> list[str | None]:
    """Random texts over few words, with copies, passages in common, and NULL, empty and blank ones."""
    rng = random.Random(seed)
    words = ["the", "Of", "and", "élan", "x,", "y.", "naïve", "##", "|", "日本", "a" * 40]
    passage = " ".join(rng.choice(words) + str(i) for i in range(30))
    texts: list[str | None] = [None, "", " \t\n ", "one", "two words", " "]
    while len(texts) < count:
        gaps = rng.choices([" ", "  ", "\n", "\t"], [20, 1, 3, 1], k=200)
        text = "".join(rng.choice(words) + rng.choice(["", str(rng.randrange(9))]) + gap for gap in gaps[: rng.randrange(200)])
        if rng.random() < 0.3:
            text += passage + " " + text[:50]
        texts += [text] * rng.choice([1, 1, 1, 3])
    return texts[:count]
