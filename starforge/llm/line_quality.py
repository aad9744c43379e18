"""Clean documents line by line and reject those that lose too much text.

Every line is judged by its punctuation, by signs of navigation menus and by boilerplate
phrases. Failing lines are removed; what they take from a document decides whether it stays.
Everything is a Spark column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.words import bind, positions, without_white_space, words_of
from starforge.sources.tables import read_parquet

LEAST_WORDS = 50
# Share of a document's words that repeated three-word windows may cover.
MOST_REPEATED = 0.5
WINDOW_WORDS = 3
# Share of a document's characters that failing lines may take.
MOST_REMOVED = 0.5

SYMBOLS = "#*$%&|<>"
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Punctuation marks per word from which a line is not prose; a few are free, for short lines.
MARKS_PER_WORD, FREE_MARKS = 0.7, 3
# Signs between the entries of a menu, and how many of them make a line one.
MENU_SIGNS, LEAST_MENU_SIGNS = "|»›•·", 3
# Phrases of web page furniture in English, French, German and Spanish. They condemn short lines only; prose may mention them.
BOILERPLATE = (
    "all rights reserved|cookie policy|privacy policy|terms of (use|service)|accept (all )?cookies"
    "|subscribe to our|sign up for|log in|sign in|click here|read more|share (this|on)|enable javascript"
    "|tous droits réservés|politique (de|relative aux) (confidentialité|cookies)|conditions (générales )?d.utilisation"
    "|mentions légales|accepter (tous )?les cookies|abonnez-vous|inscrivez-vous|connectez-vous|se connecter"
    "|cliquez ici|lire la suite|en savoir plus|partager (sur|cet)|activer javascript"
    "|alle rechte vorbehalten|cookie-richtlinie|datenschutz(erklärung|richtlinie)|nutzungsbedingungen|impressum"
    "|cookies (akzeptieren|zulassen)|newsletter abonnieren|jetzt (anmelden|registrieren)|einloggen"
    "|hier klicken|klicken sie hier|weiterlesen|mehr (lesen|erfahren)|teilen auf|javascript aktivieren"
    "|todos los derechos reservados|política de (cookies|privacidad)|(términos|condiciones) de (uso|servicio)"
    "|aviso legal|aceptar (todas )?(las )?cookies|suscríb(ete|ase) a|regístrate|regístrese|iniciar? sesión"
    "|ha(z|ga) clic aquí|leer más|seguir leyendo|compartir en|activar javascript"
)
BOILERPLATE_WORDS = 20


def line_fails(line: Column) -> Column:
    """Whether a line is symbols, a menu or boilerplate. Lines without words never fail."""
    n_words = F.size(words_of(line))
    punctuation = _count_characters(line, PUNCTUATION) > MARKS_PER_WORD * n_words + FREE_MARKS
    menu = _count_characters(line, MENU_SIGNS) >= F.greatest(F.lit(LEAST_MENU_SIGNS), n_words / 8)
    boilerplate = (n_words <= BOILERPLATE_WORDS) & F.lower(line).rlike(BOILERPLATE)
    return (n_words > 0) & (punctuation | menu | boilerplate)


def repeated_window_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Number of words in windows of ``width`` words that the text has twice or more."""
    window = lambda i: F.xxhash64(*(F.element_at(words, i + k) for k in range(width)))
    hashes = F.transform(positions(1, F.size(words) - width + 1), window)
    # Most texts repeat nothing, which the set of hashes tells without sorting.
    return bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(h, width)))


def _covered(hashes: Column, width: int) -> Column:
    """Number of words under windows whose hash occurs again."""
    pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def repeated(ordered: Column) -> Column:
        same = lambda pair, k: F.coalesce(F.get(ordered, k)["hash"] == pair["hash"], F.lit(False))
        return F.filter(ordered, lambda pair, k: same(pair, k - 1) | same(pair, k + 1))

    starts = F.array_sort(F.transform(bind(pairs, repeated), lambda pair: pair["at"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda seen, at: F.struct(
            (seen["total"] + at + width - F.greatest(at, seen["end"])).alias("total"), (at + width).alias("end")
        ),
        lambda seen: seen["total"],
    )


def quality_rules(documents: DataFrame) -> DataFrame:
    """Return per document its counts, verdicts and cleaned text.

    NULL counts as an empty text, which fails for having too few words. ``clean_text`` has the
    lines that pass. A document is kept if it passes the base rules (enough words, not mostly
    repeated windows) and its failing lines hold at most MOST_REMOVED of its characters.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.split("body", "\n", -1)
    with_words = F.filter(lines, lambda line: without_white_space(line) != "")
    measured = (
        documents.select("doc_id", text.alias("body"))
        .select(
            "doc_id",
            "body",
            bind(words_of(F.col("body")), lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"), repeated_window_words(w).cast("long").alias("n_repeat_words")
            )).alias("words"),
            F.length(without_white_space(F.col("body"))).cast("long").alias("word_chars"),
            _count_characters(F.col("body"), SYMBOLS).cast("long").alias("n_symbols"),
            bind(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.array_join(F.filter(lines, lambda line: ~line_fails(line)), "\n").alias("clean_text"),
        )
        .select("*", "words.n_words", "words.n_repeat_words")
    )
    base_failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.length(without_white_space(F.col("clean_text")))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (left >= (1 - MOST_REMOVED) * F.col("word_chars"))).alias("kept"),
        (F.col("word_chars") - left).alias("removed_chars"),
        "clean_text",
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of every document, without the texts."""
    return quality_rules(read_parquet(spark, f"{folder}/documents.parquet")).drop("clean_text")


def _count_characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))
