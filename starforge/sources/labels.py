"""Parse a SAS ``proc format`` label file into a ``(list_name, code, label)`` table.

The file declares code lists as ``value NAME`` blocks of ``CODE = 'LABEL'`` pairs
ended by ``;``. Comments ``/* ... */`` may span lines and may hold pairs that are
not entries; labels may hold ``;`` and doubled quotes (``''``), and keep their
padding. Every decoding step of the warehouse reads its lookups from this table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.schemas import LABEL_LINES

# A quoted SAS string: a quote, then any mix of non-quote characters and doubled quotes, then a quote.
_QUOTED = r"'(?:[^']|'')*+'"
# A whole block: 'value', the list name (optional $), then quoted strings or other
# non-semicolon characters, up to the first ';' outside quotes.
_BLOCK = r"(?i)\bvalue\s++\$?+(\w++)((?:" + _QUOTED + r"|[^';])*+);"
# One entry: bare digits or a quoted code, '=' with optional spaces or tabs, then a quoted label.
_PAIR = r"(\d++|" + _QUOTED + r")[ \t]*+=[ \t]*+(" + _QUOTED + r")"
_COMMENT = r"(?s)/\*.*?\*/"


def _unquote(c):
    """Strip the outer quotes of a quoted string and turn each doubled quote into one."""
    inner = F.when(c.startswith("'"), F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(c)
    return F.replace(inner, F.lit("''"), F.lit("'"))


def parse_label_text(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Entries of every ``value`` block in each text row of ``texts``."""
    no_comments = texts.select(F.regexp_replace(F.col(text_col), _COMMENT, "").alias("t"))
    blocks = no_comments.select(
        F.explode(F.regexp_extract_all(F.col("t"), F.lit(_BLOCK), 0)).alias("block")
    )
    named = blocks.select(
        F.regexp_extract(F.col("block"), _BLOCK, 1).alias("list_name"),
        F.regexp_extract(F.col("block"), _BLOCK, 2).alias("body"),
    )
    pairs = named.select(
        "list_name",
        F.explode(
            F.arrays_zip(
                F.regexp_extract_all(F.col("body"), F.lit(_PAIR), 1).alias("code"),
                F.regexp_extract_all(F.col("body"), F.lit(_PAIR), 2).alias("label"),
            )
        ).alias("pair"),
    )
    return pairs.select(
        F.col("list_name"),
        _unquote(F.col("pair.code")).alias("code"),
        _unquote(F.col("pair.label")).alias("label"),
    )


def parse_label_file(lines: DataFrame) -> DataFrame:
    """Code lists from one label file held as ``(line_no, line)`` rows.

    The lines are joined to one text first, since comments, lists and entries may
    span lines. Such a file is written by hand and has about a thousand lines.
    """
    in_order = F.array_sort(F.collect_list(F.struct("line_no", F.regexp_replace("line", r"\r$", "").alias("line"))))
    return parse_label_text(lines.agg(F.array_join(in_order["line"], "\n").alias("text")))


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Code lists from label files stored as plain text (one file per text value)."""
    texts = spark.read.text(path, wholetext=True).select(
        F.regexp_replace(F.col("value"), "\r", "").alias("text")
    )
    return parse_label_text(texts)


def read_code_lists(spark: SparkSession, path: str) -> DataFrame:
    """Code lists from a label file stored as ``(line_no, line)`` Parquet rows at ``path``."""
    return parse_label_file(read_label_lines(spark, path))


def read_label_lines(spark: SparkSession, path: str) -> DataFrame:
    """The label file as stored line rows."""
    return spark.read.schema(LABEL_LINES).parquet(path)


# DuckDB definition of the code-list table over the ``label_lines`` table, used
# by the tests as an independent statement of the parse (as a CTE named code_lists).
CODE_LISTS_SQL = r"""
code_lists AS (
  WITH text_all AS (
    SELECT string_agg(regexp_replace(line, '\r$', ''), chr(10) ORDER BY line_no) AS t FROM label_lines
  ), no_comments AS (
    SELECT regexp_replace(t, '(?s)/\*.*?\*/', '', 'g') AS t FROM text_all
  ), blocks AS (
    SELECT unnest(regexp_extract_all(t, '(?i)\bvalue\s+\$?(\w+)((?:''(?:[^'']|'''')*''|[^'';])*);', 0)) AS b
    FROM no_comments
  ), pairs AS (
    SELECT regexp_extract(b, '(?i)\bvalue\s+\$?(\w+)', 1) AS list_name,
           unnest(regexp_extract_all(b, '(\d+|''(?:[^'']|'''')*'')[ \t]*=[ \t]*(''(?:[^'']|'''')*'')', 1)) AS c,
           unnest(regexp_extract_all(b, '(\d+|''(?:[^'']|'''')*'')[ \t]*=[ \t]*(''(?:[^'']|'''')*'')', 2)) AS l
    FROM blocks
  )
  SELECT list_name,
         CASE WHEN c LIKE '''%' THEN replace(c[2:-2], '''''', '''') ELSE c END AS code,
         replace(l[2:-2], '''''', '''') AS label
  FROM pairs
)"""

PARSE_LABEL_FILE_SQL = "WITH " + CODE_LISTS_SQL + " SELECT list_name, code, label FROM code_lists"
