r"""Tables as tab-separated text that databases load unchanged.

The files have a header and follow the text format that ``LOAD DATA`` of MySQL and ``COPY`` of
PostgreSQL read by default: NULL is ``\N``, empty text is an empty field, and a backslash marks tabs,
line breaks and backslashes inside values. So no value spans lines, and large files can be read in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

NULL = r"\N"
# Characters that can't stand for themselves, besides the backslash, and the letter that stands for each.
ESCAPES = {"\t": "t", "\n": "n", "\r": "r", "\0": "0"}

_OPTIONS = {
    "sep": "\t", "header": "true", "quote": "", "escape": "\0", "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": "",
}


def _escape(field: StructField) -> Column:
    text = F.col(field.name).cast("string")
    # Only text can hold characters to escape.
    if isinstance(field.dataType, StringType):
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for character, letter in ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit("\\" + letter))
    return F.coalesce(text, F.lit(NULL)).alias(field.name)


def _unescape(field: StructField) -> Column:
    def plain(part: Column) -> Column:
        for character, letter in ESCAPES.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(character))
        return part

    # The reader gives empty fields as NULL.
    text = F.coalesce(F.col(field.name), F.lit(""))
    value = F.when(text != NULL, text)
    if isinstance(field.dataType, StringType):
        # Between doubled backslashes, each backslash starts an escape. Few values have any, and splitting is slow.
        parts = F.split(text, r"\\\\")
        value = F.when(text == NULL, None).when(
            F.contains(text, F.lit("\\")), F.array_join(F.transform(parts, plain), "\\")
        ).otherwise(text)
    return value.cast(field.dataType).alias(field.name)


def write_delimited(table: DataFrame, path: str) -> None:
    """Write a table of flat columns to a new folder, in as many files as it has partitions."""
    table.select(*map(_escape, table.schema.fields)).write.options(**_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read such files under declared types; a header with other names, or a broken line, is an error."""
    text = StructType([StructField(name, StringType()) for name in schema.fieldNames()])
    reader = spark.read.schema(text).options(**_OPTIONS).option("enforceSchema", False).option("mode", "FAILFAST")
    return reader.csv(path).select(*map(_unescape, schema.fields))
