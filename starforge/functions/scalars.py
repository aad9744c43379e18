"""Column expressions shared by the loaders and reports.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """True when a value is neither NULL nor NaN (NaN only exists for floating types)."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def truncate_to_int(c: Column | str) -> Column:
    """Truncate a double toward zero into INT; NULL, NaN and out-of-range give NULL."""
    return nan_to_null(c).try_cast("int")


def composite_key(*cols: Column | str, sep: str = "_") -> Column:
    """``a_b`` style key; any NULL part makes the key NULL (unlike ``concat_ws``)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(col_of(c))
    return F.concat(*parts)


def suffix(c: Column | str, n: int) -> Column:
    """Last ``n`` characters; shorter strings pass through whole."""
    return F.right(col_of(c), F.lit(n))


def number_to_text(c: Column | str) -> Column:
    """A number printed the way Spark prints a double, e.g. ``487.0``."""
    return col_of(c).cast("double").cast("string")


def round_half_even(c: Column | str, scale: int = 2) -> Column:
    """Scale, round half to even, unscale: 0.125 gives 0.12 and 1.015 gives 1.01.

    This is rounding of the scaled binary value, which is what array libraries do;
    Spark's ``round`` and ``bround`` round the decimal value instead.
    """
    factor = float(10**scale)
    return F.rint(col_of(c) * F.lit(factor)) / F.lit(factor)


def hemisphere_label(c: Column | str, positive: str, negative: str) -> Column:
    """Magnitude plus compass letter (``40.1N``); zero takes the negative letter, NULL stays NULL."""
    c = col_of(c)
    return F.concat(
        F.abs(c).cast("string"), F.when(c > 0, F.lit(positive)).otherwise(F.lit(negative))
    )


def split_part_double(c: Column | str, index: int, sep: str = ",") -> Column:
    """Part ``index`` (0-based) of a text split at the first separator, trimmed and read as double."""
    parts = F.split(col_of(c), sep, 2)
    return F.trim(F.get(parts, index)).try_cast("double")


def split_coordinates(c: Column | str, sep: str = ",") -> tuple[Column, Column]:
    """``(longitude, latitude)`` from ``"<longitude>, <latitude>"`` text, split at the first separator.

    Longitude comes first. Each part is trimmed and read as a double; a missing or
    unreadable part gives NULL.
    """
    return split_part_double(c, 0, sep), split_part_double(c, 1, sep)


def text_of_number(c: Column | str) -> Column:
    """Render a double code as text: whole numbers without decimals, others as Spark prints them."""
    c = col_of(c)
    whole = present(c) & (c == F.floor(c)) & (F.abs(c) < F.lit(9.2e18))
    return F.when(whole, F.floor(c).cast("string")).otherwise(c.cast("string"))
