"""Column expressions shared by the operators. All are Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a plain decimal number may contain: digits, sign, point,
# exponent mark, and the white space allowed around it.
NUMBER_CHARS = "0123456789+-.eE \t\n\r\f"

POS_INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digit_at(c: Column, pos: Column) -> Column:
    return F.substr(c, pos, F.lit(1)).between("0", "9")


def is_plain_number_text(c: str | Column) -> Column:
    """True when the text has only number characters and any point sits between two digits.

    Together with a successful cast this is exactly the plain-number rule of
    :func:`parse_decimal`.
    """
    c = col(c)
    point = F.instr(c, ".")
    point_ok = (point == 0) | (_digit_at(c, point - 1) & (point > 1) & _digit_at(c, point + 1))
    return (F.translate(c, NUMBER_CHARS, "") == "") & point_ok


def parse_decimal(c: str | Column) -> Column:
    """Text to double, or NULL unless the text is a plain, finite decimal number.

    Plain means: optional sign, digits, an optional fraction (a point and
    digits), an optional exponent, and surrounding white space. A bare
    ``try_cast`` also accepts ``1d``, ``0x1p3``, ``NaN``, ``inf``, ``.5`` and
    ``5.``; the first four hold a character outside :data:`NUMBER_CHARS`, the
    last two a point without a digit on each side, so the text is cast only
    when neither happens. Among such texts the cast accepts exactly the plain
    numbers. Overflowing exponents become infinity and are rejected too.
    Built-in string functions keep this inside generated code; a regular
    expression costs several times more per row.
    """
    c = col(c)
    value = F.when(is_plain_number_text(c), c.try_cast("double"))
    return F.when((value > -POS_INF) & (value < POS_INF), value)


def positive_number_text(c: str | Column) -> Column:
    """Filter form of ``parse_decimal(c) > 0``, evaluating the cast only where it matters.

    After this filter, ``c.try_cast("double")`` equals ``parse_decimal(c)``.
    """
    c = col(c)
    value = c.try_cast("double")
    return is_plain_number_text(c) & (value > 0) & (value < POS_INF)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL (Spark treats NaN as larger than every number)."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def positive(c: str | Column) -> Column:
    """True when the value is a number above 0; NULL and NaN give False."""
    return F.coalesce(nan_to_null(c) > 0, F.lit(False))


def race_tag(location: str | Column = "location", season: str | Column = "season") -> Column:
    """Export folder name: location with spaces as ``_``, then ``_``, then the season."""
    return F.concat(F.translate(col(location), " ", "_"), F.lit("_"), col(season).cast("string"))


def like_ignore_case(c: str | Column, pattern: str) -> Column:
    """SQL LIKE with ``%`` and ``_`` only (no escape character), ignoring case.

    Spark's ``ilike`` treats a backslash as an escape, so the escape character
    is set to one that does not occur in the pattern.
    """
    escape = next(ch for ch in ("\u0001", "\u0002", "\u0003", "\u0004", "\u0005", "#", "!") if ch not in pattern)
    return F.ilike(col(c), F.lit(pattern), F.lit(escape))
