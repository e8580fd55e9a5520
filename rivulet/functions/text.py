"""String expressions: line splitting, JVM-style trimming, strict number checks.

Everything here builds Spark ``Column`` expressions, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a JVM-style trim: every code point at or below U+0020.
_CTRL_CHARS = "".join(chr(i) for i in range(0x21))
_INT_RE = r"^[+-]?[0-9]+\z"
_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_trim(c: str | Column) -> Column:
    """Remove leading and trailing characters <= U+0020 (tabs, CR, NUL included).

    Spark's own ``trim`` only strips spaces.
    """
    return F.trim(col_of(c), F.lit(_CTRL_CHARS))


def is_blank(c: str | Column) -> Column:
    """True when nothing is left after a JVM-style trim."""
    return jvm_trim(c) == F.lit("")


def split_spaces(c: str | Column) -> Column:
    """Split at every single space and drop trailing empty fields.

    An empty string gives one empty field, a string of spaces gives none,
    leading and doubled spaces give empty fields, and other whitespace stays
    inside the fields.
    """
    c = col_of(c)
    stripped = F.rtrim(c, F.lit(" "))
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def field(fields: Column, i: int) -> Column:
    """The i-th (1-based) field, trimmed JVM-style; null when absent."""
    return jvm_trim(F.get(fields, i - 1))


def as_int32(c: Column) -> Column:
    """Strict base-10 32-bit integer with optional sign; null otherwise."""
    return F.when(c.rlike(_INT_RE), c.try_cast("int"))


def as_int64(c: Column) -> Column:
    """Strict base-10 64-bit integer with optional sign; null otherwise."""
    return F.when(c.rlike(_INT_RE), c.try_cast("bigint"))


def as_decimal_double(c: Column) -> Column:
    """Plain decimal number (sign, digits, optional fraction) as a double; null otherwise."""
    return F.when(c.rlike(_DECIMAL_RE), c.try_cast("double"))


def double_text(c: str | Column) -> Column:
    """Shortest decimal text of a double with at least one fractional digit (38.0, 36.75).

    Spark renders doubles the way the JVM does; magnitudes outside [1e-3, 1e7)
    come out in scientific notation, whose point is moved here digit by digit,
    so that every finite value keeps its exact shortest text.
    """
    c = col_of(c)
    text = c.cast("string")
    part = lambda group: F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z", group)
    digits = F.concat(part(2), F.regexp_replace(part(3), r"^0\z", ""))
    power = part(4).try_cast("int")
    padded = F.rpad(digits, F.greatest(F.length(digits), power + 1), "0")
    fraction = F.substring(padded, power + 2, F.length(padded))
    large = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(text.contains("E"), F.concat(part(1), F.when(power < 0, small).otherwise(large))).otherwise(text)
