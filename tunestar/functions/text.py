"""Text expressions: strict number parsing, digit checks and dates held in file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A yyyy-mm-dd date inside a file name.
PATH_DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_number(text: Column | str) -> Column:
    """True when the text, trimmed of outer spaces, is a decimal number; NULL for NULL text."""
    return F.trim(_col(text)).rlike(DECIMAL_NUMBER)


def _whole_number(number: Column) -> Column:
    """The value of a decimal number with fraction or exponent, if integral; no digit is rounded away."""
    sign = F.regexp_extract(number, r"^(-?)", 1)
    whole = F.regexp_extract(number, r"^[+-]?([0-9]+)", 1)
    digits = F.concat(whole, F.regexp_extract(number, r"\.([0-9]+)", 1))
    exponent = F.regexp_extract(number, r"[eE]([+-]?[0-9]+)\z", 1)
    point = F.length(whole) + F.when(exponent == "", 0).otherwise(exponent.try_cast("int"))
    # Digits in front of the point, filled up with zeros.
    before = F.when(point <= 0, "0").otherwise(F.rpad(F.substring(digits, F.lit(1), point), F.least(point, F.lit(400)), "0"))
    behind = F.substring(digits, F.greatest(point, F.lit(0)) + 1, F.length(digits))
    return F.when(behind.rlike(r"^0*\z"), F.concat(sign, before).try_cast("bigint"))


def parse_number(text: Column | str, kind: str) -> Column:
    """Parse text as ``double`` or ``bigint``; NULL when it is not a decimal number.

    A ``bigint`` needs an integral value that fits in 64 bits, so ``12.0`` and ``1e3`` parse but
    ``12.5`` does not.  Words such as ``nan`` or ``inf`` never parse.
    """
    t = F.trim(_col(text))
    ok = t.rlike(DECIMAL_NUMBER)
    if kind == "double":
        return F.when(ok, t.try_cast("double"))
    if kind == "bigint":
        return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint")).when(ok, _whole_number(t))
    raise ValueError(f"unsupported numeric kind {kind!r}")


def digits_only(text: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _col(text).rlike(r"^[0-9]+\z")


def path_date(path: Column | str) -> Column:
    """The yyyy-mm-dd date named in a file path (its last occurrence), as a ``date``."""
    text = F.regexp_extract(_col(path), PATH_DATE + r"[^/]*$", 1)
    return F.try_to_date(text, "yyyy-MM-dd")


def empty_to_null(text: Column | str) -> Column:
    """'' becomes NULL; other text is kept unchanged."""
    c = _col(text)
    return F.when(c != "", c)


def plain_text(text: Column | str) -> Column:
    """Text in lower case, each run of Unicode white space one space, and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(_col(text)), r"\p{IsWhite_Space}+", " "))
