"""Rules for the text codes and markers found in the feed and the lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Endpoint values the feed uses for an unknown airport; matched exactly.
PLACEHOLDERS = ("N/A", "NaN")

# Transponder codes for hijack, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")

# Plain decimal notation: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_null(c, markers=("\\N", "")) -> Column:
    """The text itself, or NULL when it equals one of the missing markers."""
    c = _col(c)
    return F.when(c.isin(*markers), F.lit(None).cast("string")).otherwise(c)


def decimal_or_null(c, trim: bool = True) -> Column:
    """Parse decimal text to DOUBLE; NULL for anything that is not a plain number.

    Text like ``abc``, ``N/A``, ``1,5`` (comma decimal), ``NaN`` or ``Infinity``
    gives NULL instead of failing the job or producing a non-finite value.
    """
    c = _col(c)
    if trim:
        c = F.trim(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def integer_or_null(c, type_name: str = "int") -> Column:
    """Parse integer text to ``type_name``; NULL when not an integer in range."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_name))


def is_usable_code(c, placeholders=("N/A",)) -> Column:
    """True for a code that is neither NULL, empty nor one of ``placeholders``."""
    c = _col(c)
    return c.isNotNull() & (c != "") & ~c.isin(*placeholders)
