"""Scalar column functions of the sales model.

All are compositions of built-in expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and decimal digits, with surrounding ASCII white
# space (space, tab, line feed, vertical tab, form feed, carriage return).
INTEGER_TEXT_PATTERN = r"^[ \t\n\x0B\f\r]*(-?[0-9]+)[ \t\n\x0B\f\r]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_before_hyphen(model_id: Column | str) -> Column:
    """Text before the first '-', the whole value without one, '' for a leading one.

    NULL stays NULL; case and white space are kept.
    """
    return F.substring_index(_col(model_id), "-", 1)


def ratio_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """True division as double; NULL for a NULL input or a zero denominator.

    ``try_divide`` never raises, even with ANSI mode on, and never gives
    infinity.
    """
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def units_as_text(units: Column | str) -> Column:
    """Decimal text of an integer: '-' for negatives, no padding, NULL for NULL."""
    return _col(units).cast("string")


def integer_text(text: Column | str, type_name: str) -> Column:
    """Parse strict integer text into ``type_name`` ('int' or 'bigint').

    Accepts an optional minus sign and decimal digits with surrounding white
    space; anything else, or a value that does not fit the type, gives NULL.
    Use :func:`is_bad_integer_text` to tell a rejected value from a missing one.
    """
    digits = F.regexp_extract(_col(text), INTEGER_TEXT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast(type_name))


def is_bad_integer_text(text: Column | str, type_name: str) -> Column:
    """True when a non-NULL value is not strict integer text fitting the type."""
    c = _col(text)
    return c.isNotNull() & integer_text(c, type_name).isNull()
