"""Reading typed values out of spreadsheet cell text.

Cells arrive as text exactly as typed: numbers, ``0``, error markers such as
``#N/A`` or ``#DIV/0!``, or free text. A cell is a usable amount only when,
trimmed, it is a plain decimal number (optional sign, digits, optional
fraction and exponent) that is finite. Anything else reads as missing, so an
error cell can never be mistaken for zero or the other way round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def present(value: Column) -> Column:
    """True for a cell that holds any text at all (blank cells are absent or '')."""
    return value.isNotNull() & (value != F.lit(""))


def number(value: Column) -> Column:
    """The cell as a finite double, or null for blanks, errors and text."""
    text = F.trim(value)
    parsed = text.try_cast("double")
    ok = text.rlike(NUMBER_PATTERN) & (F.abs(parsed) < F.lit(float("inf")))
    return F.when(ok, parsed)


def nonzero_number(value: Column) -> Column:
    """The cell as a finite non-zero double, else null."""
    n = number(value)
    return F.when(n != 0, n)


def amount(value: Column) -> Column:
    """The cell as a number with blanks, errors and text counted as 0."""
    return F.coalesce(number(value), F.lit(0.0))


def integer(value: Column) -> Column:
    """The cell as an int when it is a whole number written without a fraction."""
    text = F.trim(value)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def is_error(value: Column) -> Column:
    """Spreadsheet error markers such as #N/A, #DIV/0! or #REF!."""
    return F.coalesce(F.trim(value).startswith("#") & (F.length(F.trim(value)) > 1), F.lit(False))
