"""Strict text-to-type parsing used by every bronze step.

Raw extracts keep fields as text. Spark's own casts are lenient in ways a data
contract is not (``CAST(' 77' AS BIGINT)`` trims, ``CAST('1e3' AS DECIMAL)``
accepts exponents), so each typed column is guarded by an explicit pattern
before ``try_cast``. Everything here is a plain ``Column`` expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign followed by ASCII digits only; no white space anywhere.
LONG_PATTERN = r"^[+-]?[0-9]+\z"
# Extract amounts: optional sign, 1-8 integer digits, optional point with digits.
AMOUNT_PATTERN = r"^[+-]?[0-9]{1,8}(\.[0-9]+)?\z"
# Calendar dates written as yyyy-mm-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MONEY = "decimal(10,2)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_long(col: str | Column) -> Column:
    """Text as a 64-bit integer, or NULL when not strictly an integer in range."""
    c = _c(col)
    return F.when(c.rlike(LONG_PATTERN), c.try_cast("bigint"))


def parse_amount(col: str | Column, strip_commas: bool = True) -> Column:
    """Money text as ``decimal(10,2)``, rounded half up; NULL when malformed.

    Extract files use ``,`` as a thousands separator, so commas are removed
    first when ``strip_commas`` is set; landing files keep them (and fail).
    """
    c = _c(col)
    if strip_commas:
        c = F.replace(c, F.lit(","))
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast(MONEY))


def parse_iso_date(col: str | Column) -> Column:
    """``yyyy-mm-dd`` text as a date when it names a real calendar day."""
    c = _c(col)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def trim_spaces(col: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and NBSP are kept."""
    return F.btrim(_c(col), F.lit(" "))


def utc_date(col: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(86_400_000_000)).cast("int"))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, fractions dropped."""
    micros = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return (micros / F.lit(1_000_000)).cast("bigint")


def empty_to_null(col: str | Column) -> Column:
    c = _c(col)
    return F.when(c != F.lit(""), c)
