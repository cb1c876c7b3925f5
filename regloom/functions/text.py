"""Column expressions for the register's text conventions.

The register stores every attribute as text.  These helpers turn blanks into
nulls, read whole numbers without ever failing a job on a bad value, and
build or split the reversed-id row keys.  All are built-in Spark expressions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"^-?[0-9]+$"
DIGITS = r"^[0-9]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Null when the text is null, empty or spaces only; otherwise unchanged."""
    c = col(c)
    return F.when(F.trim(c) != "", c)


def is_blank(c: str | Column) -> Column:
    """True when the text is null, empty or spaces only."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def whole_number(c: str | Column, dtype: str = "bigint", signed: bool = True) -> Column:
    """The trimmed text read as a whole number, or null.

    Null, empty, space-only and non-numeric text give null, and so does a value
    that does not fit ``dtype``; a bad value never fails the job.
    """
    t = F.trim(col(c))
    return F.when(t.rlike(SIGNED_DIGITS if signed else DIGITS), t.try_cast(dtype))


def key_ern(row_key: str | Column) -> Column:
    """The enterprise id encoded in a unit row key: first part, reversed."""
    return F.reverse(F.substring_index(col(row_key), "~", 1))


def unit_key(ern: str | Column, unit_id: str | Column) -> Column:
    """Row key of a legal, reporting or local unit: reversed ern, '~', unit id."""
    return F.concat(F.reverse(col(ern)), F.lit("~"), col(unit_id))


def link_key(unit_type: str | Column, unit_id: str | Column) -> Column:
    """Row key of a link row: TYPE~id."""
    t = F.lit(unit_type) if isinstance(unit_type, str) else unit_type
    return F.concat(t, F.lit("~"), col(unit_id))


def drop_last_chars(c: str | Column, n: int) -> Column:
    """The text without its last ``n`` characters ('' when shorter)."""
    c = col(c)
    return F.substring(c, F.lit(1), F.greatest(F.length(c) - n, F.lit(0)))


def outward_code(postcode: str | Column) -> Column:
    """Outward code: the postcode without its last three characters, trimmed."""
    return F.trim(drop_last_chars(postcode, 3))


def add_nullable(*cols: Column) -> Column:
    """Sum of whichever values are not null; null when all are null."""
    any_set = F.lit(False)
    total = F.lit(0).cast("bigint")
    for c in cols:
        any_set = any_set | c.isNotNull()
        total = total + F.coalesce(c, F.lit(0))
    return F.when(any_set, total)
