"""Scalar column expressions used by the models.

All of them are native Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Decimal type of money in currency units, and of sums of it.
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_units(c: ColumnOrName) -> Column:
    """Exact cents / 100 as ``decimal(18,2)``: 1050 -> 10.50, -75 -> -0.75."""
    return (_col(c).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def decode_values(c: ColumnOrName, mapping: dict[str, str]) -> Column:
    """SQL ``DECODE``: exact matches map to their value, anything else is NULL."""
    c = _col(c)
    expr = None
    for source, target in mapping.items():
        expr = F.when(c == F.lit(source), F.lit(target)) if expr is None \
            else expr.when(c == F.lit(source), F.lit(target))
    return expr


def full_name(first: ColumnOrName, middle: ColumnOrName, last: ColumnOrName) -> Column:
    """Three name parts joined by single spaces, NULL read as ''.

    Nothing is trimmed, so a missing middle name leaves two spaces.
    """
    parts = [F.coalesce(_col(p), F.lit("")) for p in (first, middle, last)]
    return F.concat_ws(" ", *parts)


def text_prefix(c: ColumnOrName, n: int) -> Column:
    """First ``n`` characters (code points); shorter text passes through."""
    return F.substring(_col(c).cast("string"), 1, n)


def varchar(c: ColumnOrName, n: int) -> Column:
    """``CAST(c AS varchar(n))`` with the truncation the declared width implies."""
    return text_prefix(c, n)


def text_to_int(c: ColumnOrName, strict: bool = True) -> Column:
    """Read whole-number text (surrounding blanks allowed) as ``int``.

    Strict mode fails the job on text that is not a whole number, whatever the
    session's ANSI setting; otherwise such text becomes NULL.
    """
    c = _col(c)
    parsed = c.try_cast("int")
    if not strict:
        return parsed
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("not a whole number: "), c)).cast("int")
                  ).otherwise(parsed)


def normalize_numeric_id(c: ColumnOrName, strict: bool = True) -> Column:
    """Read digit text as a number and write it back: strips leading zeros.

    Text that is no number fails the job, or becomes NULL if not ``strict``.
    """
    c = _col(c)
    return (c.cast("decimal(38,0)") if strict else c.try_cast("decimal(38,0)")).cast("string")


def number_to_text(c: ColumnOrName, n: int) -> Column:
    """Render a whole number as text of at most ``n`` characters, without exponent."""
    return F.substring(_col(c).cast("decimal(38,0)").cast("string"), 1, n)


def as_timestamp(value: datetime | str) -> str:
    """Canonical text of a run time, as accepted by ``timestamp_ntz`` literals."""
    if isinstance(value, datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(value)


def run_timestamp(as_of: datetime | str | None = None) -> Column:
    """The run's fixed time (``SYSDATE``) as ``timestamp_ntz``."""
    if as_of is None:
        return F.localtimestamp()
    return F.lit(as_timestamp(as_of)).cast("timestamp_ntz")


def truncate_to_day(ts: ColumnOrName) -> Column:
    """One-argument ``TRUNC``: the calendar date of a timestamp."""
    return F.to_date(_col(ts))


def month_start(ts: ColumnOrName) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "MM")


def month_end(ts: ColumnOrName) -> Column:
    """Last day of the timestamp's month, as a date."""
    return F.last_day(F.to_date(_col(ts)))
