"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Result type of every money sum and money ratio.
MONEY_SUM = T.DecimalType(38, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name, exactly as stored; NULL if either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def line_amount(price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """Revenue of one invoice line: unit price times quantity (NULL when the price is)."""
    return col(price) * col(quantity)


def money(c: str | Column) -> Column:
    """Cast a money value (a sum of DECIMAL(10,2)) to DECIMAL(38,2)."""
    return col(c).cast(MONEY_SUM)


def round_ratio(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded to ``scale`` places, halves away from zero.

    Spark's decimal division may first round the quotient to six places,
    which can lift a value lying just below a half over it.  This works in
    exact integers instead: with ``a = numerator * 10**scale`` (integral for
    money at ``scale >= 2`` and for counts) the rounded result is
    ``sign * (2|a| + |d|) div (2|d|) / 10**scale``.

    Returns DECIMAL(38, scale); NULL when either side is NULL or the
    denominator is 0.
    """
    a = (col(numerator).cast(T.DecimalType(38, 6)) * F.lit(10 ** scale)).cast(T.DecimalType(38, 0))
    d = col(denominator).cast(T.DecimalType(38, 0))
    q = F.call_function("div", F.abs(a) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when(F.signum(a) * F.signum(d) < 0, -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(1)
    return F.when(d != 0, (signed.cast(T.DecimalType(38, 0)) * unit).cast(T.DecimalType(38, scale)))


def exact_mean(total: str | Column, count: str | Column, scale: int = 2) -> Column:
    """Mean of a money column from its sum and count, rounded half away from zero."""
    return round_ratio(total, count, scale)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Unrounded ratio as DOUBLE; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def normalised(text: str | Column) -> Column:
    """Text in lower case without surrounding white space of any kind; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(col(text), r"(?U)^\s+|\s+$", "")), F.lit(""))


def months_before(ts: str | Column, months: int) -> Column:
    """``ts`` minus ``months`` calendar months, keeping the time of day.

    A day missing in the target month clamps to that month's last day
    (May 31 minus 3 months is Feb 28 or 29).
    """
    return col(ts) - F.make_ym_interval(F.lit(0), F.lit(months))


def calendar_days(end: str | Column, start: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))
