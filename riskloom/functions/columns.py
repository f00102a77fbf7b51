"""Column expressions shared by the credit jobs.

All of them are built from Spark's native functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a CSV reader treats as missing (the pandas default list),
# matched exactly: ' NA', 'na' and 'XNA' are real values.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                  "nan", "null")

POS_INF = float("inf")
NEG_INF = float("-inf")


def named(name: str) -> Column:
    """The column called exactly ``name``, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def _col(c: Column | str) -> Column:
    return named(c) if isinstance(c, str) else c


def is_missing_token(c: Column | str) -> Column:
    """True when the value is exactly one of the missing tokens."""
    return _col(c).isin(*MISSING_TOKENS)


def null_missing_tokens(c: Column | str) -> Column:
    """Replace a missing token with null and keep every other value."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS) | c.isNull(), c)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Float division as an unguarded division gives it.

    ``x / 0`` is +infinity or -infinity by the sign of ``x`` and ``0 / 0`` is
    null (not NaN). A null side gives null. Spark's own ``/`` returns null or
    raises on a zero divisor, so the zero case is spelled out.
    """
    a = _col(numerator).cast("double")
    b = _col(denominator).cast("double")
    return (F.when(b == 0, F.when(a > 0, F.lit(POS_INF)).when(a < 0, F.lit(NEG_INF)))
             .otherwise(a / F.when(b != 0, b)))


def open_flag(credit_active: Column | str) -> Column:
    """0 when the loan status is exactly 'Closed', else 1 (null included)."""
    return F.when(_col(credit_active).eqNullSafe(F.lit("Closed")), F.lit(0)).otherwise(F.lit(1))


def future_flag(days_enddate: Column | str) -> Column:
    """1 when the planned end date lies after the application date, else 0.

    An end date of exactly 0 and a missing end date both give 0.
    """
    return F.when(_col(days_enddate) > 0, F.lit(1)).otherwise(F.lit(0))


def zero_fill(c: Column | str) -> Column:
    """Count a missing amount as 0."""
    return F.coalesce(_col(c), F.lit(0))


def nan_to_null(c: Column | str) -> Column:
    """Treat a floating NaN as missing, as the aggregates expect."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_infinite(c: Column | str) -> Column:
    return F.abs(_col(c)) == F.lit(POS_INF)


def status_text(c: Column | str) -> Column:
    """A status as text, with a missing one spelled 'nan' so it is a level."""
    return F.coalesce(_col(c).cast("string"), F.lit("nan"))
