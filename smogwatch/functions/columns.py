"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and
behave the same under ANSI and non-ANSI sessions and in any session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from smogwatch.model import DAY, HOUR, MAX_EPOCH_DAY, MAX_TIMESTAMP_SECONDS, MIN_EPOCH_DAY, POLLUTANTS


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN is not a measurement: treat it as missing."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: str | Column) -> Column:
    """A measurement is a finite number; anything else is missing."""
    c = col_of(c)
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def trunc_toward_zero(c: str | Column) -> Column:
    """Drop the fraction, as Python's int() does: 21.9 -> 21.0, -3.7 -> -3.0, -0.5 -> 0.0."""
    return col_of(c).try_cast("bigint").cast("double")


#: Relative difference up to which means of one constant count as equal.
ROUNDING = 1e-9


def safe_corr(y: str | Column, x: str | Column, rounding: float = 0.0) -> Column:
    """Pearson correlation over the rows where both sides are non-NULL.

    NULL when fewer than two such rows or when either side takes one value only; never an
    error. Spark's corr() raises a division by zero on a constant series under ANSI mode, and
    merged partial moments of a constant series can differ from zero by rounding, so constancy
    is decided by comparing each side's least and greatest value over the pairs. They are compared
    exactly, or, for values that are results of sums themselves, up to a relative `rounding`.
    """
    y, x = col_of(y), col_of(x)
    both = y.isNotNull() & x.isNotNull()

    def spread(side: Column) -> Column:
        least, most = F.min(F.when(both, side)), F.max(F.when(both, side))
        return most - least > F.lit(rounding) * F.greatest(F.abs(least), F.abs(most)) if rounding else least < most

    varies = spread(x) & spread(y)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(varies, r)


def epoch_to_timestamp(seconds: str | Column) -> Column:
    """Whole epoch seconds to a timestamp; NULL beyond the range a timestamp can hold."""
    s = col_of(seconds)
    return F.when(s.between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS), F.timestamp_seconds(s))


def floor_to(seconds: str | Column, step: int) -> Column:
    """Largest multiple of `step` not above the value (exact integer arithmetic); NULL if a
    bigint can't hold it."""
    s = col_of(seconds)
    return F.try_subtract(s, F.pmod(s, F.lit(step)))


def hour_start(seconds: str | Column) -> Column:
    return floor_to(seconds, HOUR)


def epoch_day(seconds: str | Column) -> Column:
    """UTC date of an epoch-second value; NULL before 0001-01-01 and after 9999-12-31."""
    d = floor_to(seconds, DAY) / F.lit(DAY)
    d = d.cast("bigint")
    return F.when(d.between(MIN_EPOCH_DAY, MAX_EPOCH_DAY), F.date_from_unix_date(d.try_cast("int")))


def timestamp_day(ts: str | Column) -> Column:
    """UTC date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    days = (micros - F.pmod(micros, F.lit(DAY * 1_000_000))) / F.lit(DAY * 1_000_000)
    return F.date_from_unix_date(days.cast("int"))


def timestamp_epoch_seconds(ts: str | Column) -> Column:
    """A timestamp as epoch seconds with fractions."""
    return F.unix_micros(col_of(ts)) / F.lit(1_000_000.0)


def largest_named(values: Sequence[tuple[str, Column]]) -> Column:
    """Name of the largest non-NULL value; the earlier name wins a tie; NULL if all are NULL."""
    top = F.greatest(*[v for _, v in values])
    expr = None
    for name, v in values:
        cond = v == top
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def main_pollutant_of(prefix: str = "", suffix: str = "") -> Column:
    """Main pollutant among columns named prefix + pollutant + suffix."""
    return largest_named([(p, F.col(f"{prefix}{p}{suffix}")) for p in POLLUTANTS])


def utf8_text(binary: str | Column) -> Column:
    """Binary payload as text; invalid UTF-8 bytes become U+FFFD."""
    return F.make_valid_utf8(col_of(binary).cast("string"))
