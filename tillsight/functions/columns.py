"""Column expressions used across reports: names, UTC dates, text matching and exact rounding.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation; money is handled as decimals and rounded with integer arithmetic so that results
do not depend on partitioning or floating point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000

# Characters Python's str.strip() removes: ASCII and Unicode white space plus the
# information separators U+001C..U+001F, as a Java regular-expression class.
_SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str = "firstname", last: str = "lastname") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def utc_date(ts: str | Column = "transactiondate") -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    micros = F.unix_micros(col(ts))
    days = ((micros - F.pmod(micros, F.lit(_DAY_MICROS))) / F.lit(_DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days)


def year_month(date: str | Column) -> Column:
    """'YYYY-MM' text of a date."""
    return F.date_format(col(date), "yyyy-MM")


def contains_ci(c: str | Column, term: str) -> Column:
    """True when ``term`` occurs in the column as a literal, case-insensitive substring.

    ``%`` and ``_`` are ordinary characters here, unlike in SQL ``ILIKE``.
    """
    return F.lower(col(c)).contains(F.lower(F.lit(term)))


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(col(c), f"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$", "")


def half_up_quotient(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to an integer, in exact decimal arithmetic.

    ``num`` is an integral value (any sign), ``den`` a positive count; NULL when ``den`` is 0.
    """
    n = num.cast("decimal(38,0)")
    d = F.nullif(den.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    rem = n % d
    quotient = ((n - rem) / d).cast("decimal(38,0)")
    bump = F.when(F.abs(rem) * 2 >= d, F.when(n < 0, F.lit(-1)).otherwise(F.lit(1))).otherwise(F.lit(0))
    return (quotient + bump).cast("decimal(38,0)")


def mean_2dp(total: Column, count: Column) -> Column:
    """Exact mean of values with at most 2 decimals, rounded half up to 2 places.

    ``total`` is the sum and ``count`` the number of summed (non-NULL) values. Dividing the
    sum in cents avoids the double rounding of ``round(avg(x), 2)``.
    """
    cents = (total.cast("decimal(38,2)") * 100).cast("decimal(38,0)")
    return (half_up_quotient(cents, count) * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(38,2)")


def ratio_half_even(num: Column, den: Column, places: int) -> Column:
    """``num / den`` for integers with ``den`` above 0, rounded half to even at ``places`` decimals.

    Returned as a double; the rounding itself is exact integer arithmetic.
    """
    scaled = F.abs(num.cast("decimal(38,0)")) * F.lit(10 ** places).cast("decimal(38,0)")
    d = F.nullif(den.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    rem = scaled % d
    quotient = ((scaled - rem) / d).cast("decimal(38,0)")
    up = (rem * 2 > d) | ((rem * 2 == d) & (quotient % 2 == 1))
    rounded = quotient + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(num < 0, -rounded).otherwise(rounded).cast("double") / F.lit(float(10 ** places))


def day_or_today(day: dt.date | None) -> Column:
    """A given day, or the current date."""
    return F.current_date() if day is None else F.lit(day)


def price_2dp(x: str | Column) -> Column:
    """A double rounded to the 2-place decimal nearest its exact binary value, ties to even.

    Casting a double to decimal rounds its shortest text form half up, which is wrong when
    that text ends exactly on a half cent: the double 2.675 lies just below 2.675 (nearest
    cent 2.67) and the double 19.995 just above 19.995 (nearest cent 20.00). For such values
    the sign of (x - tie) is computed exactly with a Veltkamp split of x, so x * 1000 - k
    needs no rounding; true ties such as 0.125 go to the even cent.
    """
    v = col(x)
    d = v.try_cast("decimal(38,10)")
    k = d * 1000
    is_tie = (k == F.floor(k)) & (F.abs(k) % 10 == 5)
    c = v * F.lit(134217729.0)
    hi = c - (c - v)
    lo = v - hi
    side = (hi * F.lit(1000.0) - k.cast("double")) + lo * F.lit(1000.0)
    tie_rounded = (F.when(side > 0, F.ceil(d * 100))
                   .when(side < 0, F.floor(d * 100))
                   .otherwise(F.bround(d * 100, 0)))
    rounded = F.when(is_tie, tie_rounded.cast("decimal(38,0)") / 100).otherwise(F.bround(d, 2))
    return rounded.try_cast("decimal(18,2)")
