"""Money arithmetic as Spark column expressions.

Amounts are rounded to cents as soon as they are read, so every total can be
taken exactly: amounts are summed as decimals, which gives the same answer
whatever the partitioning or the order in which partial sums are merged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type in which cent amounts are summed exactly; a sum gets ten more digits, so it cannot overflow.
CENTS = "decimal(28,2)"
# Type for amounts not promised to be whole cents: 6 decimals.
MICROS = "decimal(28,6)"
# Type for amounts that must not be rounded.
UNROUNDED = "decimal(28,10)"
# Amounts from here on are summed as doubles, which hold no cents at that size anyway.
LARGE = 1e15


def to_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_cents(c: Column | str) -> Column:
    """Round a double to 2 places, half to even, the way NumPy rounds.

    The value is scaled by 100, rounded to the nearest integer with ties to
    even and scaled back. Spark's ``round`` (half up) and ``bround`` (half even
    on the decimal value) both disagree with this on values such as 1.015.
    """
    return F.rint(to_col(c).cast("double") * F.lit(100.0)) / F.lit(100.0)


def exact_part(c: Column | str, precision: str = CENTS) -> Column:
    """The amount as a decimal, or null if it is too large for one."""
    return F.when(F.abs(to_col(c)) < LARGE, to_col(c).try_cast(precision))


def large_part(c: Column | str) -> Column:
    """The amount as a double if it is too large for ``exact_part``, else null."""
    return F.when(F.abs(to_col(c)) >= LARGE, to_col(c).cast("double"))


def exact_sum(c: Column | str, precision: str = CENTS) -> Column:
    """Exact sum of amounts as a double; nulls count 0 and no rows give 0.

    ``precision`` is the decimal type the amounts are summed in; the default
    holds whole cents exactly. Amounts of LARGE or more are added as doubles.
    """
    return F.coalesce(exact_sum_or_null(c, precision), F.lit(0.0))


def exact_sum_or_null(c: Column | str, precision: str = CENTS) -> Column:
    """As ``exact_sum``, but null when there are no values."""
    exact, large = F.sum(exact_part(c, precision)).cast("double"), F.sum(large_part(c))
    return F.coalesce(exact + large, exact, large)


def exact_mean(c: Column | str) -> Column:
    """Exact sum divided by the number of non-null values; null if there are none."""
    col = to_col(c)
    return F.try_divide(exact_sum(col), F.count(col).cast("double"))


def partial_sums(c: Column | str) -> list[Column]:
    """Two aggregates, ``exact`` and ``large``, from which ``total_of_parts`` takes the sum of several groups."""
    return [F.sum(exact_part(c)).alias("exact"), F.sum(large_part(c)).alias("large")]


def total_of_parts(exact: Column | str = "exact", large: Column | str = "large") -> Column:
    """The sum of groups reduced by ``partial_sums``, as ``exact_sum`` over all their rows gives it."""
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(large), F.lit(0.0))
