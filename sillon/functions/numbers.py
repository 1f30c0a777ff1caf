"""Numeric helpers: missing values, exact decimals and exact rounding."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(name: str) -> Column:
    """Replace NaN and infinities with null, since Spark evaluates ``NaN > 38`` as true."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.expr(f"if(abs({name}) < double('inf'), {name}, NULL)")


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip ``value`` to a minimum of ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < lower_bound, lower_bound).otherwise(value)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows in a group that satisfy ``condition``, treating null as false."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def exact_mean(name: str, *, known_places: int, places: int = 2) -> Column:
    """Return the group mean of decimal values stored as doubles, rounded half away from zero.

    Each value is rounded to ``known_places`` decimals and summed as a scaled integer. Floating-point
    sums depend on row order, so a mean on a rounding boundary could otherwise differ between runs.
    """
    scaled_sum = f"sum(bigint(rint({name} * 1e{known_places})))"
    divisor = f"nullifzero(count({name}) * {10 ** (known_places - places)})"
    return F.expr(
        f"bigint(sign({scaled_sum})) * ((abs({scaled_sum}) + {divisor} div 2) div {divisor}) / 1e{places}"
    )
