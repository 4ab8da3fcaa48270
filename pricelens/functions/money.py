"""Money parsing and exact decimal averages.

Prices are ``DECIMAL(18,2)``. Text is parsed with a direct decimal cast, never
through ``double``: the cast accepts plain and exponent forms, rounds half away
from zero, and gives null for separators, ``NaN``, ``inf``, words and values
that overflow the type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.schemas import MONEY


def parse_money(text: Column) -> Column:
    """Text (or a JSON number's text) to ``DECIMAL(18,2)``; null when it does not parse."""
    return F.trim(text).try_cast(MONEY)


def exact_quotient(total: Column, n: Column) -> Column:
    """``total / n`` for a sum of prices and a count, with twelve places; null when ``n`` is 0."""
    return F.try_divide(total.cast("decimal(28,2)"), n.cast("decimal(18,0)"))


def exact_mean(values: Column) -> Column:
    """Unrounded mean of the non-null decimals in a group, kept as a decimal.

    ``avg`` on decimals rounds to an intermediate scale; ``sum / count`` keeps
    twelve places, so the two-place rounding that follows is exact.
    """
    return exact_quotient(F.sum(values), F.count(values))


def mean_2dp(values: Column) -> Column:
    """Exact mean of the non-null decimals rounded half away from zero to 2 places."""
    return round_2dp(exact_mean(values))


def round_2dp(value: Column) -> Column:
    """Round a decimal half away from zero to 2 places as ``DECIMAL(18,2)``."""
    return F.round(value, 2).cast(MONEY)


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double fraction; null when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def pct_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100`` to 2 places; null when previous is 0 or null, or when it doesn't fit."""
    # A narrow numerator type keeps 18 decimal places in the quotient, so the
    # final rounding to 2 places sees the exact value.
    numerator = ((current - previous) * F.lit(100)).try_cast("decimal(20,2)")
    return F.round(F.try_divide(numerator, previous), 2).try_cast(MONEY)


def mean_2dp_sql(col: str) -> str:
    """DuckDB SQL for the exact mean of a ``DECIMAL(18,2)`` column rounded half away from zero.

    The DuckDB test statements work in integer cents, so no floating-point average
    is involved: ``sign(s) * ((2 * |s| + n) // (2 * n))`` cents for sum ``s``
    over ``n`` values.
    """
    cents = f"CAST(({col}) * 100 AS BIGINT)"
    return (
        f"(CASE WHEN count({col}) = 0 THEN NULL ELSE "
        f"CAST(sign(sum({cents})) * ((2 * abs(sum({cents})) + count({col})) // (2 * count({col}))) AS DECIMAL(18,0))"
        f" * 0.01 END)::DECIMAL(18,2)"
    )
