"""Reusable column expressions.

All helpers return Catalyst expressions, so they stay inside whole-stage code
generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def avg_half_up(col: str | Column, scale: int = 2, precision: int = 14) -> Column:
    """Average of the non-NULL values rounded half away from zero; NULL if none.

    ``F.avg`` on DECIMAL(10,2) keeps only 6 decimals and would round twice;
    dividing the exact sum by the count keeps 20 decimals, so the final
    rounding sees the true quotient.
    """
    c = F.col(col) if isinstance(col, str) else col
    quotient = F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)"))
    return F.round(quotient, scale).cast(f"decimal({precision},{scale})")


def sum_or_zero(col: str | Column, type_: str = "decimal(20,2)") -> Column:
    """Sum of the non-NULL values, 0 when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(type_)


def pmod_checksum(col: str | Column, modulus: int = 97) -> Column:
    """Sum over rows of ``col`` modulo ``modulus`` (non-negative remainder)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(F.pmod(c, F.lit(modulus))).cast("bigint")


def sorted_join(values: Column, sep: str = ", ") -> Column:
    """Sort an array column ascending and join it to one string ('' if empty)."""
    return F.coalesce(F.array_join(F.array_sort(values), sep), F.lit(""))


def null_safe_join_condition(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """AND of ``left[c] <=> right[c]`` over ``cols`` (NULL equals NULL)."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def checked_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is and Spark plans a shuffle
    join; the check itself reads at most ``max_rows + 1`` rows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
