"""Column-level helpers built only from Spark built-in expressions."""

from wasteflow.functions.columns import (
    avg_half_up,
    checked_broadcast,
    null_safe_join_condition,
    pmod_checksum,
    sorted_join,
    sum_or_zero,
)

__all__ = [
    "avg_half_up",
    "checked_broadcast",
    "null_safe_join_condition",
    "pmod_checksum",
    "sorted_join",
    "sum_or_zero",
]
