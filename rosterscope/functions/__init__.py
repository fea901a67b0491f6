"""Column expressions shared by the operators."""

from rosterscope.functions.columns import (
    is_blank,
    nan_to_null,
    null_safe_on,
    round_half_even,
    safe_ratio,
)

__all__ = ["is_blank", "nan_to_null", "null_safe_on", "round_half_even", "safe_ratio"]
