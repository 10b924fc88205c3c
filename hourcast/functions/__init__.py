"""Column expressions shared by the operators."""

from hourcast.functions.columns import (
    EPS,
    clip,
    flag,
    is_valid_number,
    local_wall_clock,
    nan_to_null,
    ordered,
    rolling,
    safe_ratio,
    with_rolling,
)

__all__ = [
    "EPS",
    "clip",
    "flag",
    "is_valid_number",
    "local_wall_clock",
    "nan_to_null",
    "ordered",
    "rolling",
    "safe_ratio",
    "with_rolling",
]
