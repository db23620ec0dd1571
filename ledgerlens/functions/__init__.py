"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from ledgerlens.functions.columns import (
    is_infinite,
    is_missing_value,
    normalize_label,
    percent_label,
    statement_type_of,
    strict_date,
    trillions_label,
)

__all__ = [
    "is_infinite",
    "is_missing_value",
    "normalize_label",
    "percent_label",
    "statement_type_of",
    "strict_date",
    "trillions_label",
]
