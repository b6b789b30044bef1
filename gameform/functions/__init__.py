"""Column expressions used across the operators (all JVM-side built-ins)."""

from gameform.functions.scalars import (
    FORM_BIN_EDGES,
    FORM_BIN_LABELS,
    bin_label,
    bin_order,
    decimal_mean,
    decimal_round,
    nan_to_null,
    pass_rate,
    point_diff,
    strict_date,
    turnovers,
    win_label,
)

__all__ = [
    "FORM_BIN_EDGES",
    "FORM_BIN_LABELS",
    "bin_label",
    "bin_order",
    "decimal_mean",
    "decimal_round",
    "nan_to_null",
    "pass_rate",
    "point_diff",
    "strict_date",
    "turnovers",
    "win_label",
]
