"""Column expressions: every function here returns a ``Column`` built from
Spark's own functions, so it stays inside whole-stage code generation."""

from cartlens.functions.calendar import (
    epoch_date,
    epoch_hour,
    epoch_timestamp,
    iso_weekday,
    period_label,
)
from cartlens.functions.text import contains_flag, normalized_token, token_overlap

__all__ = [
    "contains_flag",
    "epoch_date",
    "epoch_hour",
    "epoch_timestamp",
    "iso_weekday",
    "normalized_token",
    "period_label",
    "token_overlap",
]
