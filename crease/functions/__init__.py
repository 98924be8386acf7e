"""Column expressions shared by the reports."""

from crease.functions.metrics import (
    count_where,
    economy,
    half_up,
    lenient_int,
    per_match,
    python_round_1,
    ratio,
    strike_rate,
    sum_or_null,
)
from crease.functions.student import student_t

__all__ = [
    "count_where",
    "economy",
    "half_up",
    "lenient_int",
    "per_match",
    "python_round_1",
    "ratio",
    "strike_rate",
    "student_t",
    "sum_or_null",
]
