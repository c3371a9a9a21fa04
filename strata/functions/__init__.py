"""Scalar column helpers."""

from strata.functions.columns import (
    band,
    date_from_parts,
    duration_minutes,
    exact_money,
    hour_from_text,
    month_text,
    parse_decimal_comma,
    percent_half_up,
    safe_ratio,
    weekday_label,
    weekday_order,
    within_bounds,
)

__all__ = [
    "band",
    "date_from_parts",
    "duration_minutes",
    "exact_money",
    "hour_from_text",
    "month_text",
    "parse_decimal_comma",
    "percent_half_up",
    "safe_ratio",
    "weekday_label",
    "weekday_order",
    "within_bounds",
]
