"""Column expressions shared by the queries: exact money, calendar and text rules."""

from salesmart.functions.dates import (
    date_key, day, day_name, iso_day_of_week, month_name, month_start,
)
from salesmart.functions.money import AMOUNT, mean, pct, round_half_up, rounded_ratio
from salesmart.functions.text import customer_code, full_name, name_key

__all__ = [
    "AMOUNT", "customer_code", "date_key", "day", "day_name", "full_name",
    "iso_day_of_week", "mean", "month_name", "month_start", "name_key", "pct",
    "round_half_up", "rounded_ratio",
]
