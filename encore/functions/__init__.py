"""Column expressions shared by the jobs: calendar labels, money and names."""

from encore.functions.calendar import (
    day_of_week_from_sunday,
    month_index,
    quarter_index,
    week_start,
    year_month,
    year_quarter,
)
from encore.functions.money import as_money, line_amount, money_sum, money_total
from encore.functions.text import full_name

__all__ = [
    "day_of_week_from_sunday",
    "full_name",
    "line_amount",
    "money_sum",
    "money_total",
    "as_money",
    "month_index",
    "quarter_index",
    "week_start",
    "year_month",
    "year_quarter",
]
