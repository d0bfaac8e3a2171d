"""Column-level helpers shared by the operators."""

from retentio.functions.rounding import (
    days_between,
    exact_days_rounded,
    hundredths_of_day,
    micros_between,
    money,
    ratio_half_even,
    round_half_even,
    scaled_half_even,
)
from retentio.functions.text import normalize_customer_id, parse_text_timestamp, strip_text

__all__ = [
    "days_between",
    "exact_days_rounded",
    "hundredths_of_day",
    "micros_between",
    "money",
    "normalize_customer_id",
    "parse_text_timestamp",
    "ratio_half_even",
    "round_half_even",
    "scaled_half_even",
    "strip_text",
]
