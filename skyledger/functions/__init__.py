"""Column expressions shared by every job: text cleaning, parsing and business measures."""

from skyledger.functions.cleaning import (
    joined_key,
    parse_decimal_text,
    parse_int_text,
    run_timestamp,
    trimmed,
)
from skyledger.functions.measures import (
    BOOKED,
    CANCELLED,
    FINISHED,
    QUALIFYING_STATUSES,
    cancelled_flag,
    gross_booking_value,
    haversine_km,
    price_band,
    realized_revenue,
    safe_ratio,
    size_band,
)

__all__ = [
    "BOOKED",
    "CANCELLED",
    "FINISHED",
    "QUALIFYING_STATUSES",
    "cancelled_flag",
    "gross_booking_value",
    "haversine_km",
    "joined_key",
    "parse_decimal_text",
    "parse_int_text",
    "price_band",
    "realized_revenue",
    "run_timestamp",
    "safe_ratio",
    "size_band",
    "trimmed",
]
