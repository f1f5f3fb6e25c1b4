"""Column expressions shared by the operators."""

from gridrisk.functions.scalar import (
    FINAL_EXPVER,
    KELVIN_OFFSET,
    calendar_year,
    delivery_rank,
    kelvin_to_celsius,
    nan_to_null,
    ntz_micros,
    parse_m49,
)

__all__ = [
    "FINAL_EXPVER",
    "KELVIN_OFFSET",
    "calendar_year",
    "delivery_rank",
    "kelvin_to_celsius",
    "nan_to_null",
    "ntz_micros",
    "parse_m49",
]
