"""Scalar column expressions: units, calendar, codes and delivery ranking.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between kelvin and degrees Celsius.
KELVIN_OFFSET = 273.15

# Experiment version of a final (quality-controlled) delivery; every other
# version counts as preliminary and is replaced once a final copy arrives.
FINAL_EXPVER = "0001"

_MICROS_PER_DAY = 86_400_000_000
# Weight of the final-version flag in the delivery rank: larger than any
# microsecond timestamp between the years 1685 and 2255.
_FINAL_WEIGHT = 1 << 60


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def kelvin_to_celsius(c: Column | str) -> Column:
    """Kelvin to degrees Celsius in double precision; NaN and NULL give NULL."""
    return nan_to_null(_col(c).cast("double")) - F.lit(KELVIN_OFFSET)


def calendar_year(c: Column | str) -> Column:
    """Calendar year of a time stamp (or time text), read without a zone shift."""
    return F.year(_col(c).cast("timestamp_ntz"))


def parse_m49(c: Column | str) -> Column:
    """Zero-padded numeric country code to its integer M49 value.

    '004' gives 4 and '000' gives 0.  A code holding anything but the digits
    0-9 fails the query instead of turning into NULL.  NULL stays NULL.
    """
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c.rlike("^[0-9]+$"), c.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit("country code is not all digits: "), c)).cast("int"))
    )


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less time stamp.

    Computed from the date and clock fields, so the session time zone (and its
    daylight-saving gaps) cannot reorder values.
    """
    c = _col(c).cast("timestamp_ntz")
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (
        F.hour(c).cast("long") * 3_600_000_000
        + F.minute(c).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    )
    return days * _MICROS_PER_DAY + clock


def delivery_rank(expver: Column | str = "expver", received_at: Column | str = "received_at",
                  final_expver: str = FINAL_EXPVER) -> Column:
    """One long that orders deliveries: final versions first, then latest arrival.

    Packing both criteria into a fixed-width value lets ``max_by`` run in a
    hash aggregate with map-side combining instead of a sort aggregate.
    """
    final = F.when(_col(expver) == F.lit(final_expver), F.lit(_FINAL_WEIGHT)).otherwise(F.lit(0)).cast("long")
    return final + ntz_micros(received_at)
