"""Text cleaning and lenient parsing, as JVM-side column expressions.

Everything here is a plain ``Column`` so it stays inside whole-stage codegen;
no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional minus, digits, at most two decimals.
DECIMAL_TEXT_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
# A plain integer: optional minus, digits only.
INTEGER_TEXT_PATTERN = r"\A-?[0-9]+\z"


def trimmed(col: Column | str) -> Column:
    """Remove leading and trailing spaces (not tabs); NULL stays NULL."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def parse_decimal_text(col: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Read text such as ``'149.90'`` or ``' -20 '`` as a decimal.

    Values that are not a plain decimal number with at most ``scale`` decimals
    (``'n/a'``, ``''``, ``'1,234.50'``) become NULL instead of failing the job,
    whatever the session's ANSI setting.
    """
    text = trimmed(col)
    pattern = DECIMAL_TEXT_PATTERN if scale == 2 else rf"^-?[0-9]+(\.[0-9]{{1,{scale}}})?$"
    return F.when(text.rlike(pattern), text.try_cast(T.DecimalType(precision, scale)))


def parse_int_text(col: Column | str) -> Column:
    """Read text such as ``'9'`` as an int; anything else (``'9.5'``, ``'x'``, overflow) is NULL."""
    text = trimmed(col)
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast(T.IntegerType()))


def joined_key(left: Column, right: Column, sep: str) -> Column:
    """``left || sep || right``: NULL when either side is NULL (unlike ``concat_ws``)."""
    return F.concat(left, F.lit(sep), right)


def run_timestamp(ts: _dt.datetime | None = None) -> Column:
    """The run's timestamp: one value for every row a run stamps.

    ``current_timestamp()`` is folded to a single value per query; passing an
    explicit instant pins it across the several queries of one run.
    """
    if ts is None:
        return F.current_timestamp()
    return F.lit(ts).cast(T.TimestampType())


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), ts))


def epoch_micros_of_wall_clock(ntz: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock (timestamp_ntz) value."""
    # Differences of timestamps would pass through the session's time zone; date and time fields don't.
    minutes = (F.unix_date(F.to_date(ntz)).cast("bigint") * 24 + F.hour(ntz)) * 60 + F.minute(ntz)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ntz) * 1_000_000).cast("bigint")


def local_to_instant(local: Column, zone: Column) -> Column:
    """Read a local wall-clock time in ``zone`` as a UTC instant (timestamp).

    A time in a repeated daylight-saving hour takes the earlier instant; a time
    in a skipped hour moves forward by the gap. The result does not depend on
    the session time zone.
    """
    utc_wall = F.convert_timezone(zone, F.lit("UTC"), local)
    return F.timestamp_micros(epoch_micros_of_wall_clock(utc_wall))
