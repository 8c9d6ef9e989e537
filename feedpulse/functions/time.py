"""Time truncation and epoch conversion that do not depend on the session time zone.

Buckets are computed on epoch seconds, so a minute is a UTC minute whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a TIMESTAMP_NTZ literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


# Epoch seconds of 10000-01-01T00:00:00 UTC, the first instant past year 9999.
END_OF_YEAR_9999 = 253402300800


def cut_to_second(ts: Column) -> Column:
    """A TIMESTAMP cut down to its whole second."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def cut_to_minute(ts: Column, width_seconds: int = 60) -> Column:
    """A TIMESTAMP cut down to the start of its UTC minute (or of a wider tumbling window)."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(width_seconds)))


def minute_of_ntz(ts: Column) -> Column:
    """A TIMESTAMP_NTZ from 1970 on, cut down to the start of its minute."""
    return F.timestamp_add("MINUTE", F.timestamp_diff("MINUTE", epoch_ntz(), ts), epoch_ntz())


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """Epoch seconds (an exact decimal) as a UTC wall-clock TIMESTAMP_NTZ to the microsecond.

    Values before 1970 or after year 9999 give NULL instead of overflowing.
    """
    micros = F.round(seconds * F.lit(1_000_000), 0)
    in_range = (seconds >= F.lit(0)) & (micros < F.lit(END_OF_YEAR_9999 * 1_000_000))
    return F.when(in_range, F.timestamp_add("MICROSECOND", micros.try_cast("bigint"), epoch_ntz()))
