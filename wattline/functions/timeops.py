"""Time conversions that do not depend on the session time zone.

Spark renders ``TIMESTAMP`` values and casts them to wall clocks through
``spark.sql.session.timeZone``. The helpers below go through epoch
microseconds and ``TIMESTAMP_NTZ`` arithmetic instead, so a job gives the
same rows whatever zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: First and last epoch millisecond that a timestamp holds.
YEARS_1_TO_9999_MS = (-62135596800000, 253402300799999)


def epoch_ntz() -> Column:
    """The Unix epoch as a TIMESTAMP_NTZ literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_from_micros(micros: Column) -> Column:
    """UTC wall clock (TIMESTAMP_NTZ) of epoch microseconds."""
    return F.timestamp_add("MICROSECOND", micros, epoch_ntz())


def micros_of_ntz(wall: Column) -> Column:
    """Epoch microseconds of a wall clock read as UTC."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), wall)


def instant_from_micros(micros: Column) -> Column:
    """TIMESTAMP instant of epoch microseconds."""
    return F.timestamp_micros(micros)


def instant_to_wall(ts: Column, zone: str) -> Column:
    """Wall clock of an instant in ``zone`` (TIMESTAMP -> TIMESTAMP_NTZ)."""
    utc_wall = ntz_from_micros(F.unix_micros(ts))
    if zone == "UTC":
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def wall_to_instant(wall: Column, zone: str) -> Column:
    """Instant of a wall clock in ``zone`` (TIMESTAMP_NTZ -> TIMESTAMP).

    A wall time repeated by a clock change resolves to the earlier instant;
    use :func:`wall_time_status` to find such times first.
    """
    utc_wall = wall if zone == "UTC" else F.convert_timezone(F.lit(zone), F.lit("UTC"), wall)
    return instant_from_micros(micros_of_ntz(utc_wall))


def epoch_ms_to_wall(ms: Column, zone: str) -> Column:
    """Wall clock in ``zone`` of epoch milliseconds, millisecond precision kept; null outside the years 1 to 9999."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ntz_from_micros(F.when(ms.between(*YEARS_1_TO_9999_MS), ms) * F.lit(1000)))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(instant_to_wall(ts, "UTC"))


def calendar_parts(wall: Column) -> dict[str, Column]:
    """``date``, ``month`` and ``year`` of a wall clock."""
    return {
        "date": F.to_date(wall),
        "month": F.month(wall),
        "year": F.year(wall),
    }


def wall_time_status(wall: Column, zone: str) -> Column:
    """'skipped', 'repeated' or 'ok' for a wall time in ``zone``.

    A skipped time changes when converted to UTC and back. A repeated time
    comes back unchanged after converting to UTC, moving one hour either way
    and converting back, because the other reading of it lies there.
    """
    to_utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), wall)
    back = F.convert_timezone(F.lit("UTC"), F.lit(zone), to_utc)
    later = F.convert_timezone(F.lit("UTC"), F.lit(zone), to_utc + F.expr("INTERVAL 1 HOUR"))
    earlier = F.convert_timezone(F.lit("UTC"), F.lit(zone), to_utc - F.expr("INTERVAL 1 HOUR"))
    return (
        F.when(wall.isNull(), F.lit(None))
        .when(back != wall, F.lit("skipped"))
        .when((later == wall) | (earlier == wall), F.lit("repeated"))
        .otherwise(F.lit("ok"))
    )


def week_of_month(d: Column) -> Column:
    """ISO week of the date minus ISO week of its month's first day, plus one.

    Kept uncorrected: the result goes negative where ISO weeks wrap at a
    year end, as the published formula does.
    """
    return F.weekofyear(d) - F.weekofyear(F.trunc(d, "month")) + F.lit(1)


def epoch_number_to_micros(value: Column, unit_is_ms: Column) -> Column:
    """Epoch microseconds of a decimal epoch value in seconds or milliseconds.

    ``value`` is a DECIMAL column; fractions below a microsecond are
    cut, and times outside the years 1 to 9999 are null.
    """
    scaled = F.when(unit_is_ms, value * F.lit(1000)).otherwise(value * F.lit(1000000))
    micros = F.floor(scaled).try_cast("bigint")
    low, high = YEARS_1_TO_9999_MS
    return F.when(micros.between(low * 1000, high * 1000), micros)
