"""Calendar and banding expressions, all built-in Spark functions (whole-stage codegen).

Times are ``timestamp_ntz`` wall-clock values, so nothing here depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# English weekday names, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Hard-coded age bands of the user dimension: (label, lowest age, highest age).
AGE_BANDS = [
    ("Under 18", None, 17),
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55+", 55, None),
]
UNKNOWN_AGE = "Unknown"


def _lookup(index: Column, names: list[str]) -> Column:
    """names[index - 1] as a CASE chain; NULL or out-of-range index gives NULL."""
    expr = None
    for i, name in enumerate(names, start=1):
        expr = F.when(index == i, F.lit(name)) if expr is None else expr.when(index == i, F.lit(name))
    return expr


def time_of_day_micros(ts: Column) -> Column:
    """Microseconds since midnight of a wall-clock timestamp, fractions kept (0..86,399,999,999)."""
    seconds = F.extract(F.lit("SECOND"), ts)  # decimal seconds with the fraction
    return (
        F.hour(ts).cast("bigint") * MICROS_PER_HOUR
        + F.minute(ts).cast("bigint") * MICROS_PER_MINUTE
        + (seconds * MICROS_PER_SECOND).cast("bigint")
    )


def hour_of_micros(micros: Column) -> Column:
    return F.floor(micros / F.lit(MICROS_PER_HOUR)).cast("bigint")


def minute_of_micros(micros: Column) -> Column:
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_MINUTE)), F.lit(60)).cast("bigint")


def am_pm(hour: Column) -> Column:
    """'AM' below hour 12, otherwise 'PM' (a NULL hour is 'PM')."""
    return F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))


def to_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return ts.cast("date")


def iso_weekday(d: Column) -> Column:
    """ISO weekday number, Monday = 1 .. Sunday = 7."""
    return (F.weekday(d) + 1).cast("bigint")


def sunday_first_weekday(d: Column) -> Column:
    """Weekday number counted from Sunday = 1 to Saturday = 7."""
    return F.dayofweek(d).cast("bigint")


def weekday_name(number: Column) -> Column:
    """Name of weekday number 1..7 with 1 = 'Monday'; NULL stays NULL."""
    return _lookup(number, WEEKDAY_NAMES)


def month_name(month: Column) -> Column:
    """Full English month name of month 1..12; NULL stays NULL."""
    return _lookup(month, MONTH_NAMES)


def age_group(age: Column) -> Column:
    """Hard-coded age band; ends inclusive, negative ages fall under 18, NULL is 'Unknown'."""
    expr = None
    for label, low, high in AGE_BANDS:
        if low is None:
            cond = age <= high
        elif high is None:
            cond = age >= low
        else:
            cond = age.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_AGE))


def calendar_attributes(d: Column, iso: bool) -> list[Column]:
    """year, month, day, day_of_week, day_string, month_string of date ``d``.

    ``iso`` numbers weekdays Monday = 1; otherwise they count from Sunday = 1 while
    the names still start at 'Monday', the labelling of the as-written date dimension.
    """
    dow = iso_weekday(d) if iso else sunday_first_weekday(d)
    month = F.month(d).cast("bigint")
    return [
        F.year(d).cast("bigint").alias("year"),
        month.alias("month"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        dow.alias("day_of_week"),
        weekday_name(dow).alias("day_string"),
        month_name(month).alias("month_string"),
    ]


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, independent of any time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def ntz_from_epoch_micros(micros: Column) -> Column:
    """The wall-clock timestamp ``micros`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
