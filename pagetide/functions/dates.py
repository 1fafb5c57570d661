"""UTC date arithmetic and strict parsing of the input date formats."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60


@dataclass(frozen=True)
class Span:
    """A time interval. Months are calendar months and are applied after the other fields."""

    months: int = 0
    days: int = 0
    hours: int = 0
    minutes: int = 0

    def __neg__(self) -> "Span":
        return Span(-self.months, -self.days, -self.hours, -self.minutes)


def partition_day() -> Column:
    """Build a date from the `year`, `month` and `day` partition columns."""
    return F.expr("make_date(year, month, day)")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def midnight(day: Column | str) -> Column:
    """Return 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def end_of_day(day: Column | str) -> Column:
    """Return 00:00 UTC on the following date."""
    return midnight(F.date_add(day, 1))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(1_000_000)
    )


def shift_date(day: Column | str, span: Span) -> Column:
    """Add `span` to the start of a date and truncate the result to midnight UTC."""
    whole_days = span.days + (span.hours * 60 + span.minutes) * 60 // SECONDS_PER_DAY
    return midnight(F.add_months(F.date_add(day, whole_days), span.months))


def cohort_date(text: Column) -> Column:
    """Parse a strict `YYYY_MM_DD` date, returning null if invalid."""
    is_well_formed = text.rlike(r"\A\d{4}_\d\d_\d\d\z")
    return F.when(is_well_formed, F.translate(text, "_", "-").try_cast("date"))


def iso_timestamp(text: Column) -> Column:
    """Parse a strict `YYYY-MM-DDTHH:MM:SSZ` timestamp, returning null if invalid."""
    is_well_formed = text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z")
    return F.when(is_well_formed, text.try_cast("timestamp"))


def compact_timestamp(text: Column) -> Column:
    """Parse a 14-digit `yyyyMMddHHmmss` UTC timestamp, returning null if invalid."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyyMMddHHmmssX"))
    return F.when(text.rlike(r"\A\d{14}\z"), parsed)


def normalize_dates(text: Column) -> Column:
    """Normalize a cohort date, ISO timestamp or compact timestamp to a UTC date for comparison."""
    timestamp = F.coalesce(iso_timestamp(text), compact_timestamp(text))
    return F.coalesce(cohort_date(text), utc_date(timestamp))
