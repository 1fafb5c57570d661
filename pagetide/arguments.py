"""Parsing and validation of the date and language arguments passed to jobs."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

Day = date | str
Days = Day | Iterable[Day] | None
Langs = str | Iterable[str] | None


def yesterday() -> date:
    """Return the last complete UTC day."""
    return datetime.now(UTC).date() - timedelta(days=1)


def parse_day(day: Day) -> date:
    """Convert a date or `YYYY-MM-DD` string to a date. Raise ValueError if it is invalid."""
    try:
        return date.fromisoformat(str(day))
    except ValueError:
        raise ValueError(f"{day!r} is not a real date written YYYY-MM-DD") from None


def parse_days(days: Days) -> list[date]:
    """Parse one or more days into a sorted, deduplicated list. None means yesterday."""
    if days is None:
        return [yesterday()]
    if isinstance(days, Day):
        return [parse_day(days)]
    return sorted({parse_day(day) for day in days})


def day_range(first_day: Day, last_day: Day) -> list[date]:
    """Return every date from `first_day` to `last_day`, inclusive."""
    start = parse_day(first_day)
    end = parse_day(last_day)
    if start > end:
        raise ValueError(f"the first day, {start}, is after the last day, {end}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def parse_langs(langs: Langs) -> list[str] | None:
    """Normalize languages to a sorted, deduplicated list. None (all languages) passes through."""
    if langs is None:
        return None
    return [langs] if isinstance(langs, str) else sorted(set(langs))
