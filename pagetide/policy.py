"""Thresholds and study settings that define the published metrics."""

from dataclasses import dataclass
from datetime import date

SITE_FAMILY = "encyclopedia"
STUDY_LANG = "en"

# Daily counts must exceed RETENTION_THRESHOLD to be stored and PRIVACY_FLOOR to be published.
RETENTION_THRESHOLD = 100
PRIVACY_FLOOR = 500

# The wiki suppresses watcher counts below this value.
WATCHER_FLOOR = 30

# Maximum number of revisions that a single revert can undo.
REVERT_RADIUS = 15

# Length in days of the comparison windows before and after an article's first report.
STUDY_DAYS = 14


@dataclass(frozen=True)
class ProtectionScope:
    """The wiki and the two dump dates that a protection study covers."""

    wiki_db: str = "enwiki"
    start: date = date(2020, 3, 1)
    end: date = date(2020, 5, 1)


def check_privacy_threshold(threshold: int) -> None:
    """Raise ValueError if the threshold would publish counts small enough to identify readers."""
    if threshold < PRIVACY_FLOOR:
        raise ValueError(
            f"privacy threshold {threshold} is below the floor of {PRIVACY_FLOOR}"
        )
