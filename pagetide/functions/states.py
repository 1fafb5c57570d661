"""Column expressions for protection states, which map protection type to level."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_state(state: Column | str) -> Column:
    """Format a state as `;`-separated `type=level` pairs sorted by type. Null levels are empty."""
    pairs = F.transform(
        F.sort_array(F.map_entries(state)),
        lambda entry: F.concat(
            entry["key"], F.lit("="), F.coalesce(entry["value"], F.lit(""))
        ),
    )
    return F.array_join(pairs, ";")


def format_state_or_null(state: Column | str) -> Column:
    """Like `format_state`, but return null for an empty state."""
    return F.when(F.size(state) > 0, format_state(state))


def state_diff(state: Column, other: Column) -> Column:
    """Return entries of `state` that are missing or differ in `other` (treated as empty if null)."""
    return F.map_filter(
        state, lambda key, level: ~level.eqNullSafe(F.try_element_at(other, key))
    )


def is_protecting(level: Column) -> Column:
    """Check whether a level is an active restriction. Null and empty (lifted) levels are not."""
    return F.coalesce(level != "", F.lit(False))
