"""Reconstruct page protection history from the dumps (snapshots) and the change log.

A change only sets the level of a protection type, so replaying the log is a last-write-wins
aggregation per page and type and needs no iteration. Dump tuples and changes are deduplicated to at
most one row per page, type and day before joining the cohort, so frequently changed pages cannot
skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagetide.functions.columns import prevent_inlining
from pagetide.functions.dates import iso_timestamp, midnight, utc_date
from pagetide.functions.states import format_state
from pagetide.operators.skew import Slicing, get_first_n_rows, prefilter
from pagetide.policy import ProtectionScope
from pagetide.storage import materialize

PROTECTION_KEY = ["wiki_db", "page_id", "pr_type"]


def scope_change_log(
    log: DataFrame, scope: ProtectionScope = ProtectionScope()
) -> DataFrame:
    """Filter to one wiki's partitions from the start dump's month through the end dump's year."""
    year, month = F.col("year"), F.col("month")
    return log.filter(
        (F.col("wiki_db") == scope.wiki_db)
        & year.between(scope.start.year, scope.end.year)
        & ((year > scope.start.year) | (month >= scope.start.month))
    )


def filter_valid_changes(log: DataFrame) -> DataFrame:
    """Return events with a page ID and a valid timestamp, parsed into `changed_at`."""
    changed_at = prevent_inlining(iso_timestamp(F.col("meta.dt")))
    parsed = log.filter("page_id IS NOT NULL").withColumn("changed_at", changed_at)
    return parsed.filter("changed_at IS NOT NULL")


def filter_rejected_changes(log: DataFrame) -> DataFrame:
    """Return the events that `filter_valid_changes` drops."""
    return log.filter(
        F.col("page_id").isNull() | iso_timestamp(F.col("meta.dt")).isNull()
    )


def explode_level_settings(changes: DataFrame) -> DataFrame:
    """Explode each change into one row per type. A null level becomes empty, meaning lifted."""
    return changes.selectExpr(
        "*", "explode(page_restrictions) AS (pr_type, level)"
    ).selectExpr(
        *PROTECTION_KEY, "coalesce(level, '') AS pr_level", "changed_at", "change_id"
    )


def get_latest_settings(settings: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest setting for each combination of page, type and `extra_keys`."""
    group_cols = [*PROTECTION_KEY, *extra_keys]
    latest = settings.groupBy(*group_cols).agg(
        F.expr("max(struct(changed_at, change_id, pr_level)) AS last")
    )
    fields = [
        name
        for name in ("pr_level", "changed_at", "change_id")
        if name not in extra_keys
    ]
    return latest.select(*group_cols, *(f"last.{name}" for name in fields))


def get_end_of_day_levels(changes: DataFrame) -> DataFrame:
    """Return the end-of-day level per page and type for each day `dt` with a change."""
    return get_latest_settings(
        explode_level_settings(changes).withColumn("dt", utc_date("changed_at")), "dt"
    )


def describe_events(log: DataFrame) -> DataFrame:
    """Return events with their timestamp and levels as text, keeping duplicate and invalid rows."""
    return log.select(
        "change_id",
        "page_id",
        F.col("meta.dt").alias("log_timestamp"),
        format_state("page_restrictions").alias("restrictions"),
    )


def get_first_n_changes(log: DataFrame, n: int = 100_000) -> DataFrame:
    """Return the first `n` events by page and log timestamp, applying the limit before numbering."""
    events = describe_events(log)
    sort_cols = ["page_id", "log_timestamp", "change_id"]
    row_no = F.row_number().over(Window.orderBy(*sort_cols)).cast("long")
    return get_first_n_rows(events, sort_cols, n).select(
        row_no.alias("row_no"), *events.columns
    )


def deduplicate_tuples(tuples: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the last tuple in file order per dump, page, type and `extra_keys`."""
    group_cols = ["snapshot_date", "page_id", "pr_type", *extra_keys]
    return (
        tuples.withColumnRenamed("pr_page", "page_id")
        .groupBy(*group_cols)
        .agg(F.expr("max(struct(line_no, tuple_no, pr_level, expires_at)) AS last"))
        .select(*group_cols, "last.*")
    )


def get_cohort_restrictions(tuples: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the last tuple per dump, cohort page, type and expiry date, with `first_date`."""
    filtered = prefilter(tuples, cohort.selectExpr("page_id AS pr_page"), ["pr_page"])
    with_expiry = filtered.withColumn("expires_on", utc_date("expires_at"))
    return deduplicate_tuples(with_expiry, "expires_on").join(cohort, "page_id")


def drop_expired(restrictions: DataFrame) -> DataFrame:
    """Drop restrictions that expired before the date of the page's first report."""
    return restrictions.filter("expires_on IS NULL OR expires_on >= first_date")


def get_snapshot_levels(tuples: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the level of the last unexpired tuple per dump, cohort page and type."""
    unexpired = deduplicate_tuples(
        drop_expired(get_cohort_restrictions(tuples, cohort))
    )
    return unexpired.select("snapshot_date", "page_id", "pr_type", "pr_level")


def build_snapshot_state(levels: DataFrame) -> DataFrame:
    """Aggregate protection levels into one state per dump and page."""
    states = levels.groupBy("snapshot_date", "page_id").agg(
        F.expr("map_from_entries(collect_list(struct(pr_type, pr_level))) AS levels")
    )
    return states.select(
        "snapshot_date",
        "page_id",
        format_state("levels").alias("state"),
        F.expr("size(levels) AS n_types"),
        F.expr("levels['edit'] AS edit_level"),
        F.expr("levels['move'] AS move_level"),
    )


def pivot_snapshot_by_type(
    levels: DataFrame, types: Sequence[str] | None = None
) -> DataFrame:
    """Pivot levels to one row per dump and page, with a column per type (default: all present)."""
    by_type = levels.groupBy("snapshot_date", "page_id").pivot(
        "pr_type", types and list(types)
    )
    return by_type.agg(F.max("pr_level"))


def level_counts(levels: DataFrame) -> DataFrame:
    """Count pages per dump, type and level."""
    return levels.groupBy("snapshot_date", "pr_type", "pr_level").agg(
        F.count("*").alias("pages")
    )


def get_cohort_changes(changes: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the end-of-day levels of cohort pages, with each page's `first_date`."""
    return get_end_of_day_levels(prefilter(changes, cohort, ["page_id"])).join(
        cohort, "page_id"
    )


def replay_states(
    cohort: DataFrame, start_levels: DataFrame, changes: DataFrame
) -> DataFrame:
    """Replay the change log to compute each cohort page's `before` and `after` states.

    `before` is the state at the end of the first report day and `after` is the final state. Both
    are maps from type to level, replayed independently over the start dump. Entries are never
    deleted from a state, and logged levels never expire because the log has no expiry times.
    """
    # Snapshot levels have a null timestamp, which sorts before every logged change.
    snapshot_levels = start_levels.selectExpr(
        "page_id", "pr_type", "pr_level", "true AS early"
    )
    log_levels = get_cohort_changes(changes, cohort).selectExpr(
        "page_id", "pr_type", "pr_level", "dt <= first_date AS early", "changed_at"
    )
    states = (
        log_levels.unionByName(snapshot_levels, allowMissingColumns=True)
        .groupBy("page_id", "pr_type")
        .agg(
            F.expr(
                "max(if(early, struct(changed_at, pr_level), NULL)).pr_level AS at_first"
            ),
            F.expr("max(struct(changed_at, pr_level)).pr_level AS at_last"),
        )
        .groupBy("page_id")
        .agg(
            F.expr(
                "collect_list(nvl2(at_first, struct(pr_type, at_first), NULL)) AS before"
            ),
            F.expr("collect_list(struct(pr_type, at_last)) AS after"),
        )
    )
    return cohort.join(states, "page_id", "left").selectExpr(
        *cohort.columns,
        "coalesce(map_from_entries(before), map()) AS before",
        "coalesce(map_from_entries(after), map()) AS after",
    )


def with_edit_level(
    page_days: DataFrame, start_tuples: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add the page's end-of-day `edit_level` to each `(page_id, dt)` row, or null if it has none.

    Uses the latest change on or before that day. If there is none, falls back to the start dump,
    unless its tuple expired before the day began.
    """
    log_levels = (
        get_end_of_day_levels(changes)
        .filter("pr_type = 'edit'")
        .selectExpr("page_id", "dt", "struct(dt, pr_level) AS _set")
    )
    snapshot_levels = deduplicate_tuples(
        start_tuples.filter("pr_type = 'edit'")
    ).select("page_id", "pr_level", "expires_at")
    unexpired = F.coalesce(F.col("expires_at") >= midnight("dt"), F.lit(True))
    level = F.coalesce("_latest.pr_level", F.when(unexpired, F.col("pr_level")))
    return (
        page_days.unionByName(log_levels, allowMissingColumns=True)
        .withColumn(
            "_latest", F.max("_set").over(Window.partitionBy("page_id").orderBy("dt"))
        )
        .filter("_set IS NULL")
        .join(snapshot_levels, "page_id", "left")
        .select(*page_days.columns, level.alias("edit_level"))
    )


def build_level_intervals(changes: DataFrame) -> DataFrame:
    """Convert the change log into an SCD Type 2 table of protection levels per page and type."""

    def add_previous_level(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous", F.lag("pr_level").over(window))

    def add_valid_to(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("valid_to", F.lead("changed_at").over(window))

    settings = materialize(
        get_latest_settings(explode_level_settings(changes), "changed_at")
    )
    slicing = Slicing(settings, PROTECTION_KEY, ["changed_at"])
    transitions = slicing.with_neighbours(settings, 1, add_previous_level).filter(
        "NOT pr_level <=> previous"
    )
    return slicing.with_neighbours(
        slicing.reusable(transitions), 1, add_valid_to
    ).selectExpr(
        *PROTECTION_KEY, "changed_at AS valid_from", "valid_to", "pr_level", "change_id"
    )


def reconcile_replay(
    tuples: DataFrame, changes: DataFrame, scope: ProtectionScope = ProtectionScope()
) -> DataFrame:
    """Find pages and types where the log replayed over the start dump differs from the end dump."""
    join_keys = ["page_id", "pr_type"]
    end_ts = midnight(F.lit(scope.end))
    tuple_struct = F.struct("line_no", "tuple_no", "pr_level", "expires_at")
    dumps = (
        tuples.withColumnRenamed("pr_page", "page_id")
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(F.col("snapshot_date") == scope.start, tuple_struct)).alias(
                "at_start"
            ),
            F.max(F.when(F.col("snapshot_date") == scope.end, tuple_struct)).alias(
                "at_end"
            ),
        )
    )
    log_levels = get_latest_settings(
        explode_level_settings(changes.filter(F.col("changed_at") < end_ts))
    )
    finding = (
        F.when(F.col("replayed_level").isNull(), "only_dumped")
        .when(F.col("dumped_level").isNotNull(), "other_level")
        .when(
            F.col("pr_level").isNull() & (F.col("at_start.expires_at") < end_ts),
            "expired",
        )
        .otherwise("only_replayed")
    )
    return (
        dumps.join(log_levels, join_keys, "full")
        .selectExpr(
            "*",
            "nullif(coalesce(pr_level, at_start.pr_level), '') AS replayed_level",
            "nullif(at_end.pr_level, '') AS dumped_level",
        )
        .filter("NOT replayed_level <=> dumped_level")
        .select(*join_keys, "replayed_level", "dumped_level", finding.alias("finding"))
    )
