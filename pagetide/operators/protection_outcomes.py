"""Protection outcomes for reported articles. `states` is the output of `replay_states`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.columns import row_count, create_values_df
from pagetide.functions.dates import utc_date
from pagetide.functions.formats import format_share
from pagetide.functions.states import is_protecting, state_diff, format_state_or_null
from pagetide.operators.edits import EDIT_METRICS
from pagetide.operators.protections import with_edit_level
from pagetide.operators.statistics import estimate_survival_curve
from pagetide.policy import WATCHER_FLOOR

DIRECTIONS = ("same", "increased", "decreased")
STATUSES = ("always", "became", "lifted", "neither")


def describe_states(states: DataFrame) -> DataFrame:
    """Format both states and their diff as text. A changed level is both added and removed."""
    before, after = F.col("before"), F.col("after")
    return states.withColumns(
        {"added": state_diff(after, before), "removed": state_diff(before, after)}
    ).select(
        "page_id",
        "first_date",
        format_state_or_null(before).alias("state_before"),
        format_state_or_null(after).alias("state_after"),
        format_state_or_null("added").alias("added"),
        format_state_or_null("removed").alias("removed"),
    )


def classify_protection_direction(states: DataFrame) -> DataFrame:
    """Label each page by whether its number of protection types rose, fell or stayed the same."""
    direction = """
        CASE WHEN size(after) > size(before) THEN 'increased'
             WHEN size(after) < size(before) THEN 'decreased'
             ELSE 'same' END AS direction"""
    return states.selectExpr("page_id", direction)


def count_protection_directions(states: DataFrame) -> DataFrame:
    """Count the pages whose number of protection types rose, fell or stayed the same."""
    counts = classify_protection_direction(states).selectExpr(
        "count(*) AS cohort",
        *(f"count_if(direction = '{name}') AS {name}" for name in DIRECTIONS),
    )
    return (
        counts.unpivot("cohort", list(DIRECTIONS), "direction", "pages")
        .selectExpr("direction", "pages", "try_divide(pages, cohort) AS share")
        .withColumn("label", format_share(F.col("pages"), F.col("share")))
    )


def state_frequencies(states: DataFrame, cohort: DataFrame) -> DataFrame:
    """Count pages by full protection state, at the first report and afterwards."""
    return (
        states.selectExpr(
            "stack(2, 'before', before, 'after', after) AS (phase, levels)"
        )
        .select(
            "phase",
            F.coalesce(format_state_or_null("levels"), F.lit("none")).alias("state"),
        )
        .groupBy("phase", "state")
        .agg(F.count("*").alias("pages"))
        .withColumn("share", _cohort_share(cohort))
    )


def change_signatures(states: DataFrame, cohort: DataFrame) -> DataFrame:
    """Count pages per set of added or removed protections, with totals under signature `all`."""
    signatures = describe_states(states).selectExpr(
        """stack(5,
            'added', added,
            'removed', removed,
            'added', nvl2(added, 'all', NULL),
            'removed', nvl2(removed, 'all', NULL),
            'unchanged', if(added IS NULL AND removed IS NULL, 'all', NULL)
        ) AS (kind, signature)""",
        "1 AS pages",
    )
    kinds = create_values_df(
        states.sparkSession, "kind", ["added", "removed", "unchanged"]
    )
    return (
        signatures.filter("signature IS NOT NULL")
        .union(kinds.selectExpr("kind", "'all'", "0"))
        .groupBy("kind", "signature")
        .agg(F.sum("pages").alias("pages"))
        .withColumn("share", _cohort_share(cohort))
    )


def estimate_time_to_protection(states: DataFrame, changes: DataFrame) -> DataFrame:
    """Estimate the share of pages still without edit protection, by days since their first report.

    Pages that were never protected are right-censored at the date of the last logged change.
    """
    protection_dates = (
        changes.filter(is_protecting(F.col("page_restrictions")["edit"]))
        .groupBy("page_id")
        .agg(F.collect_set(utc_date("changed_at")).alias("days"))
    )
    log_end = changes.select(utc_date(F.max("changed_at"))).scalar()
    durations = (
        states.filter(~is_protecting(F.col("before")["edit"]))
        .join(protection_dates, "page_id", "left")
        .withColumn(
            "event_date", F.expr("array_min(filter(days, day -> day > first_date))")
        )
        .select(
            F.datediff(F.coalesce("event_date", log_end), "first_date").alias("days"),
            F.col("event_date").isNotNull().alias("event"),
        )
    )
    return estimate_survival_curve(durations.filter("days >= 1")).selectExpr(
        "days", "at_risk", "events AS protected", "censored", "surviving AS open_share"
    )


def summarise_impact_by_status(
    states: DataFrame, edit_counts: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Compute mean edits, reverts and watcher growth by edit protection status before and after."""
    protected_before, protected_after = (
        is_protecting(F.col(state)["edit"]) for state in ("before", "after")
    )
    status = (
        F.when(protected_before & protected_after, "always")
        .when(protected_after, "became")
        .when(protected_before, "lifted")
        .otherwise("neither")
    )
    means = (
        states.select("page_id", status.alias("status"))
        .join(edit_counts, "page_id", "left")
        .join(deltas, "page_id", "left")
        .groupBy("status")
        .agg(
            F.count("*").alias("pages"),
            F.count("edits_before").alias("with_history"),
            *(F.avg(name).alias(name) for name in (*EDIT_METRICS, "watchers_delta")),
        )
    )
    statuses = create_values_df(states.sparkSession, "status", STATUSES)
    return statuses.join(means, "status", "left").fillna(
        {"pages": 0, "with_history": 0}
    )


def find_at_risk_pages(
    listings: DataFrame,
    page_info: DataFrame,
    start_tuples: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Return one wiki's listed page-days with few active watchers and no edit protection."""
    low_watcher_pages = page_info.filter("page_title IS NOT NULL").filter(
        F.coalesce("visitingwatchers", F.lit(0)) < WATCHER_FLOOR
    )
    page_days = (
        listings.join(low_watcher_pages, ["lang", "page_id"])
        .groupBy("dt", "page_id", "page_title")
        .agg(F.expr("sum(sviews) AS sviews"), F.expr("count(*) AS sources"))
    )
    enriched = with_edit_level(page_days, start_tuples, changes)
    return enriched.filter(~is_protecting(F.col("edit_level"))).drop("edit_level")


def _cohort_share(cohort: DataFrame) -> Column:
    return F.try_divide("pages", row_count(cohort))
