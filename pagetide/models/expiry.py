"""Estimate protection expiry times. The log omits them, so durations are estimated from dumps.

A dump records exact durations, but short protections usually expire before the next dump. To
correct this survivorship bias, the Kaplan-Meier estimator uses delayed entry (left truncation):
each protection enters the risk set at its age in the dump.

A dump may also omit active protections. Its coverage is the number it contains divided by the
number expected to still be active, which includes nearly all recently set protections. Absence from
a dump is evidence of expiry only to the extent that incomplete coverage does not explain it.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagetide.functions.dates import (
    SECONDS_PER_DAY,
    add_seconds,
    midnight,
    seconds_between,
)
from pagetide.operators import protections
from pagetide.operators.skew import Slicing
from pagetide.storage import materialize

# Lower bound on the risk set size, so a few protections cannot dominate the rest of the curve.
MIN_AT_RISK = 10
# Cap coverage below 1, since a protection missing from a dump may still have been active.
MAX_COVERAGE = 0.999


def estimate_expiries(dump_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per logged protection of a wiki, with `expires_at` (null if indefinite).

    `basis` is the source of the estimate: `dumped` if the next dump records it, `absent` if that
    dump omits it (the median duration given its absence), and `typical` if no dump is informative
    (the median for its level). `ended_at` is the earlier of the expiry and the next logged change.
    """
    observations = materialize(build_observations(dump_rows, changes))
    join_key = F.struct("pr_level", "basis", "snapshot_date", "age").alias("case")
    is_dumped = F.col("basis") == "dumped"
    estimated_expiry = add_seconds(
        "protected_at", F.col("median_days") * SECONDS_PER_DAY
    )
    return (
        observations.select("*", join_key)
        .join(
            _estimate_conditional_durations(observations).select(
                join_key, "median_days", "lasting"
            ),
            "case",
        )
        .withColumn(
            "expires_at",
            F.when(is_dumped, F.col("dumped_expiry")).otherwise(estimated_expiry),
        )
        .selectExpr(
            "change_id",
            "page_id",
            "pr_type",
            "pr_level",
            "protected_at",
            "basis",
            "if(basis = 'dumped', double(dumped_expiry IS NULL), lasting) AS indefinite_chance",
            "expires_at",
            "least(expires_at, superseded_at) AS ended_at",
        )
    )


def build_observations(dump_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Join each protection to the next dump, adding its `age`, `basis` and duration in `days`."""

    def add_superseded_at(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("superseded_at", F.lead("changed_at").over(window))

    settings = materialize(
        protections.get_latest_settings(
            protections.explode_level_settings(changes), "changed_at"
        )
    )
    dumped_protections = materialize(
        protections.deduplicate_tuples(dump_rows)
    ).selectExpr(
        "snapshot_date",
        "page_id",
        "pr_type",
        "pr_level AS dumped_level",
        "expires_at AS dumped_expiry",
    )
    eligible_snapshots = F.filter(
        "snapshots",
        lambda day: (midnight(day) > F.col("protected_at"))
        & F.coalesce(midnight(day) <= F.col("superseded_at"), F.lit(True)),
    )
    basis_sql = """
        CASE WHEN dumped_expiry <= protected_at THEN 'typical'
             WHEN dumped_level = pr_level THEN 'dumped'
             WHEN dumped_level IS NULL AND snapshot_date IS NOT NULL THEN 'absent'
             ELSE 'typical' END"""
    age_days = F.floor(
        seconds_between("protected_at", midnight("snapshot_date")) / SECONDS_PER_DAY
    )
    duration_days = F.ceil(
        seconds_between("protected_at", "dumped_expiry") / SECONDS_PER_DAY
    )
    return (
        Slicing(settings, protections.PROTECTION_KEY, ["changed_at"])
        .with_neighbours(settings, 1, add_superseded_at)
        .filter("pr_level != ''")
        .withColumnRenamed("changed_at", "protected_at")
        .withColumn(
            "snapshots",
            dumped_protections.select(F.collect_set("snapshot_date")).scalar(),
        )
        .withColumn("snapshot_date", F.array_min(eligible_snapshots))
        .join(dumped_protections, ["snapshot_date", "page_id", "pr_type"], "left")
        .withColumns(
            {"basis": F.expr(basis_sql), "age": age_days, "days": duration_days}
        )
        .withColumn("held", F.expr("basis = 'dumped' AND (days IS NULL OR days > age)"))
        .drop("snapshots")
    )


def estimate_duration_curves(observations: DataFrame) -> DataFrame:
    """Estimate a Kaplan-Meier `curve` per level: the fraction expired (`gone`) within `days`.

    Aggregating to one row per level and distinct day count bounds the window and curve sizes.
    """
    level_window = Window.partitionBy("pr_level").orderBy("days")
    at_risk = F.sum(F.col("entering") - F.col("ending")).over(level_window) + F.col(
        "ending"
    )
    return (
        observations.filter("held")
        .selectExpr(
            "pr_level",
            "stack(2, age + 1, 1, 0, days, 0, 1) AS (days, entering, ending)",
        )
        .filter("days IS NOT NULL")
        .groupBy("pr_level", "days")
        .agg(F.expr("sum(entering) AS entering"), F.expr("sum(ending) AS ending"))
        .withColumn("hazard", F.col("ending") / F.greatest(at_risk, F.lit(MIN_AT_RISK)))
        .withColumn("gone", 1 - F.product(1 - F.col("hazard")).over(level_window))
        .groupBy("pr_level")
        .agg(F.expr("sort_array(collect_list(struct(days, gone))) AS curve"))
    )


def _estimate_conditional_durations(observations: DataFrame) -> DataFrame:
    """Estimate `median_days` and `lasting`, P(never expires), per level, basis, dump and age."""
    snapshot_sum_sql = (
        "sum(if(basis = 'typical', 0, {})) OVER (PARTITION BY snapshot_date)".format
    )
    coverage_sql = f"try_divide({snapshot_sum_sql('held')}, {snapshot_sum_sql('protections * (1 - gone)')})"
    # For absent protections, weight durations extending past the dump by the dump's miss rate.
    miss_rate_sql = (
        f"if(basis = 'absent', 1 - least({coverage_sql}, {MAX_COVERAGE}), 1)"
    )
    weighted_cdf_sql = "(least({0}, gone) + missed * greatest({0} - gone, 0))".format
    upper_half_sql = f"filter(curve, point -> 2 * {weighted_cdf_sql('point.gone')} >= {weighted_cdf_sql(1)})"
    return (
        observations.groupBy("pr_level", "basis", "snapshot_date", "age")
        .agg(F.expr("count(*) AS protections"), F.expr("count_if(held) AS held"))
        .join(estimate_duration_curves(observations), "pr_level", "left")
        .withColumn(
            "gone",
            F.expr("zeroifnull(array_max(filter(curve, p -> p.days <= age).gone))"),
        )
        .withColumn("missed", F.expr(miss_rate_sql))
        .withColumn("median_days", F.expr(f"get({upper_half_sql}, 0).days"))
        .withColumn(
            "lasting",
            F.expr(f"missed * (1 - array_max(curve.gone)) / {weighted_cdf_sql(1)}"),
        )
    )
