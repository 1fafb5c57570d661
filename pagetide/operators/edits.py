"""Edit activity before and after articles were first reported.

These comparisons are descriptive. Without a control group they do not measure the report's causal
effect; `pagetide.operators.controls` adds one.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.columns import row_count, create_values_df
from pagetide.functions.dates import Span, midnight, shift_date
from pagetide.operators.revisions import slice_by_page, daily_edits, mark_reverts
from pagetide.operators.skew import Slicing, prefilter
from pagetide.policy import REVERT_RADIUS, STUDY_DAYS
from pagetide.storage import materialize

STUDY_WINDOW = Span(days=STUDY_DAYS)
EDIT_METRICS = ("edits_before", "edits_after", "reverts_before", "reverts_after")
ALTERNATIVE_WINDOWS = {
    "36 hours": Span(hours=36),
    "7 days": Span(days=7),
    "14 days": Span(days=14),
    "1 month": Span(months=1),
}


class EditWindows:
    """Compare a cohort's edit activity before and after each page's first report.

    Revisions are prefiltered to the cohort and profiled for skewed pages once. Every join and
    window operation reuses the result.
    """

    def __init__(self, cohort: DataFrame, revisions: DataFrame):
        self._cohort = cohort
        filtered = prefilter(revisions, cohort, ["page_id"])
        # Skip materialization if the prefilter was a no-op, since it would copy the whole table.
        filtered = revisions if filtered is revisions else materialize(filtered)
        self._slicing = slice_by_page(filtered)
        self._revisions = self._slicing.thin_copies(filtered)

    def window_anchors(self, window: Span = STUDY_WINDOW) -> DataFrame:
        """Return the cohort with `prior` and `later`, the `(ts, rev_id)` as of the window bounds."""
        return self._anchors(self._cohort.withColumn("limits", _window_bounds(window)))

    def history_between(
        self, anchors: DataFrame, include_anchor: bool = True
    ) -> DataFrame:
        """Return each page's revisions from its prior through its later anchor, with `is_before`.

        Including the prior anchor, regardless of its age, adds one to every page's `edits_before`.
        """
        start_filter = (
            "rev_id >= prior.rev_id" if include_anchor else "rev_id > prior.rev_id"
        )
        return (
            self._slicing.join(self._revisions, anchors.filter("prior IS NOT NULL"))
            .filter(f"{start_filter} AND rev_id <= later.rev_id")
            .withColumn("is_before", F.col("ts") < midnight("first_date"))
            .drop("prior", "later", "first_date")
            .distinct()
        )

    def counts_before_after(
        self, anchors: DataFrame, history: DataFrame, radius: int = REVERT_RADIUS
    ) -> DataFrame:
        """Count each page's edits and reverts before and after its first report.

        All counts are null for a page without a prior anchor. Reverts are detected within each
        period, so restoring a revision from the other period does not count as a revert.
        """
        return _count_before_after(anchors, history, self._slicing, radius)

    def page_edit_counts(
        self, window: Span = STUDY_WINDOW, include_anchor: bool = True
    ) -> DataFrame:
        """Run the full comparison and return the four edit metrics for each cohort page."""
        anchors = self.window_anchors(window)
        history = self._slicing.reusable(self.history_between(anchors, include_anchor))
        return self.counts_before_after(anchors, history)

    def window_sensitivity(
        self, windows: Mapping[str, Span] = ALTERNATIVE_WINDOWS
    ) -> DataFrame:
        """Compute mean edits before and after for several window lengths, in two shared scans."""
        structs = [
            F.struct(F.lit(name), _window_bounds(span))
            for name, span in windows.items()
        ]
        bounds = self._cohort.select(
            "*", F.inline(F.array(*structs)).alias("window_name", "limits")
        )
        anchors = self._anchors(bounds)
        page_counts = anchors.groupBy("window_name").agg(
            F.count("prior").alias("pages")
        )
        edit_counts = (
            self.history_between(anchors)
            .groupBy("window_name")
            .agg(
                F.expr("count_if(is_before) AS earlier"),
                F.expr("count_if(NOT is_before) AS later"),
            )
        )
        return (
            create_values_df(bounds.sparkSession, "window_name", list(windows))
            .join(page_counts, "window_name", "left")
            .join(edit_counts, "window_name", "left")
            .fillna(0)
            .selectExpr(
                "window_name",
                "pages",
                "try_divide(earlier, pages) AS mean_before",
                "try_divide(later, pages) AS mean_after",
            )
        )

    def _anchors(self, bounds: DataFrame) -> DataFrame:
        """Replace each row's `limits` with the latest revision as of each bound."""
        group_cols = [name for name in bounds.columns if name != "limits"]
        candidates = self._slicing.join(self._revisions.drop("sha1"), bounds)
        # Union the input rows back in to keep pages with no revisions and avoid an outer join.
        return materialize(
            candidates.filter("ts <= limits.later")
            .unionByName(bounds, allowMissingColumns=True)
            .groupBy(*group_cols)
            .agg(
                F.expr(
                    "max(if(ts <= limits.prior, struct(ts, rev_id), NULL)) AS prior"
                ),
                F.expr(
                    "max(if(ts <= limits.later, struct(ts, rev_id), NULL)) AS later"
                ),
            )
        )


def build_anchor_table(anchors: DataFrame) -> DataFrame:
    """Flatten the anchor structs into columns for export."""
    return anchors.selectExpr(
        "page_id",
        "first_date",
        "prior.rev_id AS revid_two_weeks_prior",
        "prior.ts AS revdate_two_weeks_prior",
        "later.rev_id AS revid_two_weeks_later",
        "later.ts AS revdate_two_weeks_later",
    )


def build_history_table(anchors: DataFrame, history: DataFrame) -> DataFrame:
    """Join the anchors to a sorted array of each page's revisions in the window, for export.

    One row holds a page's entire window. The study itself aggregates the flat history instead.
    """
    nested_history = history.groupBy("page_id").agg(
        F.expr("sort_array(collect_list(struct(rev_id, ts, sha1))) AS revisions")
    )
    anchor_table = build_anchor_table(anchors)
    return (
        anchor_table.join(nested_history, "page_id", "left")
        .selectExpr(
            "*",
            "nvl2(revid_two_weeks_prior, coalesce(revisions, array()), NULL) AS history",
        )
        .selectExpr(
            *anchor_table.columns,
            "bigint(array_size(history)) AS n_revisions",
            "history",
        )
    )


def count_edits_from_histories(
    histories: DataFrame, radius: int = REVERT_RADIUS
) -> DataFrame:
    """Compute the same counts as `EditWindows.counts_before_after` from nested histories alone."""
    history = materialize(
        histories.select("page_id", "first_date", F.inline("history"))
        .withColumn("is_before", F.col("ts") < midnight("first_date"))
        .drop("first_date", "ts")
    )
    anchors = histories.selectExpr(
        "page_id", "first_date", "revid_two_weeks_prior AS prior"
    )
    return _count_before_after(anchors, history, slice_by_page(history), radius)


def count_edits_by_day_offset(
    cohort: DataFrame, revisions: DataFrame, days: int = STUDY_DAYS
) -> DataFrame:
    """Count the cohort's edits and reverts by day offset from the first report (day 0)."""
    counts = (
        daily_edits(prefilter(revisions, cohort, ["page_id"]))
        .join(cohort, "page_id")
        .groupBy(F.datediff("dt", "first_date").alias("day_offset"))
        .agg(
            F.expr("count(*) AS pages_edited"),
            F.expr("sum(edits) AS edits"),
            F.expr("sum(reverts) AS reverts"),
        )
    )
    return (
        create_values_df(cohort.sparkSession, "day_offset", list(range(-days, days)))
        .join(counts, "day_offset", "left")
        .fillna(0)
        .withColumn("mean_edits", F.try_divide("edits", row_count(cohort)))
    )


def _count_before_after(
    anchors: DataFrame, history: DataFrame, slicing: Slicing, radius: int
) -> DataFrame:
    flagged_history = slicing.with_neighbours(
        history, radius + 1, partial(mark_reverts, radius=radius), within=["is_before"]
    )
    counts = flagged_history.groupBy("page_id").agg(
        F.expr("count_if(is_before) AS edits_before"),
        F.expr("count_if(NOT is_before) AS edits_after"),
        F.expr("count_if(is_before AND undone > 0) AS reverts_before"),
        F.expr("count_if(NOT is_before AND undone > 0) AS reverts_after"),
    )
    return anchors.join(counts, "page_id", "left").selectExpr(
        "page_id",
        "first_date",
        *(
            f"if(prior IS NULL, NULL, coalesce({name}, 0)) AS {name}"
            for name in EDIT_METRICS
        ),
    )


def _window_bounds(window: Span) -> Column:
    return F.struct(
        shift_date("first_date", -window).alias("prior"),
        shift_date("first_date", window).alias("later"),
    )
