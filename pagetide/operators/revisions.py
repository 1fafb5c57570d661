"""Revision history analysis: revert detection, ordering checks and as-of joins.

Inputs may contain duplicate rows and be heavily skewed by page. Every window over a page's
history therefore goes through `Slicing`, which handles both.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pagetide.functions.columns import explode_matching_labels
from pagetide.functions.dates import midnight, seconds_between, utc_date
from pagetide.operators.skew import Slicing, prefilter
from pagetide.policy import REVERT_RADIUS
from pagetide.storage import materialize

# Maximum size, in 64-bit words, of the bitset that tracks page-hours with a status change.
STATUS_CHANGE_BITSET_WORDS = 1 << 20


def slice_by_page(revisions: DataFrame) -> Slicing:
    """Build a `Slicing` partitioned by page and ordered by revision ID."""
    return Slicing(revisions, ["page_id"], ["rev_id"])


def mark_reverts(
    rows: DataFrame, history: WindowSpec, radius: int = REVERT_RADIUS
) -> DataFrame:
    """Add `undone` and `restored_rev_id`, both null unless the revision is a revert.

    A revert restores the content hash of an earlier revision, with 1 to `radius` revisions between
    it and the nearest match (Kittur et al., "He Says, She Says", CHI 2007). Consecutive identical
    hashes indicate a no-op edit, and a hidden (null) hash never matches.
    """
    # Re-sorting the same partitions by hash lets lag() find the previous revision with that hash.
    hash_window = history.orderBy("sha1", "rev_id")
    gap = F.col("_place") - F.lag("_place").over(hash_window) - 1
    is_revert = (F.lag("sha1").over(hash_window) == F.col("sha1")) & gap.between(
        1, radius
    )
    return rows.withColumn("_place", F.row_number().over(history)).select(
        *rows.columns,
        F.when(is_revert, F.lag("rev_id").over(hash_window)).alias("restored_rev_id"),
        F.when(is_revert, gap).alias("undone"),
    )


def mark_undoing(
    rows: DataFrame, history: WindowSpec, radius: int = REVERT_RADIUS
) -> DataFrame:
    """Apply `mark_reverts` and add the ID and timestamp of the first revert of each revision."""
    marked = mark_reverts(rows, history, radius)
    revert = F.expr("nvl2(undone, struct(rev_id, ts, restored_rev_id), NULL)")
    return (
        marked.withColumn(
            "_ahead", F.collect_list(revert).over(history.rowsBetween(1, radius))
        )
        .withColumn(
            "_by", F.expr("array_min(filter(_ahead, r -> r.restored_rev_id < rev_id))")
        )
        .selectExpr(
            *marked.columns, "_by.rev_id AS revert_rev_id", "_by.ts AS revert_ts"
        )
    )


def mark_previous(rows: DataFrame, history: WindowSpec) -> DataFrame:
    """Add the ID and timestamp of the previous revision."""
    return rows.withColumns(
        {
            "previous_rev_id": F.lag("rev_id").over(history),
            "previous_ts": F.lag("ts").over(history),
        }
    )


def with_reverts(revisions: DataFrame, radius: int = REVERT_RADIUS) -> DataFrame:
    """Deduplicate revisions and add the `mark_reverts` columns."""
    mark_fn = partial(mark_reverts, radius=radius)
    return slice_by_page(revisions).with_neighbours(revisions, radius + 1, mark_fn)


def identity_reverts(revisions: DataFrame, radius: int = REVERT_RADIUS) -> DataFrame:
    """Return revisions that restore an earlier version exactly."""
    return with_reverts(revisions, radius).filter("undone IS NOT NULL").drop("sha1")


def with_reverted_status(
    revisions: DataFrame, radius: int = REVERT_RADIUS
) -> DataFrame:
    """Deduplicate revisions and add the `mark_undoing` columns."""
    mark_fn = partial(mark_undoing, radius=radius)
    return slice_by_page(revisions).with_neighbours(revisions, radius + 1, mark_fn)


def find_reverted_revisions(
    revisions: DataFrame, radius: int = REVERT_RADIUS
) -> DataFrame:
    """Return reverted revisions with their time to revert."""
    return (
        with_reverted_status(revisions, radius)
        .filter("revert_rev_id IS NOT NULL")
        .select(
            "rev_id",
            "page_id",
            "ts",
            "revert_rev_id",
            seconds_between("ts", "revert_ts").alias("seconds_to_revert"),
            F.col("undone").isNotNull().alias("was_revert"),
        )
    )


def find_history_order_violations(revisions: DataFrame) -> DataFrame:
    """Return one row per revision and violation: an out-of-order timestamp or a missing hash."""
    checks = {
        "time_backwards": F.expr("ts < previous_ts"),
        "no_hash": F.expr("sha1 IS NULL"),
    }
    with_previous = slice_by_page(revisions).with_neighbours(
        revisions, 1, mark_previous
    )
    return with_previous.select(
        "rev_id",
        explode_matching_labels(checks).alias("problem"),
        "page_id",
        "ts",
        "previous_rev_id",
        "previous_ts",
    )


def get_first_revisions(revisions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return each page's first revision and, for cohort pages, age in days when first reported."""
    first_revisions = (
        revisions.select("page_id", "ts", "rev_id")
        .distinct()
        .groupBy("page_id")
        .agg(
            F.expr("min(struct(ts, rev_id)) AS earliest"),
            F.expr("count(*) AS revisions"),
        )
    )
    return first_revisions.join(cohort, "page_id", "left").select(
        "page_id",
        "earliest.rev_id",
        F.col("earliest.ts").alias("created_at"),
        "revisions",
        F.datediff("first_date", utc_date("earliest.ts")).alias("age_days"),
    )


def daily_edits(revisions: DataFrame, radius: int = REVERT_RADIUS) -> DataFrame:
    """Count edits and reverts per page and UTC day, detecting reverts over the full history."""
    return (
        with_reverts(revisions, radius)
        .groupBy("page_id", utc_date("ts").alias("dt"))
        .agg(F.expr("count(*) AS edits"), F.expr("count(undone) AS reverts"))
    )


def join_revision_as_of(events: DataFrame, revisions: DataFrame) -> DataFrame:
    """As-of join each `(page_id, ts)` event to the page's latest revision at or before `ts`.

    The `revision` struct holds the revision's columns, and is null if there is none yet. Events and
    revisions are unioned into one timeline per page instead of being joined, so the cost scales
    with the sum of their row counts rather than the product.
    """
    extra_cols = [
        name for name in revisions.columns if name not in ("page_id", "ts", "rev_id")
    ]
    edits = revisions.select(
        "page_id", "ts", F.struct("ts", "rev_id", *extra_cols).alias("_saved")
    )
    union_events = partial(events.unionByName, allowMissingColumns=True)
    slicing = Slicing(
        union_events(edits), ["page_id"], ["ts", "_saved IS NULL", "_saved.rev_id"]
    )
    timeline = union_events(slicing.thin_copies(edits))
    return (
        slicing.running(timeline, maxima={"revision": "_saved"})
        .filter("_saved IS NULL")
        .drop("_saved")
    )


def get_revisions_at_midnight(page_days: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the revision as of the start of the day, and its age, per distinct `(dt, page_id)`."""
    keys = materialize(page_days.select("dt", "page_id").distinct())
    candidates = prefilter(revisions.drop("sha1"), keys, ["page_id"])
    return join_revision_as_of(
        keys.withColumn("ts", midnight("dt")), candidates
    ).select(
        "dt",
        "page_id",
        "revision.rev_id",
        F.col("revision.ts").alias("rev_ts"),
        seconds_between("revision.ts", "ts").alias("age_seconds"),
    )


def count_recent_edits(
    events: DataFrame, revisions: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Count the page's `edits` in the inclusive lookback window of each `(page_id, ts)` event.

    `last_edit_at` is the timestamp of the latest such edit. `revisions` must be deduplicated. Each
    revision adds +1 to a running sum when it enters the window and -1 when it expires, which avoids
    a range join between events and revisions.
    """
    expiry = f"timestamp_micros(unix_micros(ts) + {lookback_seconds * 1_000_000 + 1})"
    deltas = revisions.selectExpr(
        "page_id",
        "rev_id",
        f"stack(2, ts, 1, ts, {expiry}, -1, NULL) AS (ts, _step, _edited_at)",
    )
    timeline = events.unionByName(deltas, allowMissingColumns=True)
    # The hash is only a tiebreaker, so rows with the same timestamp can be split across slices.
    order_by = ["ts", "_step IS NULL", f"xxhash64(rev_id, {', '.join(events.columns)})"]
    return (
        Slicing(timeline, ["page_id"], order_by)
        .running(timeline, sums={"edits": "_step"}, maxima={"_latest": "_edited_at"})
        .filter("_step IS NULL")
        .selectExpr(
            *events.columns, "edits", "if(edits > 0, _latest, NULL) AS last_edit_at"
        )
    )


def find_edit_wars(listings: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return listed page-days that have a revert which was itself reverted, with their views."""
    edit_wars = (
        with_reverted_status(prefilter(revisions, listings, ["page_id"]))
        .groupBy(utc_date("ts").alias("dt"), "page_id")
        .agg(
            F.expr("count(*) AS edits"),
            F.expr("count(undone) AS reverts"),
            F.expr(
                "count_if(undone > 0 AND revert_rev_id IS NOT NULL) AS reverts_undone"
            ),
        )
        .filter("reverts_undone > 0")
    )
    daily_views = listings.groupBy("dt", "page_id").agg(F.sum("sviews").alias("sviews"))
    return daily_views.join(edit_wars, ["dt", "page_id"])


def count_reverted_revision_views(
    referred: DataFrame, revisions: DataFrame, min_ts: Column | None = None
) -> DataFrame:
    """Count referred views of revisions that were later reverted, per day and platform.

    `min_ts` is an optional lower bound that lets more requests be pre-aggregated by hour. It must
    not be later than the earliest request.
    """
    changes = materialize(_get_status_changes(revisions))
    recent = (
        changes
        if min_ts is None
        else changes.filter(_truncate_to_hour("ts") >= _truncate_to_hour(min_ts))
    )
    return (
        join_revision_as_of(
            materialize(count_readers_by_hour(referred, recent)), changes
        )
        .groupBy("dt", "source")
        .agg(
            F.expr("sum(readers) AS requests"),
            F.expr("sum(if(revision IS NULL, 0, readers)) AS with_revision"),
            F.expr("sum(if(revision.was_undone, readers, 0)) AS saw_undone"),
        )
        .withColumn("undone_share", F.try_divide("saw_undone", "with_revision"))
    )


def count_readers_by_hour(referred: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Count `readers` by page and hour, or by exact timestamp in page-hours with a status change.

    Those page-hours are broadcast as a fixed-size bitset (a single-hash Bloom filter). A false
    positive only keeps exact timestamps that were not needed.
    """
    key_hash = F.xxhash64("page_id", _truncate_to_hour("ts"))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(STATUS_CHANGE_BITSET_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitset = status_changes.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    ts = F.when(F.col("bits").bitwiseAND(mask) != 0, F.col("ts")).otherwise(
        _truncate_to_hour("ts")
    )
    return (
        referred.filter("page_id IS NOT NULL AND ts IS NOT NULL")
        .withColumn("word", word_index)
        .join(F.broadcast(bitset), "word", "left")
        .groupBy("page_id", ts.alias("ts"), "dt", "source")
        .agg(F.count("*").alias("readers"))
    )


def _get_status_changes(revisions: DataFrame) -> DataFrame:
    """Return each page's first revision and every revision where the reverted status changes."""

    def add_lag(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous", F.lag("was_undone").over(window))

    flag = "revert_rev_id IS NOT NULL AS was_undone"
    statuses = materialize(
        with_reverted_status(revisions).selectExpr("page_id", "ts", "rev_id", flag)
    )
    lagged = Slicing(statuses, ["page_id"], ["ts", "rev_id"]).with_neighbours(
        statuses, 1, add_lag
    )
    return lagged.filter("NOT previous <=> was_undone").drop("previous")


def _truncate_to_hour(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)
