"""Streaming jobs over revisions and protection changes.

Both inputs contain late, out-of-order and duplicate events, with no lateness bound for a watermark.
Jobs that need past events therefore store them in tables rather than in the state store.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pagetide.functions.dates import SECONDS_PER_DAY, add_seconds, utc_date
from pagetide.functions.states import is_protecting
from pagetide.operators import protections
from pagetide.operators.revisions import slice_by_page, mark_reverts, count_recent_edits
from pagetide.operators.skew import prefilter
from pagetide.policy import REVERT_RADIUS, ProtectionScope
from pagetide.sources.schemas import TABLE_SCHEMAS
from pagetide.storage import Materialize, run_concurrently
from pagetide.streaming.base import StreamJob, foreach_batch_writer, upsert_writer

# Tables that hold a page's full history are hash-partitioned by page id. The bucket count must stay
# fixed for a job's folder. For a large wiki, use enough buckets that a batch skips most of them.
PAGE_BUCKETS = 16
# Partition width, in days, for tables that are queried by time.
SPAN_DAYS = 30


class ProtectionState(StreamJob):
    """Track each page's current level per protection type. Older events never overwrite newer ones.

    Events with a missing page or no valid timestamp are written to `folder/rejected`.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = PAGE_BUCKETS):
        super().__init__(spark, folder)
        schema = """
            wiki_db STRING, page_id BIGINT, pr_type STRING, pr_level STRING, changed_at TIMESTAMP,
            change_id BIGINT"""
        self._levels = self._table(
            "levels", schema, protections.PROTECTION_KEY, _page_bucket_sql(buckets)
        )

    def result(self) -> DataFrame:
        return self._levels.read()

    def _writers(self, changes_df: DataFrame) -> dict[str, DataStreamWriter]:
        settings_df = protections.explode_level_settings(
            protections.filter_valid_changes(changes_df)
        )
        return {
            "levels": upsert_writer(
                protections.get_latest_settings(settings_df), self._levels
            ),
            "rejected": self._set_aside(
                protections.filter_rejected_changes(changes_df)
            ),
        }


class RevertCounts(StreamJob):
    """Count edits and reverts per article and day, correcting the counts as late revisions arrive.

    Each micro-batch re-evaluates reverts only from each affected page's earliest incoming revision.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = PAGE_BUCKETS):
        super().__init__(spark, folder)
        schema = "page_id BIGINT, dt DATE, edits BIGINT, reverts BIGINT"
        self._counts = self._table(
            "counts", schema, ["page_id", "dt"], _page_bucket_sql(buckets)
        )
        self._seen = self._log(
            "revisions", TABLE_SCHEMAS["page_revisions"], _page_bucket_sql(buckets)
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _writers(self, revisions_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"counts": foreach_batch_writer(revisions_df, self._update)}

    def _update(
        self, batch_df: DataFrame, batch_id: int, materialize: Materialize
    ) -> None:
        start_revs_df = materialize(
            batch_df.groupBy("page_id").agg(F.min("rev_id").alias("start"))
        )
        buckets = self._seen.partitions_of(start_revs_df)
        history_df, existing_counts_df = (
            prefilter(table.read(batch_id, buckets), start_revs_df, ["page_id"])
            for table in (self._seen, self._counts)
        )
        affected_df = materialize(
            _get_affected_revisions(batch_df, start_revs_df, materialize(history_df))
        )
        updated_counts_df = (
            _compute_count_deltas(affected_df)
            .join(existing_counts_df, ["page_id", "dt"], "left")
            .selectExpr(
                "page_id",
                "dt",
                "zeroifnull(edits) + more_edits AS edits",
                "zeroifnull(reverts) + more_reverts AS reverts",
            )
        )
        run_concurrently(
            self.spark,
            lambda: self._seen.append(affected_df.filter("is_new"), batch_id),
            lambda: self._counts.upsert(updated_counts_df, batch_id),
        )


def _get_affected_revisions(
    batch_df: DataFrame, start_revs_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return each page's revisions from its earliest in the batch on, plus the revert lookback."""
    page_history_df = slice_by_page(history_df).join(history_df, start_revs_df)
    # Spark applies this rank limit before the shuffle, so a long page history does not cause skew.
    newest_first = Window.partitionBy("page_id").orderBy(F.desc("rev_id"))
    lookback_df = (
        page_history_df.filter("rev_id < start")
        .withColumn("place", F.row_number().over(newest_first))
        .filter(F.col("place") <= REVERT_RADIUS + 1)
        .drop("place")
    )
    return (
        lookback_df.union(page_history_df.filter("rev_id >= start"))
        .unionByName(batch_df, allowMissingColumns=True)
        .groupBy(*history_df.columns)
        .agg(F.expr("count(start) = 0 AS is_new"))
    )


def _compute_count_deltas(affected_df: DataFrame) -> DataFrame:
    """Compute deltas per page and day: counts with the new revisions minus counts without them."""
    signed_df = affected_df.withColumn(
        "sign", F.expr("explode(if(is_new, array(1), array(1, -1)))")
    )
    return (
        slice_by_page(affected_df)
        .with_neighbours(signed_df, REVERT_RADIUS + 1, mark_reverts, within=["sign"])
        .groupBy("page_id", utc_date("ts").alias("dt"))
        .agg(
            F.expr("sum(sign) AS more_edits"),
            F.expr("sum(nvl2(undone, sign, 0)) AS more_reverts"),
        )
        .filter("more_edits != 0 OR more_reverts != 0")
    )


class EditsBeforeProtection(StreamJob):
    """Count the edits in the 24 hours before each edit protection. Either input may arrive first.

    A stream-stream join would pair every protection of a hot page with each of its edits. Instead,
    each micro-batch recounts only the protections that are new or that its edits could precede.
    """

    def __init__(
        self, spark: SparkSession, folder: str, wiki_db: str = ProtectionScope.wiki_db
    ):
        super().__init__(spark, folder)
        self._wiki_db = wiki_db
        schema = """
            change_id BIGINT, page_id BIGINT, protected_at TIMESTAMP, edit_level STRING,
            edits BIGINT, last_edit_at TIMESTAMP"""
        self._protections = self._table(
            "protections", schema, ["change_id"], _time_bucket_sql("protected_at")
        )
        self._edits = self._log(
            "edits",
            "rev_id BIGINT, page_id BIGINT, ts TIMESTAMP",
            _time_bucket_sql("ts"),
        )

    def result(self) -> DataFrame:
        return self._protections.read()

    def _writers(
        self, changes_df: DataFrame, revisions_df: DataFrame
    ) -> dict[str, DataStreamWriter]:
        protections_df = (
            protections.filter_valid_changes(
                changes_df.filter(F.col("wiki_db") == self._wiki_db)
            )
            .selectExpr(
                "change_id",
                "page_id",
                "changed_at AS ts",
                "page_restrictions['edit'] AS edit_level",
            )
            .filter(is_protecting(F.col("edit_level")))
        )
        events_df = protections_df.unionByName(
            revisions_df.drop("sha1"), allowMissingColumns=True
        )
        return {"protections": foreach_batch_writer(events_df, self._update)}

    def _update(
        self, batch_df: DataFrame, batch_id: int, materialize: Materialize
    ) -> None:
        batch_df = materialize(batch_df)
        new_edits_df = batch_df.filter("rev_id IS NOT NULL")
        existing_df = self._protections.read(batch_id, self._spans_near(new_edits_df))
        existing_df = existing_df.withColumnRenamed("protected_at", "ts")
        columns = ["change_id", "page_id", "ts", "edit_level"]
        new_protections_df = batch_df.filter("change_id IS NOT NULL").select(columns)
        stale_df = _prefilter_by_page_and_time(existing_df, new_edits_df).select(
            columns
        )
        affected_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(new_protections_df.union(stale_df).distinct()),
            lambda: self._edits.append(new_edits_df, batch_id),
        )
        candidates_df = self._edits.read(partitions=self._spans_near(affected_df))
        edits_df = materialize(
            _prefilter_by_page_and_time(candidates_df, affected_df).distinct()
        )
        counts_df = count_recent_edits(affected_df, edits_df, SECONDS_PER_DAY)
        self._protections.upsert(
            counts_df.withColumnRenamed("ts", "protected_at"), batch_id
        )

    def _spans_near(self, df: DataFrame) -> set[str]:
        """Return the time partitions, common to both tables, within one day of any row in `df`."""
        bounds = F.array(
            *(add_seconds("ts", days * SECONDS_PER_DAY) for days in (-1, 1))
        )
        return self._edits.partitions_of(df.select(F.explode(bounds).alias("ts")))


def _page_bucket_sql(buckets: int) -> str:
    return f"pmod(xxhash64(page_id), {buckets})"


def _time_bucket_sql(timestamp_col: str) -> str:
    return f"floor(unix_seconds({timestamp_col}) / {SPAN_DAYS * SECONDS_PER_DAY})"


def _prefilter_by_page_and_time(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Prefilter `df` by the pages and time range of `reference_df`, without a shuffle.

    The range is padded by one day on each side. The result may contain false positives.
    """
    lower_bound = reference_df.select(
        add_seconds(F.min("ts"), -SECONDS_PER_DAY)
    ).scalar()
    upper_bound = reference_df.select(
        add_seconds(F.max("ts"), SECONDS_PER_DAY)
    ).scalar()
    return prefilter(
        df.filter(F.col("ts").between(lower_bound, upper_bound)),
        reference_df,
        ["page_id"],
    )
