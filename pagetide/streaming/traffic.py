"""Streaming jobs over the request log.

Every batch is pre-aggregated before the shuffle, so a hot key such as a popular article reaches
state or storage as a few rows. That rules out per-key state functions, which receive raw requests.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pagetide.functions.dates import SECONDS_PER_DAY, add_seconds, end_of_day
from pagetide.functions.platforms import Rules
from pagetide.operators import referrals
from pagetide.operators.referrals import IS_MOBILE, IS_VIEW, REFERRAL_KEY
from pagetide.operators.report import SERIES_KEY
from pagetide.policy import PRIVACY_FLOOR, RETENTION_THRESHOLD, check_privacy_threshold
from pagetide.sources.versioned import TOMBSTONE_COLUMN
from pagetide.storage import Materialize, run_concurrently
from pagetide.streaming.base import StreamJob, foreach_batch_writer, upsert_writer

MAX_DELAY_SECONDS = SECONDS_PER_DAY
WINDOW_SECONDS = 60 * 60
SLIDE_SECONDS = 15 * 60
BURST_GAP_SECONDS = 30 * 60

_SERIES_SCHEMA = "source STRING, lang STRING, page_id BIGINT"
_GROUP_SCHEMA = f"dt DATE, {_SERIES_SCHEMA}"


def is_on_time() -> Column:
    """Return whether a request has an event time and was loaded at most one day after it."""
    return (F.col("loaded_at") <= add_seconds("ts", MAX_DELAY_SECONDS)).eqNullSafe(True)


class DailyReferrals(StreamJob):
    """Daily counts per platform and article. All late data is accepted, so state never expires."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules,
        threshold: int = RETENTION_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._rules = rules
        self._threshold = threshold
        schema = f"{_GROUP_SCHEMA}, requests BIGINT, sviews_desktop BIGINT, sviews_mobile BIGINT"
        self._counts = self._table("counts", schema, REFERRAL_KEY, "dt")

    def result(self) -> DataFrame:
        return self._counts.read()

    def narrow(self, df: DataFrame) -> DataFrame:
        return referrals.referred_requests(df, self._rules).select(
            *REFERRAL_KEY, "access_method"
        )

    def _writers(self, referrals_df: DataFrame) -> dict[str, DataStreamWriter]:
        totals_df = referrals.count_by_device(referrals_df)
        retained_df = referrals.retention_threshold(totals_df, self._threshold)
        return {"counts": upsert_writer(retained_df, self._counts)}


class ThresholdAlerts(StreamJob):
    """Emit one alert per day, platform and article, at the load where views exceed the threshold.

    Requests must arrive in `loaded_at` order. Running totals are partitioned by day, and each batch
    reads only the affected partitions.
    """

    needs_load_order = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules,
        threshold: int = PRIVACY_FLOOR,
    ):
        check_privacy_threshold(threshold)
        super().__init__(spark, folder)
        self._rules = rules
        self._threshold = threshold
        alert_schema = f"{_GROUP_SCHEMA}, alerted_at TIMESTAMP, after_day BOOLEAN"
        self._alerts = self._log("alerts", alert_schema, "dt")
        self._totals = self._table(
            "totals", f"{_GROUP_SCHEMA}, sviews BIGINT", REFERRAL_KEY, "dt"
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def narrow(self, df: DataFrame) -> DataFrame:
        referrals_df = referrals.referred_requests(df, self._rules)
        views_df = referrals_df.filter(f"page_id IS NOT NULL AND {IS_VIEW}")
        return views_df.select(*REFERRAL_KEY, "loaded_at")

    def _writers(self, views_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"alerts": foreach_batch_writer(views_df, self._update)}

    def _update(
        self, views_df: DataFrame, batch_id: int, materialize: Materialize
    ) -> None:
        loads_df = materialize(
            views_df.groupBy(*REFERRAL_KEY, "loaded_at").agg(
                F.count("*").alias("added")
            )
        )
        stored_df = self._totals.read(batch_id, self._totals.partitions_of(loads_df))
        totals_df = (
            loads_df.groupBy(*REFERRAL_KEY)
            .agg(F.sum("added").alias("added"))
            .join(stored_df, REFERRAL_KEY, "left")
            .withColumn("sviews", F.zeroifnull("sviews") + F.col("added"))
        )
        run_concurrently(
            self.spark,
            lambda: self._alerts.append(
                _find_threshold_crossings(loads_df, stored_df, self._threshold),
                batch_id,
            ),
            lambda: self._totals.upsert(totals_df, batch_id),
        )


def _find_threshold_crossings(
    loads_df: DataFrame, stored_df: DataFrame, threshold: int
) -> DataFrame:
    """Return the loads whose `added` views raise a group's running total above the threshold."""
    load_window = Window.partitionBy(*REFERRAL_KEY).orderBy("loaded_at")
    running_total = F.zeroifnull("sviews") + F.col("so_far")
    # Every load adds at least one view, so only the first `threshold + 1` loads can cross the
    # threshold. Spark applies this limit before the shuffle.
    return (
        loads_df.withColumn("place", F.row_number().over(load_window))
        .filter(F.col("place") <= threshold + 1)
        .withColumn("so_far", F.sum("added").over(load_window))
        .join(stored_df, REFERRAL_KEY, "left")
        .filter(
            (running_total - F.col("added") <= threshold) & (running_total > threshold)
        )
        .select(
            *REFERRAL_KEY,
            F.col("loaded_at").alias("alerted_at"),
            (F.col("loaded_at") > end_of_day("dt")).alias("after_day"),
        )
    )


class PlatformWindows(StreamJob):
    """Count requests per platform and language in one-hour windows that slide every 15 minutes.

    Requests must arrive in `loaded_at` order. Those that are late or have no event time are written
    to `folder/rejected`, so the watermark only evicts state and never affects the counts.
    """

    needs_load_order = True

    def __init__(self, spark: SparkSession, folder: str, rules: Rules):
        super().__init__(spark, folder)
        self._rules = rules
        schema = """
            window_start TIMESTAMP, source STRING, lang STRING, seconds_ahead BIGINT,
            requests BIGINT, sviews_mobile BIGINT"""
        key_columns = ["window_start", "source", "lang", "seconds_ahead"]
        self._windows = self._table(
            "windows", schema, key_columns, _epoch_day_sql("window_start")
        )

    def result(self) -> DataFrame:
        return (
            self._windows.read()
            .groupBy("window_start", "source", "lang")
            .agg(
                F.expr("sum(requests) AS requests"),
                F.expr("sum(sviews_mobile) AS sviews_mobile"),
            )
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        referrals_df = referrals.referred_requests(df, self._rules)
        return referrals_df.select(*REFERRAL_KEY, "access_method", "ts", "loaded_at")

    def _writers(self, referrals_df: DataFrame) -> dict[str, DataStreamWriter]:
        # A single future-dated request would advance the watermark past all other requests. Window
        # it by load time instead, then shift it forward by a whole number of slide intervals.
        slide_offset = _time_slot("ts", SLIDE_SECONDS) - _time_slot(
            "clock", SLIDE_SECONDS
        )
        windows_df = (
            referrals_df.filter(is_on_time())
            .withColumn("clock", F.least("ts", "loaded_at"))
            .withColumn("seconds_ahead", slide_offset * SLIDE_SECONDS)
            .select("clock", "seconds_ahead", "source", "lang", "access_method")
            .withWatermark("clock", f"{MAX_DELAY_SECONDS} seconds")
            .groupBy(
                F.window(
                    "clock", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
                ),
                "seconds_ahead",
                "source",
                "lang",
            )
            .agg(
                F.expr("count(*) AS requests"),
                F.expr(f"count_if({IS_MOBILE}) AS sviews_mobile"),
            )
            .withColumn(
                "window_start", add_seconds("window.start", F.col("seconds_ahead"))
            )
        )
        return {
            "windows": upsert_writer(windows_df, self._windows),
            "rejected": self._set_aside(referrals_df.filter(~is_on_time())),
        }


class ReferralBursts(StreamJob):
    """Sessionize requests per platform and article into bursts, split by gaps of over 30 minutes.

    Spark emits session windows only after the watermark closes them, which takes a day here. Each
    batch is merged into the stored bursts instead, so open bursts are visible and a late request
    can extend one or merge two. Bursts are partitioned by end date, and partitions too old to be
    affected by the batch's earliest request are pruned.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules,
        threshold: int = RETENTION_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._rules = rules
        self._threshold = threshold
        schema = f"{_SERIES_SCHEMA}, started_at TIMESTAMP, ended_at TIMESTAMP, requests BIGINT"
        key_columns = [*SERIES_KEY, "started_at", "ended_at"]
        self._bursts = self._table(
            "bursts", schema, key_columns, _epoch_day_sql("ended_at")
        )

    def result(self) -> DataFrame:
        return self._bursts.read().filter(F.col("requests") > self._threshold)

    def narrow(self, df: DataFrame) -> DataFrame:
        on_time_df = referrals.referred_requests(df, self._rules).filter(is_on_time())
        return on_time_df.filter("page_id IS NOT NULL").select(
            *SERIES_KEY, "ts", "loaded_at"
        )

    def _writers(self, valid_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "bursts": foreach_batch_writer(
                valid_df.select(*SERIES_KEY, "ts"), self._update
            )
        }

    def _update(
        self, requests_df: DataFrame, batch_id: int, materialize: Materialize
    ) -> None:
        # A time slot as long as the session gap cannot hold two bursts, so pre-aggregate by slot.
        slot = _time_slot("ts", BURST_GAP_SECONDS).alias("slot")
        slots_df = materialize(
            requests_df.groupBy(*SERIES_KEY, slot)
            .agg(
                F.expr("min(ts) AS started_at"),
                F.expr("max(ts) AS ended_at"),
                F.expr("count(*) AS requests"),
            )
            .drop("slot")
        )
        cutoff = slots_df.select(
            F.unix_seconds(F.min("started_at")) - BURST_GAP_SECONDS
        ).first()[0]
        if cutoff is None:
            return
        days = [
            day
            for day in self._bursts.partitions()
            if int(day) >= cutoff // SECONDS_PER_DAY
        ]
        recent_df = self._bursts.read(batch_id, days)
        candidates_df = recent_df.filter(F.unix_seconds("ended_at") >= cutoff)
        self._bursts.upsert(_merge_bursts(slots_df, candidates_df), batch_id)


def _merge_bursts(slots_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return new and updated bursts, plus tombstones for the stored bursts they replace."""
    intervals_df = slots_df.unionByName(
        stored_df.withColumn("stored", F.struct("started_at", "ended_at")),
        allowMissingColumns=True,
    )
    time_window = Window.partitionBy(*SERIES_KEY).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "breaks", F.col("started_at") > add_seconds(prev_max_end, BURST_GAP_SECONDS)
        )
        .withColumn("burst", F.count_if("breaks").over(time_window))
        .groupBy(*SERIES_KEY, "burst")
        .agg(
            F.expr(
                "struct(min(started_at) AS started_at, max(ended_at) AS ended_at) AS merged"
            ),
            F.expr("sum(requests) AS requests"),
            F.expr("collect_list(stored) AS absorbed"),
            F.expr("any(stored IS NULL) AS changed"),
        )
        .filter("changed")
        .withColumn("span", F.expr("explode(array_union(array(merged), absorbed))"))
        .selectExpr(
            *SERIES_KEY, "span.*", "requests", f"span != merged AS {TOMBSTONE_COLUMN}"
        )
    )


def _epoch_day_sql(timestamp_col: str) -> str:
    return f"floor(unix_seconds({timestamp_col}) / {SECONDS_PER_DAY})"


def _time_slot(timestamp_col: str, slot_seconds: int) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / slot_seconds)
