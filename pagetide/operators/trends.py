"""Day-to-day trends in reported traffic. Every function takes the daily table.

Windows run over the days of one series, page or language, so the date range bounds their size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.dates import partition_day
from pagetide.operators import report
from pagetide.operators.report import SERIES_KEY
from pagetide.operators.statistics import weighted_median
from pagetide.policy import PRIVACY_FLOOR, RETENTION_THRESHOLD
from pagetide.storage import materialize


def first_day(daily: DataFrame) -> Column:
    """Return the earliest date in the table as a scalar subquery."""
    return daily.select(F.min(partition_day())).scalar()


def last_day(daily: DataFrame) -> Column:
    """Return the latest date in the table as a scalar subquery."""
    return daily.select(F.max(partition_day())).scalar()


def get_weekly_top_pages(
    daily: DataFrame, page_info: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top articles per week, language and platform, using only publishable views."""
    group_cols = ["week_start", "lang", "source"]
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("sviews"), "page_id")
    # Spark applies the rank limit before the shuffle, so each task sends only its local top N.
    top_pages = (
        report.get_listings(daily)
        .withColumn("week_start", F.trunc("dt", "week"))
        .groupBy(*group_cols, "page_id")
        .agg(F.expr("sum(sviews) AS sviews"), F.expr("count(*) AS listed_days"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
    )
    return report.enrich_metadata(top_pages, page_info).selectExpr(
        *group_cols,
        "bigint(rank) AS rank",
        "page_id",
        "page_title",
        "sviews",
        "listed_days",
    )


def compare_day_over_day(daily: DataFrame) -> DataFrame:
    """Compare each listing's views and rank with the previous day's, if it was listed then."""
    return (
        report.rank_report(
            report.get_listings(daily).select(
                "dt", "lang", "source", "page_id", "sviews"
            )
        )
        .withColumns(
            {
                "previous_sviews": report.lag_one_day("sviews"),
                "previous_rank": report.lag_one_day("rank"),
            }
        )
        .selectExpr(
            "*", "100D * (sviews - previous_sviews) / previous_sviews AS percent_change"
        )
    )


def find_streaks(daily: DataFrame) -> DataFrame:
    """Find runs of consecutive listed days for each series."""
    # Gaps and islands: the date minus the row number is constant within a streak.
    row_num = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("dt"))
    return (
        report.get_listings(daily)
        .withColumn("streak", F.date_sub("dt", row_num))
        .groupBy(*SERIES_KEY, "streak")
        .agg(
            F.expr("min(dt) AS start_date"),
            F.expr("max(dt) AS end_date"),
            F.expr("count(*) AS days"),
            F.expr("sum(sviews) AS sviews"),
            F.expr("min(struct(-sviews, dt)).dt AS peak_date"),
        )
        .withColumn("ongoing", F.col("end_date") == last_day(daily))
        .drop("streak")
    )


def compute_turnover(daily: DataFrame) -> DataFrame:
    """Count the report's new, staying, returning and dropped pages per language and day."""
    listings = report.get_listings(daily).select("lang", "page_id", "dt")
    counts = (
        listings.groupBy("lang", "page_id")
        .agg(F.expr("sort_array(collect_set(dt)) AS days"))
        .selectExpr("lang", "days", "posexplode(days) AS (place, dt)")
        .selectExpr("lang", "dt", "datediff(dt, get(days, place - 1)) AS since_listed")
        .groupBy("dt", "lang")
        .agg(
            F.expr("count(*) AS listed_pages"),
            F.expr("count_if(since_listed IS NULL) AS new_pages"),
            F.expr("count_if(since_listed = 1) AS staying_pages"),
            F.expr("count_if(since_listed > 1) AS returning_pages"),
        )
    )
    date_spine = (
        listings.select("lang")
        .distinct()
        .withColumn(
            "days",
            F.sequence(F.unix_date(first_day(daily)), F.unix_date(last_day(daily))),
        )
        .selectExpr("explode(days) AS day", "lang")
        .selectExpr("date_from_unix_date(day) AS dt", "lang")
    )
    dropped_expr = (
        "lag(listed_pages, 1, 0) OVER (PARTITION BY lang ORDER BY dt) - staying_pages"
    )
    return (
        date_spine.join(counts, ["dt", "lang"], "left")
        .fillna(0)
        .withColumn("dropped_pages", F.expr(dropped_expr))
    )


def compute_platform_overlap(daily: DataFrame) -> DataFrame:
    """Count the pages shared by each pair of platforms, split by where they were listed first.

    Pages are first grouped by profile: their platforms and the day offsets of their first listings.
    Platform pairs are then generated once per profile rather than once per page.
    """
    first_listings = (
        report.get_listings(daily).groupBy(*SERIES_KEY).agg(F.expr("min(dt) AS dt"))
    )
    profiles = (
        first_listings.groupBy("lang", "page_id")
        .agg(
            F.expr("sort_array(collect_list(struct(source, dt))) AS seen"),
            F.expr("min(dt) AS start"),
        )
        .selectExpr(
            "transform(seen, s -> struct(s.source AS source, datediff(s.dt, start) AS day)) seen"
        )
        .groupBy("seen")
        .agg(F.expr("count(*) AS pages"))
    )
    exploded = profiles.selectExpr("seen", "pages", "posexplode(seen) AS (place, a)")
    pages_per_platform = exploded.groupBy("a.source").agg(F.sum("pages"))
    pairs = (
        exploded.selectExpr(
            "pages", "a", "explode(slice(seen, place + 2, size(seen))) AS b"
        )
        .selectExpr(
            "a.source AS source_a",
            "b.source AS source_b",
            "b.day - a.day AS lag",
            "pages",
        )
        .groupBy("source_a", "source_b")
        .agg(
            F.expr("sum(pages) AS shared_pages"),
            F.expr("sum(if(lag > 0, pages, 0)) AS a_first"),
            F.expr("sum(if(lag < 0, pages, 0)) AS b_first"),
            F.expr("sum(if(lag = 0, pages, 0)) AS same_day"),
            F.expr("sum(lag * pages) / sum(pages) AS mean_lag_days"),
        )
    )
    return (
        pairs.join(pages_per_platform.toDF("source_a", "pages_a"), "source_a")
        .join(pages_per_platform.toDF("source_b", "pages_b"), "source_b")
        .selectExpr(
            *pairs.columns,
            "shared_pages / (pages_a + pages_b - shared_pages) AS overlap",
        )
    )


def detect_spikes(daily: DataFrame, min_ratio: int = 10, days: int = 7) -> DataFrame:
    """Return listings with at least `min_ratio` times the peak views of the previous `days` days.

    Missing days are imputed with the retention threshold, the upper bound on their views.
    """
    lookback = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("dt"))
        .rangeBetween(-days, -1)
    )
    stored_days = F.count("*").over(lookback)
    baseline = F.greatest(
        F.max("sviews").over(lookback), F.when(stored_days < days, RETENTION_THRESHOLD)
    )
    return (
        report.stored_views(daily)
        .filter("page_id IS NOT NULL")
        .select(
            "dt",
            *SERIES_KEY,
            "sviews",
            baseline.alias("baseline"),
            stored_days.alias("stored_days"),
        )
        .filter(F.col("sviews") > PRIVACY_FLOOR)
        .filter(F.col("sviews") >= F.col("baseline") * min_ratio)
        .filter(F.col("dt") >= F.date_add(first_day(daily), days))
        .withColumn("ratio", F.try_divide("sviews", "baseline"))
    )


def get_initial_views(daily: DataFrame, days: int) -> DataFrame:
    """Return each listed series' daily `views` from its first listing, zero-filling missing days.

    The array holds `days` values, or fewer if the table ends sooner.
    """
    start_date = F.min(F.when(F.col("sviews") > PRIVACY_FLOOR, F.col("dt")))
    max_offset = F.least(F.lit(days - 1), F.datediff(last_day(daily), "start_date"))
    return (
        report.stored_views(daily)
        .filter("page_id IS NOT NULL")
        .withColumn("start_date", start_date.over(Window.partitionBy(*SERIES_KEY)))
        .withColumn("day_offset", F.datediff("dt", "start_date"))
        .filter(F.col("day_offset").between(0, days - 1))
        .groupBy(*SERIES_KEY, "start_date")
        .agg(
            F.expr(
                "map_from_entries(collect_set(struct(day_offset, sviews))) AS stored"
            )
        )
        .withColumn("observed", max_offset)
        .selectExpr(
            *SERIES_KEY,
            "start_date",
            "transform(sequence(0, observed), day -> coalesce(stored[day], 0)) AS views",
        )
    )


def compute_decay_curve(daily: DataFrame, days: int = 14) -> DataFrame:
    """Compute mean and median views relative to the first listing, per platform and day offset."""
    group_cols = ["source", "day_offset"]
    ratios = materialize(
        get_initial_views(daily, days + 1)
        .selectExpr(
            "source",
            "views[0] AS at_start",
            "posexplode(views) AS (day_offset, sviews)",
        )
        .groupBy(*group_cols, F.expr("sviews / at_start").alias("ratio"))
        .agg(
            F.count("*").alias("series"),
            F.count_if(F.col("sviews") > PRIVACY_FLOOR).alias("still_listed"),
        )
    )
    means = ratios.groupBy(*group_cols).agg(
        F.expr("sum(series) AS series"),
        F.expr("sum(still_listed) AS still_listed"),
        F.expr("sum(ratio * series) / sum(series) AS mean_ratio"),
    )
    medians = weighted_median(ratios, group_cols, "ratio", "series")
    return means.join(medians.withColumnRenamed("median", "median_ratio"), group_cols)
