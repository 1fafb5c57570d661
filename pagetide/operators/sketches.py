"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.platforms import Rules
from pagetide.operators.referrals import with_platform

# 2^16 HyperLogLog registers: a standard error of 0.4% in at most 64 KiB.
HLL_LG_REGISTERS = 16

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000

# The frequent-items sketch is off by at most 3.5 / TRACKED_HOSTS of all requests, under 0.02%.
TRACKED_HOSTS = 20_000
HEAVY_HITTER_SHARE = 0.005


def build_page_sketches(referred: DataFrame) -> DataFrame:
    """Count requests and build a HyperLogLog sketch of the requested pages per platform and day."""
    page_key = F.concat_ws(":", "page_id", "lang")
    return (
        referred.filter("page_id IS NOT NULL")
        .groupBy("source", "dt")
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg(page_key, HLL_LG_REGISTERS).alias("sketch"),
        )
    )


def estimate_distinct_pages(sketches: DataFrame) -> DataFrame:
    """Estimate daily and overall distinct page counts per platform from the daily sketches."""
    return (
        sketches.withColumn("period", F.expr("explode(array(string(dt), 'all'))"))
        .groupBy("source", "period")
        .agg(
            F.expr("sum(requests) AS requests"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS pages"),
        )
    )


def find_frequent_unmatched_hosts(
    eligible: DataFrame, rules: Rules, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find hosts that match no platform rule and send more than `share` of unmatched requests.

    The cutoff is 10% below `share`, so that sketch error cannot cause false negatives.
    """
    cutoff = 0.9 * share
    if share - cutoff < 3.5 / TRACKED_HOSTS:
        raise ValueError(
            f"a share of {share} is too small to tell from the sketch's error"
        )
    unmatched = with_platform(eligible, rules).filter("host != '' AND source IS NULL")
    return (
        unmatched.selectExpr(
            f"approx_top_k(host, {math.ceil(2 / cutoff)}, {TRACKED_HOSTS}) AS heaviest",
            "count(*) AS total_requests",
        )
        .selectExpr("inline(heaviest) AS (host, requests)", "total_requests")
        .filter(F.col("requests") > F.col("total_requests") * cutoff)
    )


def estimate_request_quantiles(counts: DataFrame) -> DataFrame:
    """Estimate quantiles of daily requests per page for each platform."""
    quantiles = F.percentile_approx(
        "requests", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        counts.filter("page_id IS NOT NULL")
        .groupBy("source")
        .agg(
            F.count("*").alias("page_days"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max("requests").alias("max_requests"),
        )
    )
