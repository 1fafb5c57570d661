"""Tests that sliced windows and joins match their unsliced equivalents and split hot keys."""

from random import Random

import pytest
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagetide.operators.skew import (
    BROADCAST_KEYS_CONF,
    SLICE_ROWS_CONF,
    Slicing,
    get_first_n_rows,
    prefilter,
)
from pagetide.session import session_settings
from tests.support import create_df, get_executed_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Build skewed rows: a third share one key, a sixth have a null key, `at` has ties and nulls."""
    rng = Random(3)
    records = [
        (
            rng.choice([1, 1, None, *(rng.randrange(2, 200) for _ in range(3))]),
            row_id,
            rng.choice([None, *range(60)]),
            rng.random() < 0.3,
            rng.choice([None, *range(-5, 50)]),
        )
        for row_id in rng.sample(range(10**6), 1500)
    ]
    return create_df(
        spark, "key INT, id BIGINT, at INT, side BOOLEAN, value BIGINT", records
    )


@pytest.fixture(params=["2", "40", "100000"])
def slice_rows(request, spark):
    with session_settings(spark, {SLICE_ROWS_CONF: request.param}):
        yield


def look_around(rows: DataFrame, window: WindowSpec) -> DataFrame:
    return rows.withColumns(
        {"back": F.lag("id", 5).over(window), "on": F.lead("id", 5).over(window)}
    )


@pytest.mark.usefixtures("slice_rows")
class TestSameAsPlain:
    def test_row_numbers(self, rows):
        sliced_df = Slicing(rows, ["key"], ["-at", "id"]).row_numbers(rows, "n")
        window = Window.partitionBy("key").orderBy(F.desc_nulls_first("at"), "id")
        assert collect_sorted_rows(sliced_df) == collect_sorted_rows(
            rows.withColumn("n", F.row_number().over(window))
        )

    def test_running_totals_with_ties(self, rows):
        sliced_df = Slicing(rows, ["key"], ["at"]).running(
            rows, {"sum": "value"}, {"max": "value"}
        )
        window = Window.partitionBy("key").orderBy("at")
        expected_columns = {
            "sum": F.zeroifnull(F.sum("value").over(window)),
            "max": F.max("value").over(window),
        }
        assert collect_sorted_rows(sliced_df) == collect_sorted_rows(
            rows.withColumns(expected_columns)
        )

    def test_lag_and_lead_across_short_and_empty_slices(self, rows):
        sparse_df = rows.filter("id < 300000 OR id > 600000")
        sliced_df = Slicing(rows, ["key"], ["id"]).with_neighbours(
            sparse_df, 5, look_around, ["side"]
        )
        expected_df = look_around(
            sparse_df, Window.partitionBy("key", "side").orderBy("id")
        )
        assert collect_sorted_rows(sliced_df) == collect_sorted_rows(expected_df)

    @pytest.mark.parametrize("how", ["inner", "left"])
    def test_join(self, spark, rows, how):
        lookup_df = create_df(
            spark, "key INT, tag STRING", [(1, "a"), (1, "b"), (5, "c"), (None, "d")]
        )
        sliced_df = Slicing(rows, ["key"], ["id"]).join(rows, lookup_df, how)
        assert collect_sorted_rows(sliced_df) == collect_sorted_rows(
            rows.join(lookup_df, "key", how)
        )

    @pytest.mark.parametrize("n", [3, 700])
    def test_first_n_rows(self, rows, n):
        order_by = ["key", "at", "id"]
        assert collect_sorted_rows(
            get_first_n_rows(rows, order_by, n)
        ) == collect_sorted_rows(rows.orderBy(order_by).limit(n))


def test_hot_key_is_split_into_small_window_partitions(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id div 10) AS key", "id"
    )

    def add_row_number(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("place", F.row_number().over(window))

    with session_settings(spark, {SLICE_ROWS_CONF: "1000"}):
        numbered_df = Slicing(skewed_df, ["key"], ["id"]).with_neighbours(
            skewed_df, 1, add_row_number
        )
    assert numbered_df.count() == 90_000
    assert numbered_df.agg(F.max("place")).first()[0] < 2500


def test_deduplicates_before_shuffle_only_when_heavily_duplicated(spark):
    few_dups_df = spark.range(90_000).selectExpr("id % 3 AS key", "id div 6 AS id")
    many_dups_df = spark.range(90_000).selectExpr(
        "id % 3 AS key", "if(id % 3 = 0, 0, id) AS id"
    )
    with session_settings(spark, {SLICE_ROWS_CONF: "1000"}):
        assert (
            Slicing(few_dups_df, ["key"], ["id"]).thin_copies(few_dups_df)
            is few_dups_df
        )
        assert (
            Slicing(many_dups_df, ["key"], ["id"]).thin_copies(many_dups_df).count()
            == 60_001
        )
        assert (
            Slicing(few_dups_df, ["key"], ["id"])
            .with_neighbours(few_dups_df, 5, look_around)
            .count()
            == 45_000
        )


def test_prefilter_broadcasts_keys_only_within_limit(spark):
    df, keys_df = spark.range(100), spark.range(10)
    assert prefilter(df, keys_df, ["id"]).count() == 10
    with session_settings(spark, {BROADCAST_KEYS_CONF: "9"}):
        assert "Join" not in get_executed_plan(prefilter(df, keys_df, ["id"]))
