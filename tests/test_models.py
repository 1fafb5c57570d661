"""Model tests: holdout accuracy, no data leakage, and recovery of known simulated parameters."""

import math
from datetime import date, timedelta
from itertools import batched
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.functions.dates import partition_day
from pagetide.models import (
    expiry,
    hidden_watchers,
    listing_effect,
    next_day,
    revert_risk,
    shapes,
)
from pagetide.operators.protections import filter_valid_changes
from pagetide.operators.report import SERIES_KEY, stored_views
from pagetide.plans import estimates
from pagetide.plans.dataset import Dataset
from pagetide.plans.definitions import build_sql_definition
from pagetide.sources.dumps import INSERT_PREFIX, dump_tuples
from tests.comparison import assert_matches_sql
from tests.support import create_df, collect_sorted_rows, utc, write_tables


@pytest.fixture(scope="module")
def data(spark, sample_dir) -> Dataset:
    return Dataset(spark, sample_dir)


@pytest.fixture(scope="module")
def views(data) -> dict[tuple, int]:
    """Return view counts keyed by day, source, language and page."""
    views_df = stored_views(data["referral_history"]).filter("page_id IS NOT NULL")
    return {
        row[:4]: row[4]
        for row in collect_sorted_rows(views_df, "dt", *SERIES_KEY, "sviews")
    }


@pytest.fixture(scope="module")
def last(views) -> date:
    return max(key[0] for key in views)


def perturb_after_cutoff(history_df, cutoff: date):
    """Return the daily table with mobile view counts altered on every day after the cutoff."""
    perturbed = F.when(partition_day() > cutoff, F.col("sviews_mobile") * 7 + 300)
    return history_df.withColumn(
        "sviews_mobile", perturbed.otherwise(F.col("sviews_mobile"))
    )


class TestNextDay:
    @pytest.fixture
    def following(self, views, last) -> dict[tuple, int]:
        """Return next-day views for each listing in the holdout week."""
        return {
            (day, *series): max(100, views.get((day + timedelta(days=1), *series), 0))
            for (day, *series), count in views.items()
            if count > 500 and 1 <= (last - day).days <= 7
        }

    def test_listing_model_outperforms_base_rate(
        self, spark, data, following, tmp_path
    ):
        scored = collect_sorted_rows(
            next_day.predict_listed_next(data["referral_history"], str(tmp_path))
        )
        assert {row[:4]: row[4] for row in scored} == {
            key: n > 500 for key, n in following.items()
        }
        labels, probabilities = np.array([row[4:] for row in scored]).T
        brier_score = np.mean((probabilities - labels) ** 2)
        assert brier_score < 0.8 * labels.var()
        evaluation = spark.read.parquet(f"{tmp_path}/evaluation").first()
        assert evaluation.squared_error == pytest.approx(brier_score)
        assert evaluation.baseline_squared_error >= labels.var()

    def test_forecast_outperforms_naive_baseline(
        self, spark, data, following, tmp_path
    ):
        scored = collect_sorted_rows(
            next_day.forecast_views(data["referral_history"], str(tmp_path))
        )
        assert {row[:4]: row[5] for row in scored} == following
        baseline, actual, forecast = np.array([row[4:] for row in scored]).T
        errors = [
            np.abs(np.log(predicted / actual)).mean()
            for predicted in (forecast, baseline)
        ]
        assert forecast.min() >= 100
        assert errors[0] < 0.9 * errors[1]
        evaluation = spark.read.parquet(f"{tmp_path}/evaluation").first()
        assert [evaluation.log_error, evaluation.baseline_log_error] == pytest.approx(
            errors
        )

    def test_forecast_does_not_use_future_data(self, data, last, tmp_path):
        cutoff = last - timedelta(days=7)
        history_df = data["referral_history"]
        original, perturbed = (
            collect_sorted_rows(
                next_day.forecast_views(df, f"{tmp_path}/{name}").filter(
                    F.col("dt") == cutoff
                )
            )
            for name, df in [
                ("as-is", history_df),
                ("altered", perturb_after_cutoff(history_df, cutoff)),
            ]
        )
        assert original
        assert [row[-1] for row in perturbed] == pytest.approx(
            [row[-1] for row in original]
        )


def test_revert_risk_meets_auc_threshold_without_leakage(data, views, last, tmp_path):
    history_df = data["referral_history"]
    revisions_df = data["page_revisions"]
    scored = collect_sorted_rows(
        revert_risk.score_revert_risk(history_df, revisions_df, f"{tmp_path}/as-is")
    )
    assert {row[:2] for row in scored} == {
        (day, page_id)
        for (day, _, lang, page_id), count in views.items()
        if count > 500 and lang == "en" and (last - day).days <= 6
    }
    assert (
        np.mean([a[3] > b[3] for a in scored if a[2] for b in scored if not b[2]])
        > 0.65
    )

    cutoff = last - timedelta(days=6)
    past_revisions_df = revisions_df.filter(
        F.col("ts") < utc(str(cutoff + timedelta(days=1)))
    )
    rescored_df = revert_risk.score_revert_risk(
        perturb_after_cutoff(history_df, cutoff), past_revisions_df, f"{tmp_path}/blind"
    )
    assert [
        row[3] for row in collect_sorted_rows(rescored_df) if row[0] == cutoff
    ] == pytest.approx([row[3] for row in scored if row[0] == cutoff])


class TestOnAwkwardRows:
    """Labels stay exact and scores in range despite gaps, zeros, huge counts and null page IDs."""

    LAST_DAY = "(SELECT max(make_date(year, month, day)) FROM referral_history)"
    NEXT_DAYS = f"""
        WITH stored AS ({build_sql_definition("stored_views")})
        SELECT t.dt, source, lang, page_id, t.sviews, greatest(n.sviews, 100) AS actual
        FROM stored t
        LEFT JOIN (SELECT * REPLACE (dt - 1 AS dt) FROM stored) n USING (dt, source, lang, page_id)
        WHERE t.sviews > 500 AND page_id IS NOT NULL AND {LAST_DAY} - t.dt BETWEEN 1 AND 7"""

    def test_listing_model(self, spark, awkward_dir):
        scored_df = estimates.next_day_listing_model(spark, awkward_dir)
        valid_df = scored_df.filter("probability BETWEEN 0 AND 1").drop("probability")
        label_columns = "dt, source, lang, page_id, actual > 500 AS listed_next"
        assert_matches_sql(
            valid_df, f"SELECT {label_columns} FROM ({self.NEXT_DAYS})", awkward_dir
        )

    def test_forecast(self, spark, awkward_dir):
        scored_df = estimates.next_day_views_forecast(spark, awkward_dir)
        valid_df = scored_df.filter("forecast BETWEEN 100 AND 1e30").drop("forecast")
        assert_matches_sql(valid_df, self.NEXT_DAYS, awkward_dir)

    def test_revert_risk(self, spark, awkward_dir):
        scored_df = estimates.revert_risk_model(spark, awkward_dir)
        labels_sql = f"""
            SELECT DISTINCT dt, page_id, EXISTS (
                SELECT 1 FROM ({build_sql_definition("identity_reverts")}) r
                WHERE r.page_id = l.page_id AND ts::DATE - dt BETWEEN 1 AND 7
            ) AS reverted
            FROM ({build_sql_definition("listings")}) l
            WHERE lang = 'en' AND {self.LAST_DAY} - dt <= 6"""
        assert_matches_sql(
            scored_df.filter("risk BETWEEN 0 AND 1").drop("risk"),
            labels_sql,
            awkward_dir,
        )


def test_fewer_shapes_than_clusters(spark, tmp_path):
    rows = [
        ("Alpha", "en", page_id, 600 * page_id, 0, None, 2020, 4, 1)
        for page_id in (1, 2, 3)
    ]
    history_df = create_df(
        spark, "referral_history", [*rows, ("Alpha", "en", None, 0, 0, 0, 2020, 4, 7)]
    )
    clustered_df = shapes.cluster_shapes(history_df, str(tmp_path))
    assert (
        collect_sorted_rows(clustered_df, "first_day_share", "cluster_no", "distance")
        == [(1.0, 0, 0.0)] * 3
    )


def test_shape_clusters_are_compact_and_converged(spark, data, views, last, tmp_path):
    rows = collect_sorted_rows(
        shapes.cluster_shapes(data["referral_history"], str(tmp_path))
    )
    start_dates = {
        key[1:]: key[0] for key in sorted(views, reverse=True) if views[key] > 500
    }
    assert {row[:3]: row[3] for row in rows} == {
        series: day for series, day in start_dates.items() if (last - day).days >= 6
    }
    week_views = np.array(
        [
            [views.get((row[3] + timedelta(day), *row[:3]), 0) for day in range(7)]
            for row in rows
        ]
    )
    points = week_views / week_views.sum(axis=1, keepdims=True)
    labels = np.array([row[5] for row in rows])
    centroids = np.array(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row[6] for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == labels) > 0.99
    assert (assigned_distances**2).sum() < 0.25 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    saved_clusters = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/clusters"))
    assert [row[1] for row in saved_clusters] == list(np.bincount(labels))
    assert np.array([row[2] for row in saved_clusters]) == pytest.approx(centroids)


class TestHiddenWatchers:
    @staticmethod
    def log_likelihood(counts: list, mu: float, sigma: float) -> float:
        model = NormalDist(mu, sigma)
        return sum(
            math.log(
                model.pdf(math.log(count))
                if (count or 0) >= 30
                else model.cdf(math.log(30))
            )
            for count in counts
        )

    def test_fit_maximizes_likelihood(self, spark):
        counts_by_lang = {
            "drawn": [
                int(count) for count in np.random.default_rng(1).lognormal(3, 1.2, 3000)
            ],
            "mostly hidden": [None] * 2000 + [30, 31],
            "none hidden": [1000, 1001, 1002],
            "one far below": [0, 10**9, 10**9 + 10**6],
            "same shown": [None, 40, 40],
            "nothing shown": [None, 29],
        }
        rows = [
            (page_id, lang, "Title", count, None, utc("2020-06-01"))
            for lang, counts in counts_by_lang.items()
            for page_id, count in enumerate(counts)
        ]
        rows.append((-1, "same shown", None, 99, None, utc("2020-06-01")))
        fitted_df = hidden_watchers.estimate_hidden_watchers(
            create_df(spark, "page_info", rows)
        )
        fits = {row[0]: row[1:] for row in collect_sorted_rows(fitted_df)}
        assert fits.pop("same shown") == (3, 1, None, None, None)
        assert fits.pop("nothing shown") == (2, 2, None, None, None)
        for lang, (_, _, mu, sigma, hidden_mean) in fits.items():
            steps = [step * sigma for step in (-1e-4, 0, 1e-4)]
            log_likelihoods = [
                self.log_likelihood(
                    counts_by_lang[lang], mu + mu_step, sigma + sigma_step
                )
                for mu_step in steps
                for sigma_step in steps
            ]
            assert max(log_likelihoods) == self.log_likelihood(
                counts_by_lang[lang], mu, sigma
            )
            assert 0 < hidden_mean < 30
        _, _, mu, sigma, hidden_mean = fits["drawn"]
        simulated = np.random.default_rng(2).lognormal(mu, sigma, 10**6)
        assert hidden_mean == pytest.approx(simulated[simulated < 30].mean(), rel=0.005)


class TestListingEffect:
    SCHEMA = """
        listed BOOLEAN, traffic DOUBLE, watchers BIGINT, protected BOOLEAN,
        edits_before BIGINT, edits_after BIGINT, reverts_before BIGINT, reverts_after BIGINT"""

    @pytest.fixture
    def pages(self) -> list[tuple]:
        """Simulate listing adding two edits and no reverts, confounded by traffic and watchers."""
        rng, size = np.random.default_rng(3), 6000
        traffic = rng.uniform(-1.6, 1.6, size)
        listed = traffic > 0
        protected = rng.random(size) < 0.3
        watchers = (30 * np.exp(rng.uniform(0, 1, size) + listed)).astype(int)
        edits_before = rng.poisson(3, size)
        edits_after = rng.poisson(
            8
            + 2 * listed
            + 3 * traffic
            + np.log(watchers / 30)
            - protected
            + edits_before
        )
        reverts = rng.poisson(1, size), rng.poisson(2 + traffic)
        columns = (
            listed,
            traffic,
            watchers,
            protected,
            edits_before,
            edits_after,
            *reverts,
        )
        return list(zip(*(column.tolist() for column in columns), strict=True))

    def test_recovers_simulated_effect(self, spark, pages):
        effects_df = listing_effect.estimate_listing_effect(
            create_df(spark, self.SCHEMA, pages)
        )
        for edits, reverts in batched(effects_df.collect(), 2):
            assert edits.lo < 2 < edits.hi < edits.unadjusted
            assert reverts.lo < 0 < reverts.hi < reverts.unadjusted
            assert 0.1 < edits.std_error < 0.4

    @pytest.mark.parametrize("effect", [0, 3])
    def test_recovers_effect_from_raw_tables_using_all_pages(
        self, spark, tmp_path, effect
    ):
        """Traffic raises edits even without listing; high-edit pages are protected on peak day."""
        rng = np.random.default_rng(4)
        history = []
        revisions = []
        changes = []
        peak_views = np.exp(rng.uniform(4.8, 9, 1500)).astype(int).tolist()
        for page_id, views in enumerate(peak_views):
            for day, count in (19, 101), (20, views):
                history.append(("A", "en", page_id, count, 0, None, 2020, 4, day))
            edits = rng.poisson(math.log(views) - 3 + effect * (views > 500))
            for _ in range(edits):
                revisions.append(
                    (len(revisions), page_id, utc("2020-04-20T09:00"), None)
                )
            if edits > 5:
                level = [("edit", "sysop")]
                changes.append(
                    (
                        page_id,
                        page_id,
                        ("2020-04-20T10:00:00Z",),
                        level,
                        "enwiki",
                        2020,
                        4,
                    )
                )
        tables = {"page_revisions": revisions, "restriction_changes": changes}
        data_dir = write_tables(tmp_path, referral_history=history, **tables)
        effects_df = estimates.adjusted_listing_effect(spark, data_dir).filter(
            "metric = 'edits'"
        )
        overall, local = effects_df.collect()
        for row in overall, local:
            assert row.listed_pages == sum(views > 500 for views in peak_views)
            assert effect - 1.5 < row.lo < effect < row.hi < row.unadjusted

    def test_effect_is_null_without_controls(self, spark, pages):
        listed_df = create_df(spark, self.SCHEMA, [page for page in pages if page[0]])
        effects_df = listing_effect.estimate_listing_effect(listed_df)
        assert collect_sorted_rows(effects_df, "effect") == [(None,)] * 4


def test_expiry_estimate_corrects_for_survivorship_bias(spark):
    """Most protections last a week, but indefinite ones are overrepresented in the dump."""
    dump_ts = utc("2020-05-01")
    events = []
    tuples = []
    true_expiry = {}
    for page_id in range(600):
        start_ts = dump_ts + timedelta(days=20 - page_id // 5, hours=12)
        end_ts = true_expiry[page_id] = (
            None if page_id % 5 == 0 else start_ts + timedelta(days=7)
        )
        events.append(
            (
                page_id,
                page_id,
                (f"{start_ts:%Y-%m-%dT%H:%M:%SZ}",),
                [("edit", "semi")],
                "enwiki",
                2020,
                3,
            )
        )
        if start_ts < dump_ts and (end_ts is None or end_ts > dump_ts):
            expiry_text = f"{end_ts:%Y%m%d%H%M%S}" if end_ts else "infinity"
            tuples.append(f"({page_id},'edit','semi',0,NULL,'{expiry_text}',1)")
    events.append(
        (999, 0, ("2020-05-22T00:00:00Z",), [("edit", "")], "enwiki", 2020, 5)
    )
    dump_df = create_df(
        spark,
        "restriction_dump",
        [(1, dump_ts.date(), f"{INSERT_PREFIX}{','.join(tuples)};")],
    )
    changes_df = filter_valid_changes(
        create_df(spark, "restriction_changes", events * 2)
    )

    results = (
        expiry.estimate_expiries(dump_tuples(dump_df), changes_df).toArrow().to_pylist()
    )
    assert len(results) == 600
    assert {row["basis"] for row in results} == {"dumped", "absent", "typical"}
    for row in results:
        if row["basis"] == "typical":
            assert row["expires_at"] - row["protected_at"] == timedelta(days=7)
            assert row["indefinite_chance"] == pytest.approx(0.2)
        else:
            assert row["expires_at"] == true_expiry[row["page_id"]]
        assert row["ended_at"] == (
            utc("2020-05-22") if row["page_id"] == 0 else row["expires_at"]
        )


def test_expiry_estimate_corrects_for_low_dump_coverage(spark):
    """30% of protections are indefinite and the rest last 20 days. Dump coverage is 20%."""
    rng = np.random.default_rng(5)
    dump_ts = utc("2020-05-01")
    events = []
    tuples = []
    for page_id in range(6000):
        start_ts = dump_ts - timedelta(days=page_id % 50 - 10, hours=12)
        end_ts = None if rng.random() < 0.3 else start_ts + timedelta(days=20)
        event_meta = (f"{start_ts:%Y-%m-%dT%H:%M:%SZ}",)
        events.append(
            (page_id, page_id, event_meta, [("edit", "semi")], "enwiki", 2020, 3)
        )
        if (
            start_ts < dump_ts
            and (end_ts is None or end_ts > dump_ts)
            and rng.random() < 0.2
        ):
            expiry_text = f"{end_ts:%Y%m%d%H%M%S}" if end_ts else "infinity"
            tuples.append(f"({page_id},'edit','semi',0,NULL,'{expiry_text}',1)")
    lines = [(1, dump_ts.date(), f"{INSERT_PREFIX}{','.join(tuples)};")]
    changes_df = filter_valid_changes(create_df(spark, "restriction_changes", events))
    dump_df = create_df(spark, "restriction_dump", lines)
    expiries_df = expiry.estimate_expiries(dump_tuples(dump_df), changes_df)
    for row in expiries_df.filter("basis != 'dumped'").toArrow().to_pylist():
        assert row["expires_at"] - row["protected_at"] == timedelta(days=20)
        assert row["indefinite_chance"] == pytest.approx(0.28, abs=0.07)


def test_duration_curves_generalize_to_next_dump(spark, sample_dir):
    data = Dataset(spark, sample_dir.replace("sf0.01", "sf0.1"))
    changes_df = filter_valid_changes(
        data["restriction_changes"].filter("wiki_db = 'enwiki'")
    )
    observations_df = expiry.build_observations(data.dump_tuples(), changes_df).filter(
        "held"
    )
    curves = dict(
        expiry.estimate_duration_curves(
            observations_df.filter("month(snapshot_date) = 3")
        ).collect()
    )
    holdout = observations_df.filter("month(snapshot_date) = 5").collect()

    def predict_indefinite_prob(row) -> float:
        curve = curves[row.pr_level]
        expired_prob = max(
            [0, *(point.gone for point in curve if point.days <= row.age)]
        )
        return (1 - curve[-1].gone) / (1 - expired_prob)

    is_indefinite = np.array([row.days is None for row in holdout])
    brier_score = np.mean(
        (np.array([predict_indefinite_prob(row) for row in holdout]) - is_indefinite)
        ** 2
    )
    assert brier_score < min(is_indefinite.mean(), 1 - is_indefinite.mean())
