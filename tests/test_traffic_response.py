"""Tests for the traffic response model against the full Poisson likelihood and known effects."""

from datetime import timedelta

import numpy as np
import pytest

from pagetide.models.traffic_response import estimate_traffic_response
from pagetide.plans.definitions import build_sql_definition
from pagetide.plans.estimates import traffic_edit_response
from tests.comparison import run_sql
from tests.support import create_df, collect_sorted_rows, utc, write_tables


def assert_is_optimum(spark, data_dir: str) -> None:
    """Assert that the fit has zero penalised log-likelihood gradient on the full page-day grid."""
    views = run_sql(build_sql_definition("stored_views"), data_dir).to_pylist()
    start_date = min(row["dt"] for row in views)
    end_date = max(row["dt"] for row in views)
    views = [row for row in views if row["lang"] == "en" and row["page_id"] is not None]
    page_index = {
        page_id: i for i, page_id in enumerate({row["page_id"] for row in views})
    }
    sources = sorted({row["source"] for row in views})
    features = np.zeros(
        (len(page_index), (end_date - start_date).days + 1, len(sources))
    )
    for row in views:
        index = (
            page_index[row["page_id"]],
            (row["dt"] - start_date).days,
            sources.index(row["source"]),
        )
        features[index] = np.log2(max(row["sviews"], 100) / 100)

    daily_edits = run_sql(build_sql_definition("daily_edits"), data_dir).to_pylist()
    result = collect_sorted_rows(traffic_edit_response(spark, data_dir))
    for metric in ("edits", "reverts"):
        counts = np.zeros(features.shape[:2])
        for row in daily_edits:
            if row["page_id"] in page_index and start_date <= row["dt"] <= end_date:
                counts[page_index[row["page_id"]], (row["dt"] - start_date).days] = row[
                    metric
                ]
        estimates = [row for row in result if row[0] == metric]
        assert [row[1:3] for row in estimates] == [
            (source, counts.sum()) for source in sources
        ]
        beta = np.log([row[3] for row in estimates])
        rates = np.exp(features @ beta)
        means = rates * (counts.sum(axis=1) / rates.sum(axis=1))[:, None]
        assert np.einsum("pd,pds->s", counts - means, features) - beta == pytest.approx(
            0, abs=1e-6
        )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_fit_maximises_full_likelihood(spark, request, folder):
    assert_is_optimum(spark, request.getfixturevalue(folder))


def test_fit_converges_with_all_edits_on_one_extreme_traffic_day(spark, tmp_path):
    views_by_day = {1: 10**15, 2: 101, 30: 150}
    referral_rows = [
        ("Chirp", "en", 1, count, 0, None, 2020, 4, day)
        for day, count in views_by_day.items()
    ]
    revision_rows = [
        (rev_id, 1, utc("2020-04-01"), str(rev_id)) for rev_id in range(5000)
    ]
    assert_is_optimum(
        spark,
        write_tables(
            tmp_path, referral_history=referral_rows, page_revisions=revision_rows
        ),
    )


def test_fit_recovers_simulated_effect_despite_page_level_confounding(spark):
    rng = np.random.default_rng(0)
    referral_rows = []
    revision_rows = []
    for page_id in range(60):
        for day in range(30):
            features = rng.integers(0, 3, size=2) + page_id // 20
            referral_rows += [
                (
                    source,
                    "en",
                    page_id,
                    100 * 2 ** int(doublings),
                    0,
                    None,
                    2020,
                    4,
                    day + 1,
                )
                for source, doublings in zip(("Chirp", "Clips"), features, strict=True)
                if doublings
            ]
            for _ in range(rng.poisson((1 + page_id // 20 * 4) * 1.5 ** features[0])):
                revision_rows.append(
                    (
                        len(revision_rows),
                        page_id,
                        utc("2020-04-01") + timedelta(day),
                        None,
                    )
                )
    input_dfs = create_df(spark, "referral_history", referral_rows), create_df(
        spark, "page_revisions", revision_rows
    )
    assert collect_sorted_rows(estimate_traffic_response(*input_dfs)) == [
        ("edits", "Chirp", len(revision_rows), pytest.approx(1.5, abs=0.03)),
        ("edits", "Clips", len(revision_rows), pytest.approx(1.0, abs=0.03)),
        ("reverts", "Chirp", 0, 1.0),
        ("reverts", "Clips", 0, 1.0),
    ]
