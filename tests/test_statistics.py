"""Tests comparing bootstrap intervals, sketches and connected components to brute-force results."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from pagetide.operators.bootstrap import Bootstrap, bootstrap_mean_ci, resample_block
from pagetide.operators.components import find_connected_components
from pagetide.operators.statistics import compute_auc
from pagetide.plans import editing, guarding, reports, traffic
from pagetide.plans.definitions import build_sql_definition
from tests.comparison import run_sql
from tests.support import create_df, collect_sorted_rows

DATA_DIRS = pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])


def select(columns: str, definition: str, clauses: str, data_dir: str) -> list[tuple]:
    table = run_sql(
        f"SELECT {columns} FROM ({build_sql_definition(definition)}) {clauses}",
        data_dir,
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_plausible_estimate(
    values: list, count: int, mean: float, lo: float, hi: float
) -> None:
    """Check the count and mean, and that the CI bounds lie in the tails of 60,000 resampled means."""
    values = np.array(values, dtype=float)
    resamples = np.random.default_rng(0).choice(values, (60_000, len(values)))
    means = np.nanmean(resamples[~np.isnan(resamples).all(axis=1)], axis=1)
    lo_min, lo_max, hi_min, hi_max = np.quantile(means, [0.0001, 0.025, 0.975, 0.9999])
    assert (count, mean) == (
        (~np.isnan(values)).sum(),
        pytest.approx(np.nanmean(values)),
    )
    assert np.clip(lo, lo_min, lo_max) == pytest.approx(lo)
    assert np.clip(hi, hi_min, hi_max) == pytest.approx(hi)


def connected_components(edges: list[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components: dict = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return components


class TestBootstrap:
    @pytest.mark.parametrize("values_per_block", [4096, 10])
    def test_intervals_are_accurate_and_independent_of_row_order(
        self, spark, values_per_block
    ):
        rng = Random(2)
        groups = {
            "skewed": [rng.lognormvariate(0, 1.5) for _ in range(150)],
            "gappy": [rng.choice([None, None, 0.0, 1.0, 9.0]) for _ in range(60)],
            "constant": [3.0, 3.0, 3.0, None],
        }
        rows = [(name, value) for name, values in groups.items() for value in values]

        def run_bootstrap(rows: list, num_partitions: int, seed: int) -> list[tuple]:
            values_df = create_df(spark, "name STRING, value DOUBLE", rows).repartition(
                num_partitions
            )
            settings = Bootstrap(seed=seed, values_per_block=values_per_block)
            return collect_sorted_rows(bootstrap_mean_ci(values_df, ["name"], settings))

        estimates = run_bootstrap(rows, 1, seed=7)
        for name, *stats, _ in estimates:
            assert_plausible_estimate(groups[name], *stats)
        assert estimates[0][-1] == "3.000 [3.000-3.000]"
        assert run_bootstrap(rows[::-1], 5, seed=7) == estimates
        assert run_bootstrap(rows, 1, seed=8) != estimates

    def test_block_sample_counts_sum_to_group_size(self):
        sizes = np.array([5, 10**12, 40])
        sample_counts = [
            resample_block(-9, sizes, index, np.ones(1), sizes[[index]], 50)[1]
            for index in range(3)
        ]
        assert (sum(sample_counts) == sizes.sum()).all()

    @pytest.mark.parametrize("settings", [{"alpha": 0}, {"alpha": 1}, {"resamples": 0}])
    def test_rejects_invalid_settings(self, settings):
        with pytest.raises(ValueError):
            Bootstrap(**settings)

    @pytest.mark.parametrize(
        ("study", "definition", "suffix"),
        [
            (editing.edit_impact_study, "page_edit_counts", ""),
            (guarding.watcher_impact_study, "watcher_deltas", "_delta"),
        ],
    )
    @DATA_DIRS
    def test_study_estimates(self, spark, request, folder, study, definition, suffix):
        data_dir = request.getfixturevalue(folder)
        for metric, *stats, _ in collect_sorted_rows(study(spark, data_dir)):
            [(values,)] = select(f"list({metric}{suffix})", definition, "", data_dir)
            assert_plausible_estimate(values, *stats)

    @DATA_DIRS
    def test_paired_change(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        clauses = f"LEFT JOIN ({build_sql_definition('daily_edits')}) USING (page_id) GROUP BY page_id"
        sign_expr = (
            "if(dt - first_date BETWEEN -14 AND 13, if(dt < first_date, -1, 1), 0)"
        )
        for metric, *stats, _ in collect_sorted_rows(
            editing.paired_edit_change(spark, data_dir)
        ):
            delta_expr = f"coalesce(sum({sign_expr} * {metric}), 0)"
            values = [
                value
                for (value,) in select(delta_expr, "cohort_pages", clauses, data_dir)
            ]
            assert_plausible_estimate(values, *stats)

    @DATA_DIRS
    def test_platform_means(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        page_totals = select(
            "source, lang, sum(sviews)", "listings", "GROUP BY 1, 2, page_id", data_dir
        )
        estimates = collect_sorted_rows(
            reports.bootstrap_platform_means(spark, data_dir)
        )
        assert {row[:2] for row in estimates} == {row[:2] for row in page_totals}
        for source, lang, *stats, _ in estimates:
            assert_plausible_estimate(
                [row[2] for row in page_totals if row[:2] == (source, lang)], *stats
            )


@DATA_DIRS
class TestSketches:
    def test_distinct_pages(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        exact = select(
            "source, coalesce(dt::TEXT, 'all'), count(*), count(DISTINCT (lang, page_id))",
            "referred_requests",
            "WHERE page_id IS NOT NULL GROUP BY source, ROLLUP (dt) ORDER BY ALL",
            data_dir,
        )
        assert collect_sorted_rows(
            traffic.approx_distinct_referred_pages(spark, data_dir)
        ) == [
            (*row, pytest.approx(page_count, rel=0.02, abs=1))
            for *row, page_count in exact
        ]

    def test_heavy_hitter_hosts(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        clauses = "WHERE eligible AND host IS NOT NULL AND source IS NULL GROUP BY host"
        exact = Counter(
            dict(select("host, count(*)", "parsed_requests", clauses, data_dir))
        )
        total = exact.total()
        heavy_hitters = collect_sorted_rows(
            traffic.approx_heavy_referrer_hosts(spark, data_dir)
        )
        assert {row[0] for row in heavy_hitters} >= {
            host for host in exact if exact[host] > 0.005 * total
        }
        for host, *counts in heavy_hitters:
            assert exact[host] >= 0.004 * total
            assert counts == [pytest.approx(exact[host], abs=0.001 * total), total]

    def test_quantiles(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        clauses = "WHERE page_id IS NOT NULL GROUP BY source"
        exact = dict(
            select("source, list(requests)", "count_by_device", clauses, data_dir)
        )
        estimates = collect_sorted_rows(
            traffic.approx_page_view_quantiles(spark, data_dir)
        )
        assert len(estimates) == len(exact)
        for source, page_days, *quantiles, max_count in estimates:
            counts = np.array(exact[source])
            assert (page_days, max_count) == (len(counts), counts.max())
            for q, value in zip([0.5, 0.9, 0.99, 0.999], quantiles, strict=True):
                assert value in counts
                assert (
                    (counts < value).mean() - 0.0005
                    <= q
                    <= (counts <= value).mean() + 0.0005
                )


class TestComponents:
    def test_long_chain_large_star_and_random_edges(self, spark):
        rng = Random(4)
        chain = rng.sample(range(1000), 1000)
        edges = [
            *zip(chain, chain[1:]),
            *((5000, leaf) for leaf in range(2000, 2500)),
            (9000, 9000),
        ]
        edges += [
            (rng.randrange(6000, 6400), rng.randrange(6000, 6400)) for _ in range(220)
        ]
        roots = collect_sorted_rows(
            find_connected_components(create_df(spark, "a INT, b INT", edges * 2))
        )
        expected = {
            node: min(component)
            for node, component in connected_components(edges).items()
        }
        assert roots == sorted(
            (node, root) for node, root in expected.items() if node != root
        )

    @DATA_DIRS
    def test_co_promoted_pages(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        post_filter = "WHERE page_id IS NOT NULL AND contains(referer, '/p/')"
        links = select(
            "DISTINCT referer, page_id, lang",
            "referred_requests",
            post_filter,
            data_dir,
        )
        components = connected_components([(link[0], link[1:]) for link in links])
        expected = []
        for (page_id, lang), post_count in Counter(link[1:] for link in links).items():
            pages = [
                node for node in components[page_id, lang] if isinstance(node, tuple)
            ]
            expected.append(
                (lang, page_id, post_count, *reversed(min(pages)), len(pages))
            )
        assert collect_sorted_rows(
            traffic.co_promoted_page_groups(spark, data_dir)
        ) == sorted(expected)


@pytest.mark.usefixtures("tiny_limits")
def test_auc_counts_ties_as_half(spark):
    rng = Random(6)
    rows = [(rng.randrange(80), rng.random() < 0.3) for _ in range(300)]
    pair_scores = [
        (np.sign(a - b) + 1) / 2
        for a, label_a in rows
        if label_a
        for b, label_b in rows
        if not label_b
    ]
    auc_df = compute_auc(
        create_df(spark, "score INT, hit BOOLEAN", rows), "score", "hit"
    )
    assert auc_df.first().auc == pytest.approx(np.mean(pair_scores))


def test_interval_does_not_depend_on_other_groups(spark):
    target_rows = [("own", n * n) for n in range(40)]
    other_rows = [("other", n) for n in range(9000)]
    isolated_df, combined_df = (
        bootstrap_mean_ci(create_df(spark, "name STRING, value BIGINT", rows), ["name"])
        for rows in (target_rows, target_rows + other_rows)
    )
    assert collect_sorted_rows(isolated_df) == collect_sorted_rows(
        combined_df.filter("name = 'own'")
    )
