"""Test sketches against exact results, and models against brute force or held-out data."""

import math
from datetime import date, datetime, time, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.models import queries as models
from tallyhouse.plans.models import queries_sql as models_sql
from tallyhouse.plans.models.clustering import cluster_curves
from tallyhouse.plans.models.forecast import forecast_deaths
from tallyhouse.plans.models.imputation import impute_missing
from tallyhouse.plans.models.nowcast import nowcast
from tallyhouse.plans.municipal.queries_sql import PLAUSIBLE_DEATHS
from tallyhouse.plans.national.cleaning import clean_national_all
from tallyhouse.plans.profiling.queries import approx_feed_profile
from tallyhouse.plans.profiling.queries_sql import EXACT_FEED_PROFILE
from tallyhouse.plans.reports import queries as reports
from tallyhouse.plans.reports import queries_sql as reports_sql
from tallyhouse.sources.tables import SCHEMAS, read_table
from tests.helpers import assert_matches_sql, make_df, rows_of, run_sql

LOCATION_COLUMNS = ["codigo_departamento", "codigo_municipio"]


def fetch_sql_rows(sql, data_dir) -> list[tuple]:
    return sorted(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())


def assert_distinct_counts_are_close(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    for (*_, approx_count), (*_, exact_count) in zip(actual, expected, strict=True):
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_feed_profile_is_within_tolerance(spark, data_dir):
    actual = rows_of(approx_feed_profile(spark, str(data_dir)))
    assert_distinct_counts_are_close(
        actual, fetch_sql_rows(EXACT_FEED_PROFILE, data_dir)
    )


def test_approx_reporting_coverage_stays_within_tolerance_on_rerun(
    spark, data_dir, tmp_path
):
    expected = fetch_sql_rows(reports_sql.EXACT_REPORTING_COVERAGE, data_dir)
    for _ in range(2):
        actual = rows_of(
            reports.approx_reporting_coverage(spark, str(data_dir), str(tmp_path))
        )
        assert_distinct_counts_are_close(actual, expected)


def test_delay_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    actual = rows_of(reports.approx_delay_quantiles(spark, str(data_dir)))
    expected = fetch_sql_rows(reports_sql.SORTED_DELAYS, data_dir)
    for row, (department, month, delays) in zip(actual, expected, strict=True):
        n = len(delays)
        assert row[:3] == (department, month, n)
        for hours, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            lower_bound = delays[max(math.floor((quantile - 0.01) * n), 1) - 1]
            upper_bound = delays[min(math.ceil((quantile + 0.01) * n), n) - 1]
            assert lower_bound - 1e-9 <= hours <= upper_bound + 1e-9


def run_iterative_proportional_fitting(cells: np.ndarray) -> np.ndarray:
    """Alternately scale rows and columns to their marginal totals. Unobserved input cells are NaN."""
    observed_mask = ~np.isnan(cells)
    column_factors = np.ones(cells.shape[1])
    for _ in range(3000):
        row_factors = np.nansum(cells, axis=1) / np.maximum(
            observed_mask @ column_factors, 1e-300
        )
        column_factors = np.nansum(cells, axis=0) / np.maximum(
            row_factors @ observed_mask, 1e-300
        )
    return np.outer(row_factors, column_factors)


def collect_estimates(spark, cells) -> list[float]:
    schema = "codigo_departamento bigint, codigo_municipio bigint, cells array<bigint>"
    df = make_df(
        spark, schema, [(1, location, counts) for location, counts in enumerate(cells)]
    )
    days = F.lit([date(2021, 1, 1) + timedelta(day) for day in range(len(cells[0]))])
    return [row[-1] for row in rows_of(impute_missing(df, days))]


def test_imputed_deaths_match_full_table_fit(spark, data_dir):
    result_df = models.estimate_missing_deaths(spark, str(data_dir))
    assert_matches_sql(
        result_df.drop("estimated_deaths"), models_sql.UNOBSERVED_CELLS, data_dir
    )
    observed_pdf = run_sql(PLAUSIBLE_DEATHS, data_dir).to_pandas()
    pivoted_pdf = observed_pdf.pivot(
        index=LOCATION_COLUMNS, columns="fecha", values="muertes"
    ).sort_index()
    cells = pivoted_pdf.to_numpy(float)
    actual = [row[-1] for row in rows_of(result_df)]
    np.testing.assert_allclose(
        actual, run_iterative_proportional_fitting(cells)[np.isnan(cells)], rtol=1e-8
    )


def test_imputation_recovers_values_from_bidiagonal_observations(spark):
    size = 12
    ground_truth = [
        [(location + 1) * 2**day for day in range(size)] for location in range(size)
    ]
    observed_mask = [
        [day - location in (0, 1) for day in range(size)] for location in range(size)
    ]
    cells = np.where(observed_mask, ground_truth, None).tolist()
    np.testing.assert_allclose(
        collect_estimates(spark, cells),
        np.array(ground_truth)[~np.array(observed_mask)],
    )


def test_imputes_zero_for_locations_and_days_without_deaths(spark):
    assert collect_estimates(
        spark, [[0, None, 0], [None, 4, 2], [0, 2, None]]
    ) == pytest.approx([0, 0, 1])


def test_estimates_are_finite_when_no_exact_fit_exists(spark):
    assert np.isfinite(collect_estimates(spark, [[0, 5], [3, None]])).all()


def best_split_cost(curves: np.ndarray, num_restarts: int = 100) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(curves, 4, replace=False)
        for _ in range(30):
            squared_distances = ((curves[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [curves[labels == n].mean(axis=0) for n in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clustering_converges_with_near_optimal_cost(spark, data_dir):
    actual = rows_of(models.cluster_death_curves(spark, str(data_dir)))
    expected = fetch_sql_rows(models_sql.MONTHLY_CURVES, data_dir)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    curves = np.array([row[2] for row in expected])
    labels = np.array([row[2] for row in actual])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([curves[labels == n].mean(axis=0) for n in range(4)])
    distances = np.linalg.norm(curves[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    np.testing.assert_allclose(
        [row[3] for row in actual], assigned_distances, atol=1e-12
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 1.2 * best_split_cost(curves)


@pytest.mark.parametrize("kinds", [1, 3, 4, 5])
def test_no_empty_clusters_with_few_distinct_curves(spark, kinds):
    peak_months = [0] * 200 + list(range(kinds))
    rows = [
        (n, [float(month == peak) for month in range(12)])
        for n, peak in enumerate(peak_months)
    ]
    clustered_df = cluster_curves(make_df(spark, "id int, curve array<double>", rows))
    assert rows_of(clustered_df.select("cluster_no").distinct()) == [
        (n,) for n in range(min(kinds, 4))
    ]


def test_forecast_weeks_and_actual_deaths_match_sql(spark, data_dir):
    result_df = models.forecast_weekly_deaths(spark, str(data_dir))
    assert_matches_sql(
        result_df.drop("predicted_deaths"), models_sql.FORECAST_WEEKS, data_dir
    )
    assert all(
        0 <= value < math.inf for (value,) in rows_of(result_df, "predicted_deaths")
    )


def test_forecast_outperforms_previous_week_baseline(spark, given_dir):
    rows = rows_of(models.forecast_weekly_deaths(spark, str(given_dir)))
    actual, baseline, predicted = np.log1p([row[2:] for row in rows]).T
    assert np.abs(predicted - actual).mean() <= 0.8 * np.abs(baseline - actual).mean()


def test_forecast_has_no_leakage_from_target_week(spark, given_dir):
    series_df = clean_national_all(read_table(spark, str(given_dir), "national_feed"))
    target_week = date(2021, 10, 4)
    perturbation = F.when(F.col("date_reported") >= target_week, 1000).otherwise(0)
    perturbed_df = series_df.withColumns(
        {name: F.col(name) + perturbation for name in series_df.columns[-4:]}
    )
    original_predictions, perturbed_predictions = (
        [
            row[-1]
            for row in rows_of(forecast_deaths(df, target_week))
            if row[1] == target_week
        ]
        for df in (series_df, perturbed_df)
    )
    assert original_predictions
    np.testing.assert_allclose(perturbed_predictions, original_predictions, rtol=1e-8)


def test_forecast_falls_back_to_previous_week_without_training_data(spark, odd_dir):
    rows = rows_of(
        models.forecast_weekly_deaths(spark, str(odd_dir), test_from="1900-01-01")
    )
    assert rows
    np.testing.assert_allclose([row[4] for row in rows], [row[3] for row in rows])


def test_nowcast_known_and_final_deaths_match_sql(spark, data_dir):
    result_df = models.nowcast_late_deaths(spark, str(data_dir))
    assert_matches_sql(
        result_df.drop("predicted_deaths"), models_sql.KNOWN_AND_FINAL_DEATHS, data_dir
    )
    assert all(
        0 <= value < math.inf for (value,) in rows_of(result_df, "predicted_deaths")
    )


def test_nowcast_outperforms_known_deaths_baseline(spark, given_dir):
    rows = rows_of(models.nowcast_late_deaths(spark, str(given_dir)))
    known, final, predicted = np.array([row[3:] for row in rows]).T
    assert np.abs(predicted - final).sum() <= 0.7 * np.abs(known - final).sum()


def test_nowcast_has_no_leakage_from_future_reports(spark, given_dir):
    reports_df = read_table(spark, str(given_dir), "death_reports")
    municipalities_df = read_table(spark, str(given_dir), "municipality_records")
    cutoff = date(2021, 9, 1)
    pre_cutoff_df = reports_df.where(F.col("received_at").cast("date") < cutoff)
    full_predictions, pre_cutoff_predictions = (
        [row[-1] for row in rows_of(nowcast(df, municipalities_df, [cutoff]))]
        for df in (reports_df, pre_cutoff_df)
    )
    np.testing.assert_allclose(full_predictions, pre_cutoff_predictions)


def test_nowcast_trains_on_full_history(spark):
    cutoff, noon = date(2021, 12, 1), time(12)
    recent_day = cutoff - timedelta(1)
    old_day = cutoff - timedelta(1 + 7 * 45)
    municipality = (1, datetime(2020, 1, 1), 5, "Uno", 1, 9)
    municipalities_df = make_df(spark, SCHEMAS["municipality_records"], [municipality])
    # Only one of the four deaths on old_day was reported the same day.
    counts = [
        (recent_day, recent_day, 2),
        (old_day, old_day, 1),
        (old_day + timedelta(20), old_day, 4),
    ]
    rows = [
        (n, datetime.combine(received_date, noon), 5, *fields)
        for n, (received_date, *fields) in enumerate(counts)
    ]

    def get_max_prediction(report_rows: list[tuple]) -> float:
        nowcast_df = nowcast(
            make_df(spark, SCHEMAS["death_reports"], report_rows),
            municipalities_df,
            [cutoff],
        )
        return nowcast_df.agg(F.max("predicted_deaths")).first()[0]

    assert get_max_prediction(rows) > get_max_prediction(rows[:1]) == 2


def test_clustering_converges_despite_loose_tolerance(spark):
    curves = np.random.default_rng(1).dirichlet(np.ones(12), 300)
    curves_df = make_df(
        spark, "id int, curve array<double>", list(enumerate(curves.tolist()))
    )
    labels = np.array(
        [row[1] for row in rows_of(cluster_curves(curves_df, tolerance=0.5))]
    )
    centroids = np.array([curves[labels == n].mean(axis=0) for n in range(4)])
    assert (
        np.linalg.norm(curves[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99


def test_imputation_iterates_until_daily_totals_converge(spark, caplog):
    # Each location links two consecutive days with a 10x increase, so the initial guess is far from the solution.
    size = 40
    cells = [
        [{0: 1, 1: 10}.get(day - location) for day in range(size + 1)]
        for location in range(size)
    ]
    first_location_estimates = collect_estimates(spark, cells)[: size - 1]
    np.testing.assert_allclose(
        first_location_estimates, 10.0 ** np.arange(2, size + 1), rtol=1e-7
    )
    assert "closer" not in caplog.text
