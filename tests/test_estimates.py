"""Compare sketches and models against exact, brute-force reference results."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foregauge.learning.calibration import with_isotonic_fit
from foregauge.learning.clustering import k_means
from foregauge.learning.effects import adjust_for_lead
from foregauge.operators.profiling import estimate_distinct
from foregauge.plans import (
    audits,
    audits_sql,
    explore,
    explore_sql,
    models,
    models_sql,
    scores,
    scores_sql,
)
from tests.building import at, fact, values, write_tables
from tests.comparing import assert_same_table, run_duckdb_sql

DAILY_MAE_COLUMNS = ["mae_day0", "mae_day1", "mae_day2"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "plan",
    [
        scores.approx_error_quantiles,
        audits.approx_feed_cardinality,
        models.bootstrap_error_intervals,
        models.city_and_lead_effects,
        models.cluster_error_curves,
        models.learn_temperature_correction,
        models.temperature_intervals,
        models.calibrate_rain_probability,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, plan):
    assert plan(spark, write_tables(tmp_path)).collect() == []


def test_warm_hours_is_limited_to_fifteen_rows(spark, sample_dir):
    warm_rows = run_duckdb_sql(sample_dir, explore_sql.ALL_WARM_HOURS).to_pylist()
    preview_counts = Counter(values(explore.warm_hours(spark, sample_dir)))
    assert preview_counts.total() == 15
    assert preview_counts <= Counter(tuple(row.values()) for row in warm_rows)


def test_warm_hours_returns_all_matches_when_under_limit(spark, tmp_path):
    actuals = [fact(hour, 0, value) for hour, value in enumerate([10.0, 10.1, None])]
    data_dir = write_tables(
        tmp_path, fact_actual=actuals, fact_forecast=[fact(0, -1, 11.0)]
    )
    assert values(explore.warm_hours(spark, data_dir), "temperature_2m") == [10.1, 11.0]


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_approx_quantiles_are_within_rank_error_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    errors_by_lead = dict(
        zip(
            *run_duckdb_sql(data_dir, scores_sql.SORTED_ERRORS_BY_LEAD)
            .to_pydict()
            .values()
        )
    )
    rows = values(scores.approx_error_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (lead, len(errors_by_lead[lead])) for lead in sorted(errors_by_lead)
    ]
    for lead, count, *estimates in rows:
        for quantile, estimate in zip(scores.ERROR_QUANTILES.values(), estimates):
            min_rank = max(1, math.floor((quantile - 0.002) * count))
            max_rank = min(count, math.ceil((quantile + 0.002) * count) + 1)
            assert (
                errors_by_lead[lead][min_rank - 1]
                <= estimate
                <= errors_by_lead[lead][max_rank - 1]
            )


def test_small_cardinalities_are_exact(spark, data_dir):
    expected = run_duckdb_sql(data_dir, audits_sql.EXACT_FEED_CARDINALITY)
    estimated_df = audits.approx_feed_cardinality(spark, data_dir)
    assert_same_table(estimated_df.toDF(*expected.column_names), expected)


def test_large_cardinalities_are_within_tolerance_and_ignore_duplicates(spark):
    distinct_df = spark.range(0, 300_000, numPartitions=1)
    duplicated_df = spark.range(0, 900_000, numPartitions=7).select(
        (F.col("id") % 300_000).alias("id")
    )
    estimates = {
        df.agg(*estimate_distinct({"n": ["id"]})).first().n
        for df in (distinct_df, duplicated_df)
    }
    assert list(estimates) == [pytest.approx(300_000, rel=0.05)]


def test_intervals_match_reference_bootstrap_over_locations(spark, data_dir):
    stats_pdf = run_duckdb_sql(
        data_dir, models_sql.ERRORS_BY_PLACE_AND_LEAD_DAY
    ).to_pandas()
    intervals_df = models.bootstrap_error_intervals(spark, data_dir)
    assert values(intervals_df, "lead_day") == sorted(set(stats_pdf.lead_day))
    for row in intervals_df.collect():
        sums, counts = (
            stats_pdf[stats_pdf.lead_day == row.lead_day][["error_sum", "pairs"]]
            .to_numpy()
            .T
        )
        assert (row.samples_count, row.place_count) == (counts.sum(), len(counts))
        assert row.mae == pytest.approx(sums.sum() / counts.sum())
        if len(counts) < 20:
            assert (row.low, row.high) == (None, None)
            continue
        indices = np.random.default_rng(0).integers(
            len(counts), size=(20_000, len(counts))
        )
        resampled_maes = sums[indices].sum(axis=1) / counts[indices].sum(axis=1)
        percentiles = np.percentile(resampled_maes, [0.5, 6, 94, 99.5])
        assert percentiles[0] <= row.low <= percentiles[1]
        assert percentiles[2] <= row.high <= percentiles[3]
    assert_same_table(models.bootstrap_error_intervals(spark, data_dir), intervals_df)


def test_bootstrap_samples_locations_independently(spark, tmp_path):
    errors = {(0.23, 20.0): 0.0, (15.77, 20.0): 10.0} | {
        (30.0 + n, 0.0): 5.0 for n in range(18)
    }
    data_dir = write_tables(
        tmp_path,
        fact_actual=[fact(1, 0, 0.0, location) for location in errors],
        fact_forecast=[
            fact(1, 1, error, location) for location, error in errors.items()
        ],
    )
    interval = models.bootstrap_error_intervals(spark, data_dir).first()
    assert 4.0 <= interval.low <= 4.5 and 5.5 <= interval.high <= 6.0


def test_city_effects_match_full_least_squares_fit(spark, data_dir):
    stats_pdf = (
        run_duckdb_sql(data_dir, models_sql.ERRORS_BY_PLACE_AND_LEAD_DAY)
        .to_pandas()
        .dropna()
    )
    city_dummies = pd.get_dummies(stats_pdf.city_id)
    day_dummies = pd.get_dummies(stats_pdf.lead_day)
    weights = np.sqrt(stats_pdf.pairs.to_numpy())
    design_matrix = np.hstack([city_dummies, day_dummies]) * weights[:, None]
    coefficients = np.linalg.lstsq(
        design_matrix, stats_pdf.error_sum / weights, rcond=None
    )[0]
    city_effects, day_effects = np.split(coefficients, [city_dummies.shape[1]])
    expected = city_effects + np.average(
        day_dummies.to_numpy() @ day_effects, weights=stats_pdf.pairs
    )

    result_pdf = (
        models.city_and_lead_effects(spark, data_dir).orderBy("city_id").toPandas()
    )
    totals_pdf = stats_pdf.groupby("city_id").sum()
    assert result_pdf.samples_count.tolist() == totals_pdf.pairs.tolist()
    assert result_pdf.raw_mae.tolist() == pytest.approx(
        (totals_pdf.error_sum / totals_pdf.pairs).tolist()
    )
    assert result_pdf.adjusted_mae.tolist() == pytest.approx(
        expected.tolist(), abs=1e-9
    )


def test_cities_without_shared_lead_day_are_fitted_separately(spark):
    rows = [(1, 0, 1.0, 1), (1, 1, 3.0, 1), (2, 1, 8.0, 2), (3, 9, 14.0, 2)]
    schema = "city_id long, lead_day long, error_sum double, samples_count long"
    adjusted_rows = (
        adjust_for_lead(spark.createDataFrame(rows, schema))
        .orderBy("city_id")
        .collect()
    )
    assert [row.adjusted_mae for row in adjusted_rows] == pytest.approx([2.5, 3.5, 7.0])


def test_cities_are_assigned_to_nearest_centroid(spark, data_dir):
    stats_pdf = (
        run_duckdb_sql(data_dir, models_sql.ERRORS_BY_PLACE_AND_LEAD_DAY)
        .to_pandas()
        .dropna()
    )
    errors_pdf = stats_pdf.assign(mae=stats_pdf.error_sum / stats_pdf.pairs)
    features_pdf = errors_pdf.pivot(index="city_id", columns="lead_day", values="mae")[
        [0, 1, 2]
    ].dropna()

    result_pdf = (
        models.cluster_error_curves(spark, data_dir).orderBy("city_id").toPandas()
    )
    assert result_pdf[DAILY_MAE_COLUMNS].to_numpy() == pytest.approx(
        features_pdf.to_numpy()
    )
    centroids_pdf = result_pdf.groupby("cluster")[DAILY_MAE_COLUMNS].mean()
    assert list(centroids_pdf.index) == [0, 1, 2]
    assert centroids_pdf.sum(axis=1).is_monotonic_increasing
    distances = np.linalg.norm(
        features_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(result_pdf)), result_pdf.cluster]
    assert result_pdf.centre_distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()


@pytest.mark.parametrize(
    ("points", "clusters"),
    [
        ([0.1] * 3, [0] * 3),
        ([0.1] * 3 + [0.7] * 3, [0] * 3 + [1] * 3),
        ([0.1] * 9 + [0.101, 50.0], [0] * 9 + [1, 2]),
    ],
)
def test_cluster_count_matches_distinct_points_up_to_k(spark, points, clusters):
    points_df = spark.range(1).select(F.explode(F.lit(points)).alias("x"))
    assert values(k_means(points_df, ["x"], 3)) == [
        (*pair, 0) for pair in zip(points, clusters)
    ]


def fit_isotonic_minimax(trials: list[int], successes: list[int]) -> list[float]:
    """Return the isotonic fit: at i, the max over starts <= i of the min mean over ends >= i."""
    cum_trials = np.cumsum([0, *trials])
    cum_successes = np.cumsum([0, *successes])
    return [
        (
            (cum_successes[i + 1 :] - cum_successes[: i + 1, None])
            / (cum_trials[i + 1 :] - cum_trials[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(trials))
    ]


def test_calibration_matches_reference_isotonic_fit(spark, data_dir):
    calibrated = models.calibrate_rain_probability(spark, data_dir).toArrow()
    outcomes = run_duckdb_sql(data_dir, models_sql.OUTCOMES_BY_STATED_PROBABILITY)
    assert_same_table(calibrated.drop_columns("calibrated_chance"), outcomes)
    for _, day_pdf in (
        calibrated.to_pandas().sort_values("stated_probability").groupby("lead_day")
    ):
        expected = fit_isotonic_minimax(day_pdf.samples_count, day_pdf.wet_count)
        assert day_pdf.calibrated_chance.tolist() == pytest.approx(expected, abs=1e-12)


def test_pre_pooling_by_band_preserves_isotonic_fit(spark):
    rng = np.random.default_rng(1)
    predictions = np.sort(rng.uniform(-1, 1, 200))
    trials = rng.integers(1, 4, 200)
    successes = rng.binomial(trials, (predictions + 1) / 2)
    counts_df = spark.createDataFrame(
        pd.DataFrame({"day": 1, "x": predictions, "n": trials, "wet": successes})
    )
    fitted_df = with_isotonic_fit(
        counts_df, "day", "x", "n", "wet", "fit", band_width=0.3
    )
    assert [fit for _, fit in values(fitted_df, "x", "fit")] == fit_isotonic_minimax(
        trials, successes
    )


def test_calibration_handles_large_monotonic_input(spark):
    counts_df = spark.range(200_000).selectExpr(
        "1L day", "id / 2000 x", "200000L n", "id wet"
    )
    fitted_df = with_isotonic_fit(counts_df, "day", "x", "n", "wet", "fit")
    assert fitted_df.where("fit = wet / n").count() == 200_000


def test_correction_reduces_holdout_mae(spark, large_sample_dir):
    corrected_df = models.learn_temperature_correction(spark, large_sample_dir)
    raw_mae, corrected_mae = corrected_df.selectExpr(
        "avg(abs(predicted_temp - actual_temp))",
        "avg(abs(corrected_temp - actual_temp))",
    ).first()
    assert corrected_mae < 0.9 * raw_mae


def test_correction_trains_only_on_data_before_cutoff(spark, tmp_path):
    forecasts = [fact(hour, 24, 12.0) for hour in range(200)] + [
        fact(150, 5, 3.0, (0.0, 0.0))
    ]
    results = {}
    scenarios = {"plain": (10.0, 10.0), "other": (10.0, -30.0), "blind": (None, 10.0)}
    for name, (train_temp, holdout_temp) in scenarios.items():
        actuals = [
            fact(hour, 0, train_temp if hour < 100 else holdout_temp)
            for hour in range(200)
        ]
        data_dir = write_tables(
            tmp_path / name, fact_actual=actuals, fact_forecast=forecasts
        )
        corrected_df = models.learn_temperature_correction(spark, data_dir, at(100))
        results[name] = values(corrected_df, "predicted_temp", "corrected_temp")
    assert results["plain"] == results["other"]
    assert results["blind"] == [(3.0, 3.0)] + [(12.0, 12.0)] * 76
    unseen_location_temp, *known_location_temps = [
        corrected for _, corrected in results["plain"]
    ]
    assert 1 < unseen_location_temp < 3
    assert known_location_temps == pytest.approx([10.0] * 76, abs=0.2)


def test_prediction_intervals_achieve_nominal_coverage_on_holdout(
    spark, large_sample_dir
):
    intervals_df = models.temperature_intervals(spark, large_sample_dir, coverage=0.8)
    is_covered = F.col("actual_temp").between(
        F.col("lowest_temp"), F.col("highest_temp")
    )
    (empirical_coverage,) = intervals_df.agg(F.avg(is_covered.cast("int"))).first()
    assert empirical_coverage == pytest.approx(0.8, abs=0.04)


def test_prediction_interval_uses_past_errors_from_same_lead_day(spark, tmp_path):
    past_forecasts = [fact(hour, 1, 11.0 + hour % 2) for hour in range(200)] + [
        fact(5, 30, 0.0)
    ]
    data_dir = write_tables(
        tmp_path,
        fact_actual=[
            fact(hour, 0, 10.0 if hour < 200 else -40.0) for hour in range(400)
        ],
        fact_forecast=past_forecasts
        + [fact(300, *args) for args in [(2, 20), (30, 21), (50, 22), (3, None)]],
    )
    intervals_df = models.temperature_intervals(spark, data_dir, at(200))
    expected = [(18.0, 19.0, 200), (31.0, 31.0, 1), (None, None, 0)]
    assert (
        values(intervals_df, "lowest_temp", "highest_temp", "past_error_count")
        == expected
    )
