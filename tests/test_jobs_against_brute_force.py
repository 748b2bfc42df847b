"""Tests that check jobs with no SQL equivalent against NumPy results or error bounds."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from statframe.plans import car_models, profiles, pupil_models
from statframe.plans.fuel_model import CANDIDATE_PREDICTORS, PREDICTORS
from statframe.plans.registry import jobs
from statframe.sources.tables import CAR_MEASURES, load_table
from tests.brute_force import (
    Fit,
    f_survival_function,
    is_train,
    load,
    fit_regression,
    t_critical,
)
from tests.comparing import assert_rows_equal
from tests.test_jobs_against_sql import REFERENCE_QUERIES


@pytest.fixture
def cars(data_dir) -> pd.DataFrame:
    return load(data_dir, "cars")


@pytest.fixture
def pupils(data_dir) -> pd.DataFrame:
    return load(data_dir, "pupils").dropna(subset=["sex", "height", "weight"])


@pytest.fixture
def result(runs, data_dir, request) -> pa.Table:
    """Return the output of the job under test. The test must be named ``test_<job name>``."""
    return runs(data_dir).result(request.node.originalname.removeprefix("test_"))


def test_every_job_has_reference_query_or_test():
    assert {
        f"test_{name}" for name in jobs().keys() - REFERENCE_QUERIES.keys()
    } <= globals().keys()


def test_car_full_model(result, cars):
    expected = fit_regression(cars, "mpg", CANDIDATE_PREDICTORS).terms(limits=True)
    assert_rows_equal(result, expected, rel=1e-7, absolute=0)


def test_car_category_scoring(result, cars):
    train_mask = is_train(cars.car_id)
    categorical_cols = ["make", "cyl"]
    train = cars[train_mask].dropna(subset=["mpg", *PREDICTORS, *categorical_cols])
    test = cars[~train_mask]
    levels = {name: sorted(set(train[name])) for name in categorical_cols}

    def build_design_matrix(df: pd.DataFrame) -> pd.DataFrame:
        # This test uses the last level as the reference category; the library uses the first.
        dummies = [
            df[name] == level
            for name in categorical_cols
            for level in levels[name][:-1]
        ]
        return pd.concat([df[list(PREDICTORS)].assign(intercept=1), *dummies], axis=1)

    predicted = (
        build_design_matrix(test).to_numpy(float)
        @ Fit(build_design_matrix(train), train.mpg).estimates
    )
    is_missing = test[[*PREDICTORS, *categorical_cols]].isna().any(axis=1)
    is_unseen = ~test[categorical_cols].isin(levels).all(axis=1)
    status = np.select([is_missing, is_unseen], ["missing", "unseen"], "ok")
    scores = np.where(status == "ok", predicted, np.nan)
    expected = test[["car_id", "mpg"]].assign(status=status, p_mpg=scores)
    assert_rows_equal(
        result, pa.Table.from_pandas(expected, preserve_index=False), rel=1e-7
    )


def test_car_make_effects(result, cars):
    expected = fit_regression(cars, "mpg", PREDICTORS, "make").terms()
    assert_rows_equal(result, expected, rel=1e-7, absolute=0)


def test_feed_make_scoring(result, cars, data_dir):
    fit = fit_regression(cars, "mpg", PREDICTORS, "make")
    coefs = dict(zip(fit.design, fit.estimates))
    feed = load(data_dir, "car_feed").drop_duplicates("test_id")
    effects = {
        make: coefs.get(f"make_{make}", 0.0) for make in cars.make[fit.target.index]
    }
    scores = (
        coefs["intercept"]
        + feed.make.map(effects)
        + sum(feed[x] * coefs[x] for x in PREDICTORS)
    )
    scores = [None if math.isnan(score) else score for score in scores]
    assert_rows_equal(result, zip(feed.test_id, feed.make, scores, scores))


def test_pupil_weight_study(spark, data_dir, pupils, caplog):
    caplog.set_level("INFO", "statframe.report")
    fit = fit_regression(pupils, "weight", ["height"], "sex")
    assert_rows_equal(
        pupil_models.pupil_weight_study(spark, data_dir), fit.terms(), 1e-7, absolute=0
    )
    for statistic in (
        1 - fit.sse / fit.sst,
        fit.sigma,
        *np.quantile(fit.residuals, [0, 0.25, 1]),
    ):
        assert f"{statistic:.8g}" in caplog.text


def test_pupil_fit_summary(result, pupils):
    fit = fit_regression(pupils, "weight", ["height"], "sex")
    names = "n df_model df_error ssr sse sst sigma r2 adj_r2 f_value f_p_value".split()
    names += [f"residual_{name}" for name in ("min", "p25", "median", "p75", "max")]
    values = [*fit.statistics(), *np.quantile(fit.residuals, [0, 0.25, 0.5, 0.75, 1])]
    assert_rows_equal(result, zip(names, map(float, values), strict=True))


def test_car_fit_statistics(result, cars):
    assert_rows_equal(result, [fit_regression(cars, "mpg", PREDICTORS).statistics()])


def test_car_model_export(result, cars):
    fit = fit_regression(cars[is_train(cars.car_id)], "mpg", PREDICTORS)
    by_statistic = list(zip(*fit.terms(limits=True), strict=True))[1:-1]
    names = ["estimate", "std_error", "t_value", "p_value", "lower", "upper"]
    expected = [
        (name, *row, fit.sigma) for name, row in zip(names, by_statistic, strict=True)
    ]
    assert_rows_equal(result, expected, rel=1e-7, absolute=0)


def test_car_collinearity(result, cars):
    fits = {
        x: fit_regression(
            cars, x, [other for other in CANDIDATE_PREDICTORS if other != x]
        )
        for x in CANDIDATE_PREDICTORS
    }
    expected = [
        (x, fit.n, 1 - fit.sse / fit.sst, fit.sst / fit.sse) for x, fit in fits.items()
    ]
    assert_rows_equal(result, expected)


def test_car_forward_selection(result, cars):
    complete_cases = cars.dropna(subset=list(CAR_MEASURES))
    selected, expected = [], []
    while True:
        fit = fit_regression(complete_cases, "mpg", selected)
        bic = fit.n * math.log(fit.sse / fit.n) + (len(selected) + 1) * math.log(fit.n)
        if expected and bic >= expected[-1][-1]:
            break
        added_term = selected[-1] if selected else "intercept"
        expected.append(
            (len(selected), added_term, fit.n, fit.sse, 1 - fit.sse / fit.sst, bic)
        )
        remaining = sorted(set(CANDIDATE_PREDICTORS) - set(selected))
        if not remaining:
            break
        selected.append(
            min(
                remaining,
                key=lambda x: fit_regression(complete_cases, "mpg", [*selected, x]).sse,
            )
        )
    assert_rows_equal(result, expected)


def test_car_residual_normal_plot(spark, data_dir, cars, any_limits):
    fit = fit_regression(cars, "mpg", PREDICTORS)
    probabilities = {point_no: (point_no - 0.5) / 200 for point_no in range(1, 201)}
    expected = [
        (
            point_no,
            p,
            np.quantile(fit.residuals, p),
            NormalDist(0, fit.sigma).inv_cdf(p),
        )
        for point_no, p in probabilities.items()
    ]
    assert_rows_equal(car_models.car_residual_normal_plot(spark, data_dir), expected)


def test_car_robust_fit(result, cars):
    fit = fit_regression(cars, "mpg", PREDICTORS)
    x = fit.design.to_numpy()
    y = fit.target.to_numpy()
    cutoff = 1.345 * fit.sigma
    robust_coefs = fit.estimates
    for _ in range(100):
        sqrt_weights = np.sqrt(
            cutoff / np.maximum(np.abs(y - x @ robust_coefs), cutoff)
        )
        robust_coefs = np.linalg.lstsq(x * sqrt_weights[:, None], y * sqrt_weights)[0]
    terms = zip(fit.design, fit.estimates, robust_coefs, strict=True)
    assert_rows_equal(result, [(*t, cutoff, fit.n) for t in terms])


def test_car_sandwich_errors(result, cars):
    fit = fit_regression(cars, "mpg", PREDICTORS)
    x = fit.design.to_numpy()
    ols_std_errors = np.sqrt(np.diag(fit.covariance))
    x_pinv = np.linalg.pinv(x)
    dfbeta = x_pinv * fit.residuals / (1 - (x * x_pinv.T).sum(axis=1))
    fit.covariance = dfbeta @ dfbeta.T
    terms = zip(fit.terms(limits=True), ols_std_errors, strict=True)
    expected = [(*term[:3], std_error, *term[3:]) for term, std_error in terms]
    assert_rows_equal(result, expected, rel=1e-7, absolute=0)


def test_feed_prediction_intervals(result, data_dir, cars):
    fit = fit_regression(cars, "mpg", PREDICTORS)
    expected = []
    for row in load(data_dir, "car_feed").drop_duplicates("test_id").itertuples():
        x = np.array([1, row.wt, row.hp, row.am])
        predicted = x @ fit.estimates
        margin = t_critical(fit.df) * np.sqrt(fit.sigma**2 + x @ fit.covariance @ x)
        is_outside = (
            None if np.isnan(row.mpg) else bool(abs(row.mpg - predicted) > margin)
        )
        values = (predicted, predicted - margin, predicted + margin, is_outside)
        expected.append((row.test_id, *([None] * 4 if np.isnan(predicted) else values)))
    assert_rows_equal(result, expected)


def test_slope_equality_test(result, pupils):
    pooled, common_slope = (
        fit_regression(pupils, "weight", ["height"], factor) for factor in (None, "sex")
    )
    dummies = pd.get_dummies(pupils.sex)
    separate_slopes = Fit(
        pd.concat([dummies, dummies.mul(pupils.height, axis=0)], axis=1), pupils.weight
    )
    expected = [("one_line", pooled.n, 2, pooled.sse, None, None)]
    for name, reduced, full in (
        ("shared_slope", pooled, common_slope),
        ("own_slopes", common_slope, separate_slopes),
    ):
        dof_diff = reduced.df - full.df
        f = (reduced.sse - full.sse) / dof_diff / full.sigma**2
        expected.append(
            (
                name,
                full.n,
                full.n - full.df,
                full.sse,
                f,
                f_survival_function(f, dof_diff, full.df),
            )
        )
    assert_rows_equal(result, expected, 1e-7, absolute=0)


def fit_lines_by_sex(pupils: pd.DataFrame):
    for sex, group in pupils.groupby("sex"):
        if group.height.nunique() > 1:
            grid = np.linspace(group.height.min(), group.height.max(), 100)
            yield sex, group, grid, np.polyfit(group.height, group.weight, 1)


def test_pupil_trend_chart(result, pupils):
    expected = []
    for sex, group, grid, coefs in fit_lines_by_sex(pupils):
        fit = fit_regression(group, "weight", ["height"]) if len(group) > 2 else None
        for point_no, height in enumerate(grid):
            predicted = np.polyval(coefs, height)
            band = [None] * 3
            if fit:
                std_error = math.sqrt([1, height] @ fit.covariance @ [1, height])
                margin = t_critical(fit.df) * std_error
                band = [std_error, predicted - margin, predicted + margin]
            expected.append(
                (sex, point_no, len(group), *coefs, height, predicted, *band)
            )
    assert_rows_equal(result, expected)


def test_trend_band_bootstrap(result, pupils):
    bands = dict(list(result.to_pandas().sort_values("point_no").groupby("sex")))
    rng = np.random.default_rng(1)
    for sex, group, grid, coefs in fit_lines_by_sex(pupils):
        band = bands.pop(sex)
        np.testing.assert_allclose(band.height, grid)
        np.testing.assert_allclose(band.fit, np.polyval(coefs, grid))
        if group.height.nunique() < 30:
            assert band.band_low.isna().all() and band.band_high.isna().all()
            continue
        points = group[["height", "weight"]].to_numpy()
        resamples = (
            points[rng.integers(len(points), size=len(points))] for _ in range(4000)
        )
        fits = [np.polyval(np.polyfit(*sample.T, 1), grid) for sample in resamples]
        bounds = np.quantile(fits, [0.005, 0.06, 0.94, 0.995], axis=0)
        assert band.band_low.between(bounds[0], bounds[1]).all()
        assert band.band_high.between(bounds[2], bounds[3]).all()
    assert not bands


def assert_within_rank_error(
    values: np.ndarray, actual: float, p: float, relative_error: float
) -> None:
    nearest = values[np.abs(values - actual).argmin()]
    assert nearest == pytest.approx(actual, abs=1e-9)
    assert (values < nearest).sum() <= (p + relative_error) * len(values) + 1
    assert (values <= nearest).sum() >= (p - relative_error) * len(values) - 1


def test_car_describe_approx(spark, data_dir, cars):
    rows = profiles.car_describe_approx(spark, data_dir).collect()
    assert sorted(row.variable for row in rows) == sorted(CAR_MEASURES)
    for row in rows:
        values = cars[row.variable].dropna()
        assert (row.n, row.n_missing) == (len(values), len(cars) - len(values))
        exact_stats = [row.mean, row.stddev, row.min_value, row.max_value]
        assert exact_stats == pytest.approx(
            list(values.agg(["mean", "std", "min", "max"])), rel=1e-10
        )
        for actual, p in ((row.p25, 0.25), (row.median, 0.5), (row.p75, 0.75)):
            assert_within_rank_error(values.to_numpy(), actual, p, 0.001)


def test_residual_quantiles_approx(spark, data_dir, cars):
    fit = fit_regression(cars, "mpg", PREDICTORS)
    makes = cars.make[fit.target.index].to_numpy()
    rows = car_models.residual_quantiles_approx(spark, data_dir).collect()
    assert {row.make for row in rows} == set(makes)
    for row in rows:
        residuals = fit.residuals[makes == row.make]
        assert row.n == len(residuals)
        for actual, p in ((row.p05, 0.05), (row.median, 0.5), (row.p95, 0.95)):
            assert_within_rank_error(residuals, actual, p, 0.005)


def test_level_counts_approx(spark, data_dir):
    tables = {name: load(data_dir, name) for name in ("cars", "pupils")}
    rows = profiles.level_counts_approx(spark, data_dir).collect()
    assert len(rows) == sum(len(table.columns) for table in tables.values())
    for row in rows:
        values = tables[row.table_name][row.column_name].dropna()
        assert row.n_values == len(values)
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.05, abs=1)


def test_mpg_learned_model(spark, sample_dir):
    cars = load(sample_dir, "cars")
    train = cars[is_train(cars.car_id)]
    test = cars[~is_train(cars.car_id)]
    predictions = car_models.mpg_learned_model(spark, sample_dir).toPandas()
    assert sorted(predictions.car_id) == sorted(test.car_id)

    holdout = test.merge(predictions).dropna(subset=["mpg", *PREDICTORS])
    intercept, *slopes = fit_regression(train, "mpg", PREDICTORS).estimates
    baseline = intercept + holdout[list(PREDICTORS)] @ slopes
    assert (holdout.act - holdout.prd).abs().mean() <= 0.85 * (
        holdout.mpg - baseline
    ).abs().mean()


def test_learned_predictions_are_finite_and_ignore_holdout_targets(
    spark, awkward_dir, tmp_path
):
    original_rows = (
        car_models.mpg_learned_model(spark, awkward_dir).drop("act").collect()
    )
    assert all(math.isfinite(row.prd) for row in original_rows)

    is_holdout = col("car_id").isin([row.car_id for row in original_rows])
    cars_df = load_table(spark, awkward_dir, "cars")
    modified_df = cars_df.withColumn(
        "mpg", when(is_holdout, 999.0).otherwise(col("mpg"))
    )
    modified_df.repartition(5).write.parquet(f"{tmp_path}/cars.parquet")
    assert_rows_equal(
        car_models.mpg_learned_model(spark, str(tmp_path)).drop("act"),
        original_rows,
        rel=1e-11,
    )
