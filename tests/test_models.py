"""Model fitting on small synthetic tables: reference values, degenerate input and scoring code."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from statframe.models import bootstrap, diagnostics
from statframe.models.additive import fit_additive
from statframe.models.bootstrap import bootstrap_band
from statframe.models.factor import compare_slopes, fit_factor_model
from statframe.models.grouped import fit_by_group, trend_band
from statframe.models.holdout import cross_validate, fit_with_holdout
from statframe.models.inference import coef_table, fit_stats
from statframe.models.linear import FitError, fit_ols, predict, residuals
from statframe.models.moments import table_moments
from statframe.models.robust import fit_huber
from statframe.models.score_code import (
    InvalidCodeError,
    StoredModels,
    export_score,
    load_score_code,
    score_table,
)
from statframe.models.selection import (
    corr_matrix,
    forward_selection,
    variance_inflation,
)
from statframe.sources.local import from_local
from tests.comparing import assert_rows_equal

PEOPLE = [
    ("F", 52.0, 58.0),
    ("F", 55.5, 79.5),
    ("F", 60.0, 86.0),
    ("F", 63.5, 101.0),
    ("F", 66.0, 109.5),
    ("M", 57.0, 84.5),
    ("M", 60.0, 97.0),
    ("M", 64.5, 108.0),
    ("M", 68.0, 129.5),
    ("M", 72.0, 141.0),
]
CARS = [
    (1, 31.5, 68, 1.8, 1),
    (2, 27.0, 92, 2.2, 1),
    (3, 23.5, 85, 3.0, 0),
    (4, 25.5, 110, 2.4, 1),
    (5, 21.0, 120, 2.9, 1),
    (6, 19.5, 115, 3.3, 0),
    (7, 18.0, 130, 3.6, 0),
    (8, 20.0, 170, 2.7, 1),
    (9, 16.5, 175, 3.9, 0),
    (10, 14.0, 235, 3.7, 0),
    (11, 11.5, 210, 5.1, 0),
    (12, 15.5, 280, 3.2, 1),
]


@pytest.fixture
def people(spark):
    return from_local(spark, PEOPLE, "sex string, height double, weight double")


@pytest.fixture
def columns(spark):
    """``y`` depends on ``a``, ``twice`` is collinear, ``flat`` constant, ``exact`` noise-free."""
    a, b, noise = np.random.default_rng(5).normal(size=(3, 200))
    data = {
        "a": a,
        "b": b,
        "twice": 2 * a + 0.1,
        "flat": 0.1,
        "y": 3 * a + noise,
        "exact": a - b,
    }
    return from_local(spark, pd.DataFrame(data)).repartition(3)


def assert_rows_close(actual, expected) -> None:
    assert_rows_equal(actual, expected, absolute=1e-6)


def test_dummy_encoding_and_absorbed_levels_give_same_fit(spark, people):
    expected = [
        ("intercept", -129.163739, 13.837604, -9.334256, 0.000034, 10),
        ("height", 3.635753, 0.231158, 15.728409, 0.000001, 10),
        ("sex_M", 7.384809, 2.677947, 2.757638, 0.028192, 10),
    ]
    ols_model = fit_ols(people, "weight", ["height", "sex"])
    factor_model = fit_factor_model(people, "weight", ["height"], "sex")
    assert_rows_close(coef_table(spark, ols_model), expected)
    assert_rows_close(factor_model.coef_table(), expected)

    for solution in (ols_model.solution, factor_model.solution):
        stats_df = fit_stats(spark, solution).drop("n", "ssr", "f_p_value")
        expected_stats = (
            2,
            7,
            103.047831,
            5332.4,
            3.836811,
            0.980675,
            0.975154,
            177.613952,
        )
        assert_rows_close(stats_df, [expected_stats])
    for scored_df in (residuals(ols_model, people), factor_model.residuals(people)):
        expected_summary = (10, -4.727151, -1.745563, -0.832795, 0.911960, 6.879437)
        assert_rows_close(diagnostics.residual_summary(scored_df), [expected_summary])


def test_wide_design_matrix_matches_absorbed_levels(spark, columns):
    df = columns.withColumn("group", (F.abs(F.hash("b")) % 40).cast("string"))
    ols_coef_df = coef_table(spark, fit_ols(df, "y", ["a", "group"]))
    assert_rows_equal(
        ols_coef_df, fit_factor_model(df, "y", ["a"], "group").coef_table()
    )


def test_high_cardinality_factors_match_numpy(spark):
    rng = np.random.default_rng(8)
    codes = rng.integers([300, 4], size=(4000, 2))
    x = rng.normal(size=4000)
    y = x + np.sin(codes).sum(axis=1) + rng.normal(size=4000)
    pdf = pd.DataFrame(codes, columns=["many", "few"]).astype(str).assign(x=x, y=y)
    many, few = (pd.get_dummies(pdf[name], drop_first=True) for name in ("many", "few"))
    design = np.column_stack([np.ones(4000), many, x, few])
    estimates = np.linalg.lstsq(design, y)[0]

    df = from_local(spark, pdf)
    model = fit_ols(df, "y", ["many", "x", "few"])
    np.testing.assert_allclose(model.estimates, estimates, atol=1e-9)
    assert_rows_equal(predict(model, df).select("x", "p_y"), zip(x, design @ estimates))


def test_factor_model_export_replaces_previous_export(spark, people, tmp_path):
    path = f"{tmp_path}/code.txt"
    export_score(spark, fit_ols(people, "weight", ["height"]).formula, path)
    model = fit_factor_model(people, "weight", ["height"], "sex")
    export_score(spark, model.formula, path, replace=True)
    assert_rows_equal(score_table(people, path, "p_weight"), model.predict(people))
    assert len(list(tmp_path.glob("_earlier-*"))) == 1


def test_additive_model_keeps_target_outliers_in_training(columns):
    contaminated_df = columns.unionByName(columns.limit(1).withColumn("y", lit(1e30)))
    assert fit_additive(contaminated_df, "y", ["a", "b"]).n == 201


def test_grouped_fits_and_confidence_bands_match_reference_values(people):
    fits = [
        ("F", 5, 3.436496, -117.327850, 0.964508),
        ("M", 5, 3.815608, -133.343577, 0.983037),
    ]
    assert_rows_close(fit_by_group(people, "height", "weight", ["sex"]), fits)
    band_df = trend_band(people, "height", "weight", ["sex"], points=3).where(
        "sex = 'F'"
    )
    expected = [
        (52.0, 61.369931, 3.423277, 50.475536, 72.264326),
        (59.0, 85.425402, 1.951846, 79.213755, 91.637048),
        (66.0, 109.480872, 3.177490, 99.368682, 119.593063),
    ]
    assert_rows_close(
        band_df.select("height", "fit", "se_fit", "band_low", "band_high"), expected
    )


def test_holdout_supports_string_predictors(spark):
    cars_df = from_local(spark, CARS, "id long, mpg double, hp int, wt double, am int")
    for df in (cars_df, cars_df.withColumn("am", cars_df.am.cast("string"))):
        holdout = fit_with_holdout(df, "mpg", ["wt", "hp", "am"], "id")
        assert holdout.r2 == pytest.approx(0.905896, 1e-6)


def test_moments_are_numerically_stable_with_large_offset_and_outlier(spark):
    values = 1e9 + np.random.default_rng(2).normal(size=(20_000, 2))
    values[0] += 1e4
    moments = table_moments(
        from_local(spark, values.tolist(), "a double, b double"), ["a", "b"]
    )
    centred = values - 1e9
    np.testing.assert_allclose(
        moments.scatter, np.cov(centred.T, ddof=0) * 20_000, rtol=1e-12
    )


@pytest.mark.parametrize(
    "predictors", [["a", "twice"], ["a", "flat"], ["a", "b", "exact"]]
)
def test_collinear_predictors_raise_fit_error(columns, predictors):
    with pytest.raises(FitError, match="collinear"):
        fit_ols(columns, "y", predictors)


@pytest.mark.parametrize("size", [0, 1, 2])
def test_too_few_rows_raise_fit_error(people, size):
    small_df = people.limit(size)
    with pytest.raises(FitError, match="too few"):
        fit_ols(small_df, "weight", ["height"])
    with pytest.raises(FitError, match="too few"):
        fit_factor_model(small_df, "weight", ["height"], "sex")
    with pytest.raises(FitError, match="too few"):
        cross_validate(small_df, "weight", ["height"], "height")
    with pytest.raises(FitError, match="too few"):
        fit_with_holdout(small_df, "weight", ["height"], "height")


def test_predictor_collinear_with_factor_raises_fit_error(people):
    collinear_df = people.withColumn(
        "height", when(people.sex == "F", 0.1).otherwise(0.7)
    )
    with pytest.raises(FitError, match="collinear"):
        fit_factor_model(collinear_df, "weight", ["height"], "sex")
    with pytest.raises(FitError, match="two distinct"):
        compare_slopes(collinear_df, "height", "weight", "sex")


def test_f_test_is_null_for_identical_models(people):
    result_df = compare_slopes(people.where("sex = 'F'"), "height", "weight", "sex")
    assert_rows_equal(
        result_df.select("n_params", "f_value", "p_value"), [(2, None, None)] * 3
    )


def test_perfect_fit_returns_null_for_undefined_statistics(spark, columns):
    model = fit_ols(columns, "exact", ["a", "b"])
    assert_rows_equal(
        fit_stats(spark, model.solution).select("sse", "r2", "f_value"),
        [(0.0, 1.0, None)],
    )
    assert_rows_equal(
        coef_table(spark, model).select("t_value", "p_value"), [(None, None)] * 3
    )
    assert_rows_equal(
        diagnostics.with_influence_measures(model, columns)
        .select("cooks_d")
        .distinct(),
        [(None,)],
    )
    assert fit_huber(columns, model, 0.0) == model.formula
    assert fit_ols(columns, "flat", ["a"]).solution.r2 is None
    with pytest.raises(FitError, match="perfect"):
        forward_selection(columns, "exact", ["a", "b"])


def test_leverage_sums_to_the_number_of_terms(people):
    df = people.union(
        from_local(people.sparkSession, [("X", 60.0, 90.0)], people.schema)
    )
    rows = diagnostics.with_influence_measures(
        fit_ols(df, "weight", ["height", "sex"]), df
    ).collect()
    assert sum(row.leverage for row in rows) == pytest.approx(4)
    assert [row.sex for row in rows if row.student_rsd is None] == ["X"]


def test_feature_screening_handles_constant_and_collinear_columns(columns):
    vif_df = variance_inflation(columns, ["a", "b", "twice", "flat"])
    vif = {row.predictor: row for row in vif_df.collect()}
    assert (vif["flat"].r2, vif["flat"].vif, vif["a"].vif, vif["twice"].vif) == (
        None,
    ) * 4
    assert vif["b"].r2 == pytest.approx(columns.corr("a", "b") ** 2)

    corr_df = corr_matrix(columns, ["a", "flat"]).where("r IS NOT NULL")
    assert_rows_equal(corr_df, [("a", "a", 200, 1.0, 1.0)])
    steps_df = forward_selection(columns, "y", ["twice", "flat", "b", "a"])
    assert_rows_equal(steps_df.select("step_no", "added"), [(0, "intercept"), (1, "a")])


@pytest.mark.parametrize("cutoff", [0.01, 1.0])
def test_huber_fit_satisfies_estimating_equations(columns, cutoff):
    contaminated_df = columns.withColumn(
        "y", when(columns.a > 1.2, 500).otherwise(columns.y)
    )
    huber_formula = fit_huber(
        contaminated_df, fit_ols(contaminated_df, "y", ["a"]), cutoff
    )
    pdf = contaminated_df.withColumn("prd", huber_formula.prediction()).toPandas()
    clipped_residuals = (pdf.y - pdf.prd).clip(-cutoff, cutoff)
    assert [clipped_residuals.sum(), clipped_residuals @ pdf.a] == pytest.approx(
        [0, 0], abs=1e-7
    )


def test_bootstrap_depends_on_the_seed_but_not_on_partitioning(spark):
    points = np.random.default_rng(9).normal(size=(6000, 2)).tolist()
    df = from_local(spark, points, "a double, b double").withColumn(
        "g", when(expr("a > 2"), 1)
    )

    def collect_band(input_df, seed):
        return bootstrap_band(
            input_df, "a", "b", ["g"], points=3, resamples=200, seed=seed
        ).collect()

    baseline = collect_band(df, 1)
    assert_rows_equal(collect_band(df.repartition(7), 1), baseline, rel=1e-10)
    assert not {row.band_low for row in collect_band(df, 2)} & {
        row.band_low for row in baseline
    }


def test_resample_size_equals_group_size_regardless_of_chunking(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "_CHUNK_POINTS", 1)
    points = [(1, 0.0, 0.0), (1, 0.0, 6.0), (1, 3.0, 0.0)]
    df = from_local(spark, points, "g int, a double, b double")
    # A non-degenerate 3-point resample has at most two points at a = 0, so the intercept is 0, 3 or 6.
    for level in (0.1, 0.28, 0.4):
        band_df = bootstrap_band(
            df, "a", "b", ["g"], 2, level, resamples=4001, min_distinct=2
        )
        bounds = (0.0, 6.0) if level > 1 / 3 else (3.0, 3.0)
        assert_rows_equal(
            band_df.where("point_no = 0").select("band_low", "band_high"), [bounds]
        )


def test_bootstrap_band_width_matches_analytic_band_with_duplicate_points(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(5000, 2)).repeat(
        rng.choice([1, 1, 2, 16, 17], 5000), axis=0
    )
    df = from_local(spark, pd.DataFrame(points, columns=["a", "b"]).assign(g=1))
    width = (col("band_high") - col("band_low")).alias("width")
    bootstrap_df, analytic_df = (
        fn(df, "a", "b", ["g"], points=3) for fn in (bootstrap_band, trend_band)
    )
    assert_rows_equal(
        bootstrap_df.select("point_no", width),
        analytic_df.select("point_no", width),
        rel=0.15,
    )


def test_exported_score_code_matches_model_predictions_exactly(spark, people, tmp_path):
    special_char_level = 'M") \\ é\n+ 9'
    df = people.replace("M", special_char_level).toDF("the sex", "height.in", "weight")
    model = fit_ols(df, "weight", ["height.in", "the sex"])
    path = f"{tmp_path}/code.txt"
    export_score(spark, model.formula, path, "two\nlines")

    test_df = df.union(
        from_local(spark, [("unseen", 60.0, 1.0), ("F", None, 1.0)], df.schema)
    )
    scored_df = score_table(test_df, path, "p_weight")
    assert_rows_equal(scored_df, predict(model, test_df), rel=0, absolute=0)
    assert scored_df.where("p_weight IS NULL").count() == 2
    with pytest.raises(FileExistsError):
        export_score(spark, model.formula, path)


@pytest.mark.parametrize(
    "code",
    [
        "",
        "-- no term",
        "+ 1 * age",
        "+ 1 * sex",
        '+ 1 * (height = "a")',
        "+ 1 * (select 1)",
    ],
)
def test_invalid_score_code_is_rejected(spark, people, tmp_path, code):
    (tmp_path / "code.txt").write_text(code)
    with pytest.raises(InvalidCodeError):
        load_score_code(spark, f"{tmp_path}/code.txt", people.schema)


def test_compares_stored_models_across_multiple_batches(spark):
    lines = [(model_id, 1, f"+ {model_id}") for model_id in range(200)]
    code_df = from_local(spark, lines, "model_id long, line_no long, code string")
    zeros_df = spark.range(3).select(lit(0.0).alias("y"))
    expected = [(model_id, True, 3, float(model_id), None) for model_id in range(200)]
    assert_rows_equal(
        StoredModels(code_df, zeros_df.schema).compare(zeros_df, "y"), expected
    )


def test_invalid_stored_models_are_reported_line_by_line(spark, people):
    lines = [
        (1, 1, "+ 1"),
        (1, 2, "+ 1,5 * height"),
        (1, 3, "+ 2 * HEIGHT"),
        (2, 1, "-- + 1"),
    ]
    code_df = from_local(spark, lines, "model_id long, line_no long, code string")
    models = StoredModels(code_df, people.schema)
    bad_lines = [(*line, "bad_line") for line in lines[1:3]]
    assert_rows_equal(models.problems(), [*bad_lines, (2, None, None, "no_terms")])
    assert models.first_valid() is None
