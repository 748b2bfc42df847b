"""Data profiling jobs: summary statistics, histograms, missing values, drift and reconciliation."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_overlap,
    avg,
    col,
    format_string,
    greatest,
    least,
    lit,
)

from statframe.models.selection import corr_matrix
from statframe.operators import profile
from statframe.operators.charts import bubble_table, heatmap, histogram
from statframe.operators.missing import drop_incomplete_rows, count_missing_patterns
from statframe.operators.relational import row_count
from statframe.plans.fuel_model import PREDICTORS, TARGET, split_cars
from statframe.sources.tables import (
    CAR_MEASURES,
    PUPIL_MEASURES,
    load_distinct,
    load_table,
)
from statframe.sources.workspace import snapshot, unique_name, checkpoint_to_parquet


def pupil_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each pupil measure and a height histogram, in long format."""
    pupils = load_table(spark, data_dir, "pupils")
    summary = profile.describe(pupils, PUPIL_MEASURES)
    summary = summary.withColumnsRenamed({"min_value": "min", "max_value": "max"})
    bins = histogram(pupils, ["height"]).select(
        "variable",
        format_string("bin_%d", "bin_no").alias("statistic"),
        col("n").cast("double").alias("stat_value"),
    )
    return summary.unpivot("variable", None, "statistic", "stat_value").unionByName(
        bins
    )


def car_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for each car measure."""
    return profile.describe(load_table(spark, data_dir, "cars"), CAR_MEASURES)


def car_describe_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for mpg, weight and horsepower, grouped by make."""
    return profile.describe(
        load_table(spark, data_dir, "cars"), ["mpg", "wt", "hp"], by=["make"]
    )


def car_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all car measures in one pass, with approximate quartiles within 0.1% rank error."""
    return profile.describe(
        load_table(spark, data_dir, "cars"), CAR_MEASURES, rank_error=0.001
    )


def height_histogram_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a height histogram for each sex, using shared bins so they are comparable."""
    return histogram(
        load_table(spark, data_dir, "pupils"), ["height"], by=["sex"]
    ).drop("variable")


def pupil_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin height and weight by sex on a shared grid, as scatter data for the trend chart."""
    return heatmap(
        load_table(spark, data_dir, "pupils"), "height", "weight", by=["sex"]
    )


def car_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-width histogram for each car measure."""
    return histogram(load_table(spark, data_dir, "cars"), CAR_MEASURES)


def car_snapshot_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an mpg-by-cylinders heatmap from a session snapshot of cars, adding its row count."""
    cars = snapshot(load_table(spark, data_dir, "cars"), unique_name("cars_snapshot"))
    return heatmap(cars, "mpg", "cyl").withColumn(
        "snapshot_rows", row_count(cars).scalar()
    )


def car_bubble_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one bubble per ``(hp, cyl)``, sized by mean mpg and labelled with its first model."""
    cars = drop_incomplete_rows(
        load_table(spark, data_dir, "cars"), ["hp", "cyl", TARGET]
    )
    # Clamp the mean: rounding can shift it even for equal values, which radius scaling amplifies.
    clamped_mean = greatest(F.min(TARGET), least(avg(TARGET), F.max(TARGET)))
    bubbles = bubble_table(cars, "hp", "cyl", size=clamped_mean, label="model_name")
    return bubbles.withColumnsRenamed({"n_rows": "n", "size": "mean_mpg"})


def car_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlation and R-squared for each pair of car measures, using complete rows only."""
    return corr_matrix(load_table(spark, data_dir, "cars"), CAR_MEASURES)


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's train and test distributions to check that the split is balanced."""
    cars = load_table(spark, data_dir, "cars")
    comparison = profile.compare_samples(cars, CAR_MEASURES, split_cars(cars).is_train)
    return comparison.toDF(
        "variable", "n_train", "n_test", "mean_train", "mean_test", "max_gap"
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data drift between the stored cars used for training and the feed to be scored."""
    cars = load_table(spark, data_dir, "cars").select(*CAR_MEASURES)
    feed = checkpoint_to_parquet(
        load_distinct(spark, data_dir, "car_feed", *CAR_MEASURES), "tests"
    )
    combined = cars.unionByName(feed, allowMissingColumns=True)
    comparison = profile.compare_samples(
        combined, CAR_MEASURES, col("test_id").isNull()
    )
    return comparison.toDF(
        "variable", "n_stored", "n_feed", "mean_stored", "mean_feed", "max_gap"
    )


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars per missing-value pattern, and flag whether the fuel model can use those rows."""
    patterns = count_missing_patterns(load_table(spark, data_dir, "cars"), CAR_MEASURES)
    return patterns.select(
        array_join("missing", ",").alias("missing_columns"),
        array_size("missing").alias("n_missing"),
        col("n_rows").alias("n_cars"),
        "pct",
        (~arrays_overlap("missing", lit([TARGET, *PREDICTORS]))).alias("fits_model"),
    )


def table_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of cars, pupils and captions with type, row count, nulls and text width."""
    return _apply_and_union_tables(
        spark, data_dir, ["cars", "pupils", "captions"], profile.contents
    )


def level_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish keys, categorical columns and measures."""
    return _apply_and_union_tables(
        spark, data_dir, ["cars", "pupils"], profile.level_counts
    )


def copy_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed record against its stored car, column by column."""
    cars = load_table(spark, data_dir, "cars")
    feed = checkpoint_to_parquet(
        load_distinct(spark, data_dir, "car_feed", *cars.columns), "tests"
    )
    return profile.reconcile(
        cars, feed, "car_id", ["make", "model_name", *CAR_MEASURES]
    )


def _apply_and_union_tables(
    spark: SparkSession,
    data_dir: str,
    names: list[str],
    job: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    results = [
        job(load_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, results)
