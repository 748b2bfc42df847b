"""Data preparation jobs: filtering, deduplication, sampling and encoding."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count, lit, try_divide

from statframe.functions.numeric import finite
from statframe.operators.factors import dummy_encode_long
from statframe.operators.joins import join_null_safe
from statframe.operators.relational import (
    complement,
    derive,
    first_per_key,
    keep,
    where_equal,
)
from statframe.operators.sampling import split_exact
from statframe.sources.local import from_local
from statframe.sources.tables import load_distinct, load_table
from statframe.sources.workspace import checkpoint_to_parquet


def car_filter_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute power-to-weight ratio and gallons per 100 miles for manual four-cylinder cars."""
    cars = derive(
        where_equal(load_table(spark, data_dir, "cars"), cyl=4, am=1),
        hp_per_wt=try_divide(finite("hp"), finite("wt")),
        gallons_per_100=try_divide(lit(100), finite("mpg")),
    )
    return keep(cars, "car_id", "make", "hp_per_wt", "gallons_per_100")


def first_test_per_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's earliest test in the feed and its test count. Null timestamps sort last."""
    feed = load_distinct(
        spark, data_dir, "car_feed", "car_id", "tested_at", "make", "mpg"
    )
    order = [col("tested_at").isNull(), "tested_at", "test_id"]
    earliest = first_per_key(
        feed.dropna(subset="car_id"), ["car_id"], order, n_tests=count("*")
    )
    return keep(earliest, "car_id", "test_id", "tested_at", "make", "mpg", "n_tests")


def cars_outside_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cars with no matching test in the feed (anti join on ``car_id``)."""
    cars = keep(
        load_table(spark, data_dir, "cars"), "car_id", "make", "model_name", "mpg"
    )
    return complement(cars, load_table(spark, data_dir, "car_feed"), ["car_id"])


def pupil_sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a seeded sample of exactly 70% of the pupils, drawn without replacement."""
    pupils = checkpoint_to_parquet(
        load_distinct(spark, data_dir, "pupils", "school_id", "sex"), "pupils"
    )
    return pupils.withColumn(
        "in_sample", split_exact(pupils, "pupil_id", 0.7, seed=42).is_train
    )


def sex_dummy_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode each pupil's sex in long format, dropping the reference level."""
    return dummy_encode_long(
        load_distinct(spark, data_dir, "pupils", "sex"), "sex"
    ).drop("sex")


def local_frame_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join gearbox names from a pandas lookup table, and aggregate mpg by make and gearbox."""
    codes = pd.DataFrame(
        {"am": [0, 1, math.nan], "gearbox": ["automatic", "manual", "unknown"]}
    )
    gearboxes = from_local(spark, codes, "am double, gearbox string")
    cars = load_table(spark, data_dir, "cars").withColumn("am", finite("am"))
    # The lookup table always has three rows, so it is safe to broadcast.
    return (
        join_null_safe(cars, broadcast(gearboxes), ["am"], "left")
        .groupBy("make", "gearbox")
        .agg(count("*").alias("n_cars"), avg(finite("mpg")).alias("mean_mpg"))
    )
