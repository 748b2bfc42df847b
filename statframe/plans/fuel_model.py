"""Fuel model shared by the car jobs: mpg regressed on weight, horsepower and transmission."""

from __future__ import annotations

from pyspark.sql import DataFrame

from statframe.models.holdout import Holdout, fit_with_holdout
from statframe.models.linear import LinearModel, fit_ols
from statframe.operators.sampling import Split, split_exact
from statframe.sources.tables import CAR_MEASURES

TARGET = "mpg"
PREDICTION = "p_mpg"
PREDICTORS = ("wt", "hp", "am")
CANDIDATE_PREDICTORS = tuple(measure for measure in CAR_MEASURES if measure != TARGET)
CODE_TITLE = f"{PREDICTION}: least squares of {TARGET} on {', '.join(PREDICTORS)}"
TRAIN_FRACTION = 0.7
SEED = 42


def split_cars(cars: DataFrame) -> Split:
    """Return a seeded 70/30 train/test split of the cars."""
    return split_exact(cars, "car_id", TRAIN_FRACTION, SEED)


def fit_fuel_model(cars: DataFrame) -> LinearModel:
    """Fit the OLS fuel model on rows with no missing target or predictor values."""
    return fit_ols(cars, TARGET, PREDICTORS)


def evaluate_fuel_model_on_holdout(cars: DataFrame) -> Holdout:
    """Split the cars, fit on the training set and compute error metrics on the test set."""
    return fit_with_holdout(cars, TARGET, PREDICTORS, "car_id", TRAIN_FRACTION, SEED)
