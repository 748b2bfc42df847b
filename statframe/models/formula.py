"""Linear model formulas, represented as a weighted sum of terms."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, when

from statframe.functions.names import col
from statframe.functions.numeric import finite, total
from statframe.operators.factors import indicator, level_number, level_text, term_name


@dataclass(frozen=True)
class Term:
    """A numeric ``column``, one ``level`` of a factor, or the intercept if neither is set."""

    column: str | None = None
    level: str | None = None

    @property
    def name(self) -> str:
        """The term's display name in reports."""
        if self.column is None:
            return "intercept"
        return self.column if self.level is None else term_name(self.column, self.level)


INTERCEPT = Term()


@dataclass(frozen=True)
class Formula:
    """A mapping of terms to coefficients. Baseline levels are included with coefficient 0."""

    coefficients: Mapping[Term, float]

    @property
    def levels(self) -> dict[str, list[str]]:
        """The known levels of each categorical column, in code point order."""
        levels_by_column: dict[str, list[str]] = {}
        for term in self.coefficients:
            if term.level is not None:
                levels_by_column.setdefault(term.column, []).append(term.level)
        return {column: sorted(levels) for column, levels in levels_by_column.items()}

    def value_of(self, term: Term) -> Column:
        """Return the term's raw value, or null if the row has an unseen level."""
        if term.column is None:
            return lit(1.0)
        if term.level is None:
            return col(term.column).cast("double")
        return indicator(term.column, term.level, self.levels[term.column])

    def weighted_sum(self) -> Column:
        """Return the weighted sum of the terms. Null, NaN and infinite values propagate.

        Each categorical column takes a single effect lookup, regardless of its cardinality.
        """
        weights = self.coefficients
        addends = [
            self.value_of(term) * weights[term]
            for term in weights
            if term.level is None
        ]
        for column, levels in self.levels.items():
            effects_json = json.dumps(
                [float(weights[Term(column, level)]) for level in levels]
            )
            effects = from_json(lit(effects_json), "array<double>")
            addends.append(effects[level_number(column, levels)])
        return total(addends)

    def prediction(self) -> Column:
        """Return the predicted value, or null if any term is missing."""
        return finite(self.weighted_sum())

    def status(self) -> Column:
        """Return ``missing`` (missing predictor), else ``unseen`` (unknown level), else ``ok``."""
        levels = self.levels
        numeric = [
            finite(self.value_of(term))
            for term in self.coefficients
            if term.level is None
        ]
        return (
            when(_any_null([*numeric, *map(level_text, levels)]), "missing")
            .when(_any_null(map(level_number, levels, levels.values())), "unseen")
            .otherwise("ok")
        )


def _any_null(values: Iterable[Column]) -> Column:
    return total([value.isNull().cast("int") for value in values]) > 0
