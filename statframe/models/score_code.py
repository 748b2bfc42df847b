"""Serialise models as human-readable scoring code, one term per line::

    -- a comment
    + 32.8
    + -2.4e-03 * disp
    + 7.4 * (sex = "M")
    + -1.9 * (cyl = "6.0")

Lines may be empty or padded with spaces, levels are JSON strings, and duplicate terms are summed.
Code is never evaluated as SQL: it is validated against the schema of the table to be scored, and
only parsed values reach the query plan.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    collect_list,
    lit,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    trim,
    try_parse_json,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from statframe.functions.names import col, cols
from statframe.models.evaluation import accuracy
from statframe.models.formula import Formula, Term
from statframe.operators.lines import number_lines
from statframe.operators.relational import melt
from statframe.sources import filesystem
from statframe.sources.catalog import save_managed
from statframe.sources.local import from_local
from statframe.sources.workspace import checkpoint

_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_TERM_PATTERN = rf'(?s)\A\+ ({_NUMBER_PATTERN})(?: \* (?:\((.+?) = (".*")\)|(.+)))?\z'
# With more terms than this, the generated method is too large for the JVM to compile.
_TERMS_PER_PASS = 150


class InvalidCodeError(ValueError):
    """Raised when scoring code has no terms, or a line that is not a term, comment or blank."""


def render_score_code(formula: Formula, title: str = "") -> str:
    """Render a formula as scoring code, with coefficients at full precision."""
    lines = [f"-- {line}" for line in title.splitlines()]
    for term, coefficient in formula.coefficients.items():
        line = f"+ {float(coefficient)!r}"
        if term.level is not None:
            line += f" * ({term.column} = {json.dumps(term.level, ensure_ascii=False)})"
        elif term.column is not None:
            line += f" * {term.column}"
        lines.append(line)
    return "\n".join(lines) + "\n"


def export_score(
    spark: SparkSession,
    formula: Formula,
    path: str,
    title: str = "",
    replace: bool = False,
) -> None:
    """Write scoring code to a new file, or ``replace`` one and keep a backup alongside it."""
    filesystem.write_file_atomically(
        spark, path, render_score_code(formula, title), replace
    )


def load_score_code(spark: SparkSession, path: str, schema: StructType) -> Formula:
    """Load a scoring code file, raising ``InvalidCodeError`` if it is not valid for ``schema``."""
    lines_df = number_lines(spark.read.text(path, wholetext=True), "value")
    coefficients: dict[Term, float] = {}
    for line in sorted(
        validate_code_lines(
            lines_df, "line_text", schema, numeric_levels=True
        ).collect()
    ):
        if line.is_offending:
            raise InvalidCodeError(f"{path}, line {line.line_no}: {line.line_text!r}")
        if line.is_term:
            term = Term(line.column, line.level)
            coefficients[term] = coefficients.get(term, 0.0) + line.coefficient
    if not coefficients:
        raise InvalidCodeError(f"{path} has no term")
    return Formula(coefficients)


def score_table(
    df: DataFrame,
    path: str,
    name: str,
    keep: Iterable[str] | None = None,
    output_table: str | None = None,
    format: str = "parquet",
    status: str | None = None,
) -> DataFrame:
    """Score ``df`` with a code file, adding ``name`` after the columns to ``keep`` (default all).

    If ``output_table`` is given, the result is saved as that managed table and read back from it.
    ``status`` names a column explaining why a row has no prediction: see ``Formula.status``.
    """
    formula = load_score_code(df.sparkSession, path, df.schema)
    passthrough_columns = cols(df.columns if keep is None else keep)
    status_columns = [] if status is None else [formula.status().alias(status)]
    scored_df = df.select(
        *passthrough_columns, *status_columns, formula.prediction().alias(name)
    )
    return (
        scored_df
        if output_table is None
        else save_managed(scored_df, output_table, format)
    )


def validate_code_lines(
    lines_df: DataFrame,
    code_column: str,
    schema: StructType,
    numeric_levels: bool = False,
) -> DataFrame:
    """Parse lines of scoring code and validate them against ``schema``.

    Adds ``is_term``, ``is_offending``, and each term's ``coefficient``, ``column`` and ``level``.
    Levels are allowed on string columns, and on numeric columns if ``numeric_levels`` is set.
    """
    numeric_names = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    string_names = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    line = trim(coalesce(col(code_column), lit("")))
    coefficient, factor, json_level, covariate = (
        nullif(regexp_extract(line, _TERM_PATTERN, group), lit(""))
        for group in (1, 2, 3, 4)
    )
    level = try_parse_json(json_level).cast("string")
    matches_schema = (
        when(
            factor.isin(numeric_names) & numeric_levels,
            level.try_cast("double").isNotNull(),
        )
        .when(factor.isNotNull(), factor.isin(string_names) & level.isNotNull())
        .when(covariate.isNotNull(), covariate.isin(numeric_names))
        .otherwise(True)
    )
    parsed_df = lines_df.withColumns(
        {
            "is_term": coefficient.isNotNull() & matches_schema,
            "coefficient": coefficient.cast("double"),
            "column": coalesce(factor, covariate),
            "level": level,
        }
    )
    is_valid = F.col("is_term") | (line == "") | line.startswith("--")
    return parsed_df.withColumn("is_offending", ~is_valid)


class StoredModels:
    """Models stored in a ``(model_id, line_no, code)`` table, validated against an input schema."""

    def __init__(self, lines_df: DataFrame, schema: StructType) -> None:
        self._lines = checkpoint(validate_code_lines(lines_df, "code", schema))

    def problems(self) -> DataFrame:
        """Report invalid lines and models with no terms: ``(model_id, line_no, code, problem)``."""
        invalid_lines_df = self._lines.where("is_offending").select(
            "model_id", "line_no", "code"
        )
        empty_models_df = (
            self._models().where(array_size("terms") == 0).select("model_id")
        )
        return invalid_lines_df.withColumn("problem", lit("bad_line")).unionByName(
            empty_models_df.withColumn("problem", lit("no_terms")),
            allowMissingColumns=True,
        )

    def first_valid(self) -> tuple[int, Formula] | None:
        """Return the id and formula of the valid model with the lowest id, if there is one."""
        model = self._models().where("is_valid").orderBy("model_id").first()
        return None if model is None else (model.model_id, _build_formula(model))

    def compare(self, df: DataFrame, target: str) -> DataFrame:
        """Evaluate the models on ``df`` and return ``(model_id, is_valid, n, rmse, r2)``.

        Invalid models are never run. Each pass over ``df`` scores one batch of models.
        """
        models_df = self._models()
        schema = "model_id bigint, n bigint, rmse double, r2 double"
        results = [from_local(df.sparkSession, [], schema)]
        for batch in _iter_model_batches(models_df.where("is_valid").toLocalIterator()):
            preds = {
                str(model.model_id): _build_formula(model).weighted_sum()
                for model in batch
            }
            scores_df = melt(
                df.select(col(target), *preds.values()).toDF("act", *preds),
                preds,
                ["act"],
            )
            model_id = lit(list(preds))[F.col("variable")].cast("long")
            metrics_df = accuracy(scores_df, "act", "value", ["variable"])
            results.append(metrics_df.select(model_id, "n", "rmse", "r2"))

        n = when(F.col("is_valid"), coalesce("n", lit(0))).alias("n")
        comparison_df = models_df.join(
            reduce(DataFrame.union, results), "model_id", "left"
        )
        return comparison_df.select("model_id", "is_valid", n, "rmse", "r2")

    def _models(self) -> DataFrame:
        """Return ``(model_id, is_valid, terms)`` for each model.

        Duplicate terms are summed first to bound the size of the ``terms`` array.
        """
        merged_df = self._lines.groupBy(
            "model_id", "is_term", "is_offending", "column", "level"
        ).agg(
            F.min("line_no").alias("line_no"), F.sum("coefficient").alias("coefficient")
        )
        term = when(
            F.col("is_term"), struct("line_no", "column", "level", "coefficient")
        )
        return merged_df.groupBy("model_id").agg(
            (bool_or("is_term") & ~bool_or("is_offending")).alias("is_valid"),
            sort_array(collect_list(term)).alias("terms"),
        )


def _iter_model_batches(models: Iterable[Row]) -> Iterator[list[Row]]:
    batch, n_terms = [], 0
    for model in models:
        if batch and n_terms + len(model.terms) > _TERMS_PER_PASS:
            yield batch
            batch, n_terms = [], 0
        batch.append(model)
        n_terms += len(model.terms)
    if batch:
        yield batch


def _build_formula(model: Row) -> Formula:
    return Formula(
        {Term(term.column, term.level): term.coefficient for term in model.terms}
    )
