"""Tests that compare column functions with Python's numeric and string operations."""

from __future__ import annotations

import math
from statistics import NormalDist

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from statframe.functions import text
from statframe.functions.delimited import parse_fields_strict
from statframe.functions.distributions import f_p_value, t_critical, t_p_value
from statframe.functions.numeric import finite, gcd
from statframe.sources.local import from_local
from tests import brute_force

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)
long_strategy = st.integers(-(2**63) + 1, 2**63 - 1)


def evaluate_column(spark, rows, schema, column) -> list:
    return [row[0] for row in from_local(spark, rows, schema).select(column).collect()]


def test_finite_maps_nan_and_infinity_to_null(spark):
    values = [None, math.nan, math.inf, -math.inf, 0.0, -1e308]
    actual = spark.range(1).select(*(finite(lit(value)) for value in values)).first()
    assert list(actual) == [None, None, None, None, 0.0, -1e308]


@few_examples
@given(st.lists(st.tuples(long_strategy, long_strategy), min_size=20))
def test_gcd_matches_math_gcd(spark, pairs):
    assert evaluate_column(spark, pairs, "a long, b long", gcd("a", "b")) == [
        math.gcd(*p) for p in pairs
    ]


def test_gcd_handles_worst_case_inputs_in_aggregation(spark):
    pairs = [(2, 1)]
    while sum(pairs[-1]) < 2**63:
        pairs.append((sum(pairs[-1]), pairs[-1][0]))
    pairs_df = from_local(
        spark, [*pairs, *(pair[::-1] for pair in pairs)], "a long, b long"
    )
    assert pairs_df.agg(F.max(gcd("a", "b"))).first()[0] == 1


def test_gcd_returns_null_for_null_or_min_long_input(spark):
    pairs = [(None, 4), (4, None), (-(2**63), 2), (0, -(2**63)), (0, 0)]
    assert evaluate_column(spark, pairs, "a long, b long", gcd("a", "b")) == [
        None,
        None,
        None,
        None,
        0,
    ]


@pytest.mark.parametrize("level", [0.5, 0.95, 0.999])
def test_t_critical_matches_brute_force(spark, level):
    dof_values = [1, 2, 3, 30, 199, 200, 201, 5000]
    actual = evaluate_column(
        spark, [(dof,) for dof in dof_values], "df long", t_critical(level, "df")
    )
    assert actual == pytest.approx(
        [brute_force.t_critical(dof, level) for dof in dof_values], rel=1e-9
    )


def test_t_converges_to_normal_and_requires_positive_degrees_of_freedom(spark):
    dof_rows = [(10**13,), (0,), (-1,), (None,)]
    z_critical = pytest.approx(NormalDist().inv_cdf(0.975))
    assert evaluate_column(spark, dof_rows, "df long", t_critical(0.95, "df")) == [
        z_critical,
        None,
        None,
        None,
    ]
    p_value = pytest.approx(2 * NormalDist().cdf(-2), rel=1e-5)
    assert (
        evaluate_column(spark, dof_rows, "df long", t_p_value(lit(-2), "df"))
        == [p_value] + [None] * 3
    )


def test_f_p_value_matches_brute_force(spark):
    cases = [
        (f, a, b)
        for f in (0.0, 0.3, 4.0, 60.0, 1e4)
        for a in (1, 7)
        for b in (1, 9, 40_000)
    ]
    actual = evaluate_column(
        spark, cases, "f double, a int, b int", f_p_value("f", "a", "b")
    )
    assert actual == pytest.approx(
        [brute_force.f_survival_function(*case) for case in cases], rel=1e-8, abs=0
    )


@few_examples
@given(
    st.lists(
        st.text(st.sampled_from("a⁄ 𝟟") | st.characters(codec="utf-8")), min_size=20
    )
)
def test_label_metrics_count_bytes_and_code_points(spark, texts):
    actual = evaluate_column(
        spark, [(t,) for t in texts], "t string", array(*text.label_metrics("t"))
    )
    assert actual == [[len(t.encode()), len(t), t.find("⁄") + 1] for t in texts]


@few_examples
@given(
    st.dictionaries(st.sampled_from("ab\\\0𝟟é"), st.text("ab\0🔬", max_size=2)),
    st.lists(st.text("abc\\\0𝟟é"), min_size=20),
)
def test_map_characters_matches_str_translate(spark, mapping, texts):
    actual = evaluate_column(
        spark, [(t,) for t in texts], "t string", text.map_characters("t", mapping)
    )
    assert actual == [t.translate(str.maketrans(mapping)) for t in texts]


@few_examples
@given(
    st.sampled_from(";|\t^"),
    st.lists(st.tuples(*[st.text('a ;|\t^"\n')] * 3), min_size=20),
)
def test_parse_fields_strict_round_trips_quoted_fields(spark, sep, records):
    def quote_if_needed(field: str) -> str:
        return (
            '"' + field.replace('"', '""') + '"' if {sep, '"'} & set(field) else field
        )

    lines = [(sep.join(map(quote_if_needed, record)),) for record in records]
    actual = evaluate_column(
        spark, lines, "line string", parse_fields_strict("line", 3, sep)
    )
    assert actual == [list(record) for record in records]


def test_parse_fields_strict_rejects_malformed_quotes_and_wrong_field_counts(spark):
    lines = [
        (line,) for line in ["a", "a;b;c", 'a";b', '"a"x;b', '"a;b', ' "a";b', None]
    ]
    assert evaluate_column(
        spark, lines, "line string", parse_fields_strict("line", 2)
    ) == [None] * len(lines)
