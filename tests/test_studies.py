"""Tests for the core studies, mortality basis and tariff against hand-calculated values."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from qxbook.assumptions import DEFAULT_BASIS
from qxbook.functions.mortality import life_expectancy, mortality_rate
from qxbook.operators.life_table import (
    build_life_table,
    mortality_horizon,
    stress_mortality,
    survival_curves,
    survival_probabilities,
)
from qxbook.schemas import LIFE_TABLE, POLICIES
from tests.support import make_df, policy, make_rate, collect_sorted_tuples


@pytest.fixture
def short_life(spark):
    return make_df(
        spark,
        LIFE_TABLE,
        [
            make_rate(60, 0.1),
            make_rate(61, 0.2),
            make_rate(62, 0.5),
            make_rate(63, 1.0),
        ],
    )


@pytest.fixture
def three_policies(spark):
    rows = [
        policy("A", status="Expired"),
        policy(
            "B",
            holder_age=61,
            sum_assured=2000.0,
            annual_premium=500.0,
            status="Claimed",
        ),
        policy("unrated", holder_age=70, sum_assured=5000.0, annual_premium=900.0),
    ]
    return make_df(spark, POLICIES, rows)


def test_survival_probabilities_require_rates_for_full_term(short_life):
    assert collect_sorted_tuples(survival_probabilities(short_life, ages=None)) == [
        ("Female", "Non-Smoker", 60, 0.9, 0.8, 0.5, 0.36),
        ("Female", "Non-Smoker", 61, 0.8, 0.5, 0.0, 0.0),
    ]


def test_default_life_table(spark):
    rows = collect_sorted_tuples(build_life_table(spark, decimals=6))
    assert len(rows) == 252
    assert {
        (18, "Male", False, 0.000420, 67.0),
        (18, "Female", True, 0.000805, 65.0),
        (45, "Female", False, 0.002652, 44.0),
        (65, "Male", True, 0.032799, 14.0),
        (80, "Male", True, 0.101029, 1.0),
    } <= set(rows)


def test_life_table_uses_custom_ages_and_basis_and_caps_rates(spark):
    high_mortality_basis = replace(
        DEFAULT_BASIS, base_age=100, base_rate=0.5, max_rate=0.9
    )
    assert collect_sorted_tuples(
        build_life_table(spark, range(100, 101), high_mortality_basis), "qx"
    ) == [
        (0.5,),
        (0.6,),
        (0.9,),
        (0.9,),
    ]


def test_mortality_horizon_drops_ages_whose_window_includes_missing_age(spark):
    life_table_df = build_life_table(spark)
    all_keys = set(
        collect_sorted_tuples(
            mortality_horizon(life_table_df), "age", "gender", "is_smoker"
        )
    )
    horizon_with_gap_df = mortality_horizon(
        life_table_df.where("NOT (age = 26 AND gender = 'Male' AND is_smoker)")
    )
    assert len(all_keys) == 244
    assert all_keys - set(
        collect_sorted_tuples(horizon_with_gap_df, "age", "gender", "is_smoker")
    ) == {(age, "Male", True) for age in (24, 25, 26)}


def test_survival_and_cumulative_mortality_sum_to_one(spark):
    curves_pdf = survival_curves(
        stress_mortality(build_life_table(spark), 15)
    ).toPandas()
    for _, curve in curves_pdf.sort_values("year_no").groupby(
        ["age", "gender", "is_smoker"]
    ):
        assert curve["survival"].is_monotonic_decreasing
        assert (
            curve["survival"] + curve["deferred_mortality"].cumsum() - 1
        ).abs().max() < 1e-12


def test_mortality_functions_propagate_nulls(spark):
    null_key_rows = [
        make_rate(None, None),
        make_rate(40, None, gender=None),
        make_rate(40, None, is_smoker=None),
    ]
    key_columns = [F.col(name) for name in LIFE_TABLE.key]
    result_df = stress_mortality(make_df(spark, LIFE_TABLE, null_key_rows)).select(
        "qx", mortality_rate(*key_columns), life_expectancy(*key_columns)
    )
    assert collect_sorted_tuples(result_df) == [(None, None, None)] * 3
