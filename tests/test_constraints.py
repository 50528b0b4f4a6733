"""Test schema casts and constraint checks. The invalid values are synthetic."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from qxbook.operators import constraints
from qxbook.plans.quality import store_violations
from qxbook.schemas import CLAIM_FEED, CLAIMS, LIFE_TABLE, POLICIES
from tests.support import (
    make_claim,
    make_feed_row,
    make_df,
    policy,
    make_rate,
    collect_sorted_tuples,
    write_book,
)


@pytest.mark.parametrize(
    "check, expected",
    [
        (constraints.check_required, [("no name", "holder_name")]),
        (
            constraints.check_domains,
            [("flag", "is_smoker"), ("gender", "holder_gender")],
        ),
        (
            constraints.check_ranges,
            [("nan", "annual_premium"), ("old", "holder_age"), ("zero", "sum_assured")],
        ),
        (
            constraints.check_representable,
            [
                ("huge", "sum_assured"),
                ("long", "holder_name"),
                ("nan", "annual_premium"),
            ],
        ),
    ],
)
def test_each_check_reports_only_its_own_violations(spark, check, expected):
    rows = [
        policy("fine", status=None, holder_name="é" * 100),
        policy("no name", holder_name=None),
        policy("gender", holder_gender="male"),
        policy("flag"),
        policy("old", holder_age=81),
        policy("zero", sum_assured=0.0),
        policy("nan", annual_premium=math.nan),
        policy("huge", sum_assured=1e10),
        policy("long", holder_name="n" * 101),
    ]
    numeric_flags_df = make_df(spark, POLICIES, rows).selectExpr(
        "* EXCEPT (is_smoker)", "IF(policy_id = 'flag', 2, 1) AS is_smoker"
    )
    assert (
        collect_sorted_tuples(
            check(numeric_flags_df, POLICIES), "row_key", "column_name"
        )
        == expected
    )


def test_supports_inclusive_bounds_and_composite_keys(spark):
    rows = [
        make_rate(1, 0.0, ex=0.0),
        make_rate(2, 1.0),
        make_rate(2, 0.5),
        make_rate(2, 1.01, is_smoker=True),
    ]
    assert collect_sorted_tuples(
        constraints.check_table(make_df(spark, LIFE_TABLE, rows), LIFE_TABLE)
    ) == [
        ("mortality_life_table", "2|Female|0", "unique", "age|gender|is_smoker"),
        ("mortality_life_table", "2|Female|1", "range", "qx"),
    ]


def test_loose_and_strict_schemas_cast_to_same_rows(spark):
    expected_df = make_df(
        spark, POLICIES, [policy("A", is_smoker=True, sum_assured=1234.5)]
    )
    loose_df = expected_df.selectExpr("* EXCEPT (is_smoker, status)", "1L AS is_smoker")
    strict_df = constraints.cast_to_schema(expected_df, POLICIES, money="decimal")
    assert collect_sorted_tuples(strict_df, "sum_assured") == [(Decimal("1234.50"),)]
    for input_df in (loose_df, strict_df):
        cast_df = constraints.cast_to_schema(input_df, POLICIES)
        assert (cast_df.dtypes, collect_sorted_tuples(cast_df)) == (
            expected_df.dtypes,
            collect_sorted_tuples(expected_df),
        )


def test_null_status_is_not_defaulted(spark):
    df = make_df(spark, POLICIES, [policy("A", status=None)])
    assert collect_sorted_tuples(
        constraints.cast_to_schema(df, POLICIES), "status"
    ) == [(None,)]


def test_cast_to_schema_raises_on_unconvertible_value(spark):
    def cast_accident_date(date_str):
        df = make_df(
            spark,
            CLAIM_FEED,
            [make_feed_row(1, make_claim("C", "P"), accident_date=date_str)],
        )
        return constraints.cast_to_schema(df, CLAIMS).first().accident_date

    assert cast_accident_date("2024-02-29") == date(2024, 2, 29)
    with pytest.raises(SparkRuntimeException, match="does not convert"):
        cast_accident_date("2025")


def test_fractional_age_is_unconvertible(spark):
    df = make_df(spark, POLICIES, [policy("A")]).selectExpr(
        "* EXCEPT (holder_age)", "explode(array(40D, 40.5D)) AS holder_age"
    )
    cast_df = constraints.try_cast_to_schema(df, POLICIES)
    assert collect_sorted_tuples(cast_df, "holder_age", "unconvertible_fields") == [
        (None, 1),
        (40, 0),
    ]


def test_store_violations_cover_row_unique_and_foreign_key_constraints(spark, tmp_path):
    data_dir = write_book(
        tmp_path,
        mortality_life_table=[make_rate(60, 0.1), make_rate(61, -0.1)],
        policies=[policy("A"), policy("B"), policy("B", holder_name="n" * 101)],
        claims=[
            make_claim("1", "A"),
            make_claim("2", "a"),
            make_claim("3", "B", claim_amount=0.004),
        ],
    )
    assert collect_sorted_tuples(store_violations(spark, data_dir)) == [
        ("claims", "2", "foreign_key", "policy_id"),
        ("claims", "3", "representable", "claim_amount"),
        ("mortality_life_table", "61|Female|0", "range", "qx"),
        ("policies", "B", "representable", "holder_name"),
        ("policies", "B", "unique", "policy_id"),
    ]
