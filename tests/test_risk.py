"""Test root finding, loss distributions and sketches against brute-force references."""

import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest

from qxbook.operators import risk, valuation
from qxbook.plans import pricing as pricing_jobs
from qxbook.plans import reserving as reserving_jobs
from qxbook.plans import risk as risk_jobs
from qxbook.schemas import LIFE_TABLE, POLICIES
from qxbook.sources.store import load
from tests.support import (
    make_df,
    policy,
    make_rate,
    read_rated_policies,
    read_pandas_table,
    collect_dicts,
    collect_sorted_tuples,
)


def bisect_lowest(predicate, high):
    """Return the smallest value in [0, ``high``] satisfying a monotone predicate, or None."""
    low = 0.0
    if predicate(low):
        return low
    if not predicate(high):
        return None
    for _ in range(150):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


@pytest.mark.parametrize("term, interest", [(3, 0.04), (1, 0.04), (6, 0.01)])
def test_break_even_factors_match_bisection(spark, data_dir, term, interest):
    life_table = read_pandas_table(data_dir, "mortality_life_table").set_index(
        ["age", "gender", "is_smoker"]
    )
    expected = {}
    for row in read_pandas_table(
        data_dir, "policies WHERE status = 'Active'"
    ).itertuples():
        rate_keys = [
            (row.holder_age + year, row.holder_gender, row.is_smoker)
            for year in range(term)
        ]
        rates = [life_table["qx"].get(key) for key in rate_keys]

        def is_unprofitable(factor, row=row, rates=rates):
            survival_prob, pv_outgo = 1.0, 0.0
            for year, qx in enumerate(min(factor * qx, 1) for qx in rates):
                outgo = qx * row.sum_assured / (1 + interest) - (
                    row.annual_premium - 120
                )
                pv_outgo = pv_outgo + survival_prob * outgo / (1 + interest) ** year
                survival_prob = survival_prob * (1 - qx)
            return pv_outgo >= 0

        if None not in rates:
            factor = bisect_lowest(is_unprofitable, 1e9)
            expected[row.policy_id] = factor and pytest.approx(factor, rel=1e-8, abs=0)
    policies_df, life_table = load(spark, data_dir, POLICIES, LIFE_TABLE)
    actual_df = valuation.break_even_mortality(policies_df, life_table, term, interest)
    assert (
        dict(collect_sorted_tuples(actual_df, "policy_id", "break_even_factor"))
        == expected
    )


def test_retentions_match_bisection(spark, data_dir, as_if_large):
    policies = read_rated_policies(data_dir).query("status == 'Active'")
    actual = collect_dicts(risk_jobs.retention_for_target(spark, data_dir))
    assert len(actual) == 4 * policies["risk_class"].nunique()
    for row in actual:
        sums_assured, rates = policies[policies["risk_class"] == row["risk_class"]][
            ["sum_assured", "qx"]
        ].values.T

        def retained_std_dev(retention, sums_assured=sums_assured, rates=rates):
            return math.sqrt(
                np.minimum(sums_assured, retention) ** 2 @ (rates * (1 - rates))
            )

        target = retained_std_dev(math.inf) * row["target_percent"] / 100
        retention = bisect_lowest(
            lambda r, target=target: retained_std_dev(r) >= target, sums_assured.max()
        )
        assert row["gross_std_dev"] == pytest.approx(retained_std_dev(math.inf), 1e-9)
        assert row["retention"] == pytest.approx(retention, 1e-9)
        ceded = (sums_assured - retention).clip(0) @ rates
        assert row["ceded_expected_claims"] == pytest.approx(ceded, 1e-9)


def test_retention_is_zero_for_zero_variance_portfolio(spark):
    actual_df = risk.retention_for_target(
        make_df(spark, POLICIES, [policy("A")]),
        make_df(spark, LIFE_TABLE, [make_rate(60, 1.0)]),
        [50],
    )
    assert collect_sorted_tuples(actual_df) == [("Substandard", 50, 0.0, 0.0, 1000.0)]


# Each portfolio is a list of (policy count, integer sum assured, qx) segments.
SKEWED_BOOKS = {
    "one policy, with a level on its step": [(1, 1000, 0.1)],
    "a coin toss": [(1, 1000, 0.5)],
    "certain outcomes": [(2, 700, 1.0), (3, 900, 0.0)],
    "a rare giant": [(1, 900_000, 0.0003), (300, 10, 0.02), (50, 35, 0.1)],
    "giants of different sizes": [
        (1, 4000, 0.00005),
        (1, 9600, 0.00001),
        (2, 100, 0.009),
    ],
    "a giant just inside the tail": [(1, 50_000, 0.00501), (2000, 3, 0.05)],
    "a giant just outside the tail": [(1, 50_000, 0.00499), (2000, 7, 0.3)],
    "giants on both sides": [(1, 40_000, 0.9995), (2, 30_011, 0.0004), (20, 97, 0.5)],
    "a few rare claims": [(30, 100, 0.0004), (30, 251, 0.0011)],
    "many sizes": [(12, size, 0.002 * (size % 37)) for size in range(40, 800, 13)],
    "a large even book": [(20_000, 1, 0.3), (9_000, 2, 0.05)],
}

# Portfolios where the probability of no claim on the dominant policies equals a quantile level.
TIED_BOOKS = {
    f"{qx} beside {name}": [(1, 1_000_000, qx), *small_segments]
    for qx in (0.5, 0.1, 0.01, 0.005)
    for name, small_segments in {
        "twenty": [(20, 10_000, 0.002)],
        "many": [(150, 9_000, 0.002), (40, 700, 0.01)],
        "likely claims": [(70, 9_000, 0.6), (70, 8_000, 0.5)],
    }.items()
} | {"two coin tosses": [(1, 700_000, 0.5), (1, 300_000, 0.5), (30, 5_000, 0.001)]}


def collect_loss_quantiles(spark, segments):
    rates = [
        make_rate(18 + segment_id, qx) for segment_id, (_, _, qx) in enumerate(segments)
    ]
    policies = [
        policy(
            f"{segment_id}-{n}",
            holder_age=18 + segment_id,
            sum_assured=float(sum_assured),
        )
        for segment_id, (count, sum_assured, _) in enumerate(segments)
        for n in range(count)
    ]
    tables = make_df(spark, POLICIES, policies), make_df(spark, LIFE_TABLE, rates)
    return collect_dicts(risk.aggregate_loss_quantiles(*tables))


def exact_distribution(segments):
    """Return sorted (total loss, probability) pairs, with probabilities as exact fractions."""
    pmf = {0: Fraction(1)}
    for count, sum_assured, qx in segments:
        q, prev_pmf, pmf = Fraction(str(qx)), pmf, Counter()
        for deaths in range(count + 1):
            prob = math.comb(count, deaths) * q**deaths * (1 - q) ** (count - deaths)
            pmf.update(
                {
                    total + deaths * sum_assured: p * prob
                    for total, p in prev_pmf.items()
                }
            )
    return sorted(pmf.items())


@pytest.mark.concurrent
@pytest.mark.parametrize("kinds", TIED_BOOKS.values(), ids=TIED_BOOKS)
def test_loss_quantiles_at_cdf_steps_match_exact_fractions(spark, kinds):
    totals, pmf = zip(*exact_distribution(kinds))
    cdf = list(accumulate(pmf))
    for row in collect_loss_quantiles(spark, kinds):
        level = Fraction(row["level_per_mille"], 1000)
        value_at_risk = next(
            total for total, cum_prob in zip(totals, cdf) if cum_prob >= level
        )
        expected_excess = (np.array(totals) - value_at_risk).clip(0) @ np.array(
            pmf, float
        )
        expected = pytest.approx(
            (value_at_risk, value_at_risk + expected_excess / (1 - level)),
            abs=0.05 * row["std_dev"],
        )
        assert (row["value_at_risk"], row["tail_mean"]) == expected


@pytest.mark.concurrent
@pytest.mark.parametrize("kinds", SKEWED_BOOKS.values(), ids=SKEWED_BOOKS)
def test_loss_quantiles_match_exact_distribution(spark, kinds):
    pmf = np.ones(1)
    for count, sum_assured, qx in kinds:
        for _ in range(count):
            pmf = (
                np.pad(pmf, (0, sum_assured)) * (1 - qx)
                + np.pad(pmf, (sum_assured, 0)) * qx
            )
    totals = np.arange(len(pmf))
    std_dev = math.sqrt((totals - totals @ pmf) ** 2 @ pmf)
    actual = collect_loss_quantiles(spark, kinds)
    assert len(actual) == 8 and {row["risk_class"] for row in actual} == {
        "Substandard",
        "ALL",
    }
    for row in actual:
        level = row["level_per_mille"] / 1000
        value_at_risk = np.argmax(pmf.cumsum() >= level - 1e-13)
        tail_mean = value_at_risk + (totals - value_at_risk).clip(0) @ pmf / (1 - level)
        assert row["expected_total"] == pytest.approx(totals @ pmf)
        assert row["std_dev"] == pytest.approx(std_dev)
        assert row["value_at_risk"] == pytest.approx(value_at_risk, abs=0.02 * std_dev)
        assert row["tail_mean"] == pytest.approx(tail_mean, abs=0.02 * std_dev)
        assert row["tail_mean"] >= row["value_at_risk"] >= 0


def assert_near_percentile_rank(value, values, percentile):
    ranks = np.arange(1, len(values) + 1)
    within_tolerance = (
        abs(ranks - len(values) * percentile / 100) <= 0.001 * len(values) + 1
    )
    assert value in np.sort(values)[within_tolerance]


def test_margin_percentiles(spark, data_dir):
    policies = read_rated_policies(data_dir)
    policies["margin"] = policies.eval(
        "(annual_premium - qx * sum_assured) / annual_premium"
    )
    groups = policies.groupby(["risk_class", "is_smoker"])["margin"]
    actual = collect_dicts(pricing_jobs.margin_quantiles(spark, data_dir))
    assert len(actual) == 7 * len(groups)
    for row in actual:
        margins = groups.get_group(
            (row["risk_class"], row["smoking_status"] == "Smoker")
        )
        assert row["policy_count"] == len(margins)
        assert_near_percentile_rank(row["margin"], margins, row["percentile_no"])


def test_delay_percentiles(spark, data_dir):
    claims = read_pandas_table(data_dir, "claims")
    quarters = pd.PeriodIndex(claims["accident_date"], freq="Q").strftime("%Y-Q%q")
    groups = {"ALL": claims, **dict(list(claims.groupby(quarters)))}
    actual = collect_dicts(reserving_jobs.delay_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(groups)
    for row in actual:
        delays = groups[row["accident_quarter"]]["report_delay_days"]
        assert row["claim_count"] == len(delays)
        assert_near_percentile_rank(row["delay_days"], delays, row["percentile_no"])


def test_distinct_lives(spark, samples, awkward_dir):
    for data_dir in (str(samples / "sf0.1"), awkward_dir):
        policies = read_pandas_table(data_dir, "policies")
        names = (
            policies["holder_name"]
            .str.lower()
            .str.strip(" ")
            .str.replace(" +", " ", regex=True)
        )
        labels = ["65+", "20-34", "35-49", "50-64", "65+"]
        bands = pd.cut(
            policies["holder_age"],
            [0, 19, 34, 49, 64, 99],
            labels=labels,
            ordered=False,
        )
        policies = policies.assign(name=names, age_cohort=bands).query("name != ''")
        actual = collect_dicts(risk_jobs.distinct_lives(spark, data_dir))
        assert len(actual) == 4 * 5
        for row in actual:
            group = policies
            for dimension in ("risk_class", "age_cohort"):
                if row[dimension] != "ALL":
                    group = group[group[dimension] == row[dimension]]
            exact_lives = len(
                group.drop_duplicates(["name", "holder_age", "holder_gender"])
            )
            assert row["policy_count"] == len(group)
            assert row["approx_lives"] == pytest.approx(exact_lives, rel=0.02)
