"""Test model fits against their optimality conditions and scoring models on a holdout set."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from qxbook.models import delays, model_points, mortality, scoring, tariff
from qxbook.operators.life_table import build_life_table
from qxbook.operators.reserving import chain_ladder_ibnr, ibnr_uncertainty
from qxbook.plans import modelling
from qxbook.schemas import CLAIMS, LIFE_TABLE, POLICIES, STATUSES
from qxbook.sources.store import load
from tests.support import (
    make_status_change,
    make_claim,
    make_df,
    policy,
    make_rate,
    read_rated_policies,
    read_pandas_table,
    collect_dicts,
    collect_sorted_tuples,
    write_book,
)


@pytest.fixture
def medium_dir(samples):
    return str(samples / "sf0.01")


def test_mortality_law_fit_maximizes_likelihood(spark, data_dir):
    policies = read_pandas_table(data_dir, "policies")
    fit = (
        modelling.mortality_law_fit(spark, data_dir).toPandas().set_index("coefficient")
    )
    fit = fit.loc[["intercept", "age_slope", "male", "smoker"]]
    is_male = policies["holder_gender"] == "Male"
    design = np.c_[
        np.ones(len(policies)),
        policies["holder_age"] - 18,
        is_male,
        policies["is_smoker"],
    ]
    fitted = np.exp(design @ fit["estimate"])
    assert design.T @ ((policies["status"] == "Claimed") - fitted) == pytest.approx(
        0, abs=1e-6
    )
    covariance = np.linalg.inv((design.T * fitted) @ design)
    assert fit["std_error"].to_numpy() == pytest.approx(np.sqrt(covariance.diagonal()))
    assert fit["factor"].to_numpy() == pytest.approx(np.exp(fit["estimate"].to_numpy()))


@pytest.mark.parametrize(
    "dies, has_maximum",
    [
        (lambda age, male, smoker: False, False),
        (lambda age, male, smoker: not smoker, False),
        (lambda age, male, smoker: age == 70, False),
        (lambda age, male, smoker: age == 50, True),
        (lambda age, male, smoker: age == 50 and male == smoker, True),
        (lambda age, male, smoker: True, True),
    ],
    ids=[
        "nobody",
        "no smoker",
        "only the oldest",
        "only the middle",
        "two cells",
        "everybody",
    ],
)
def test_mortality_law_fit_is_null_without_finite_mle(spark, dies, has_maximum):
    policies = [
        policy(
            f"{age}{male}{smoker}",
            holder_age=age,
            holder_gender="Male" if male else "Female",
            is_smoker=smoker,
            status="Claimed" if dies(age, male, smoker) else None,
        )
        for age in (30, 50, 70)
        for male in (False, True)
        for smoker in (False, True)
    ]
    fit = mortality.fit_mortality_law(make_df(spark, POLICIES, policies))
    fit_stats = collect_sorted_tuples(fit, "estimate", "std_error", "factor")
    assert [value is not None for row in fit_stats for value in row] == [
        has_maximum
    ] * 12


def test_mortality_law_fit_requires_both_genders(spark):
    ages = range(20, 29)
    policies = [
        policy(str(n), holder_age=n, is_smoker=n % 2 == 0, status="Claimed")
        for n in ages
    ]
    fit = mortality.fit_mortality_law(make_df(spark, POLICIES, policies))
    assert collect_sorted_tuples(fit, "estimate") == [(None,)] * 4


def test_graduated_rates_match_penalized_least_squares(spark, data_dir):
    cohorts = read_pandas_table(data_dir, "policies").groupby(
        ["holder_gender", "is_smoker"]
    )
    actual = modelling.graduated_rates(spark, data_dir).toPandas().sort_values("age")
    assert len(actual) == 63 * len(cohorts)
    for cohort, table in actual.groupby(["holder_gender", "is_smoker"]):
        holders = cohorts.get_group(cohort)
        age_one_hot = np.eye(63)[holders["holder_age"] - 18]
        died = holders["status"] == "Claimed"
        penalty = np.sqrt(len(holders)) * (
            np.eye(61, 63) - 2 * np.eye(61, 63, 1) + np.eye(61, 63, 2)
        )
        rates = np.linalg.lstsq(np.r_[age_one_hot, penalty], np.r_[died, np.zeros(61)])[
            0
        ]
        assert table["graduated_qx"].to_numpy() == pytest.approx(
            rates.clip(0, 1), abs=1e-10
        )
        assert list(table["policy_count"]) == list(age_one_hot.sum(axis=0))
        assert list(table["deaths"]) == list(died @ age_one_hot)


def test_graduation_skips_single_age_cohort(spark):
    assert mortality.graduated_rates(
        make_df(spark, POLICIES, [policy("A"), policy("B")])
    ).isEmpty()


def assert_balanced(groups):
    for dimension in mortality.RATING_DIMENSIONS:
        marginals = groups.groupby(dimension)[["fitted_deaths", "actual_deaths"]].sum()
        assert (
            marginals["fitted_deaths"] - marginals["actual_deaths"]
        ).abs().max() < 1e-6


def test_relativities_are_multiplicative_and_match_marginal_totals(spark, data_dir):
    groups = modelling.rating_relativities(spark, data_dir).toPandas()
    policies = read_rated_policies(data_dir).query("qx > 0")
    assert groups["actual_deaths"].sum() == (policies["status"] == "Claimed").sum()
    assert groups["expected_deaths"].sum() == pytest.approx(policies["qx"].sum())
    assert_balanced(groups)
    groups = groups.query("multiplier > 0")
    design = pd.get_dummies(groups[mortality.RATING_DIMENSIONS].astype(str)).to_numpy(
        float
    )
    log_ratios = np.log(groups["fitted_deaths"] / groups["expected_deaths"])
    assert design @ np.linalg.lstsq(design, log_ratios)[0] == pytest.approx(
        np.log(groups["multiplier"])
    )


def test_relativities_converge_to_boundary_solution(spark):
    policies = [
        policy("A", holder_gender="Male", is_smoker=False, status="Claimed"),
        policy("B", holder_gender="Male", is_smoker=True),
        policy("C", holder_gender="Female", is_smoker=True, status="Claimed"),
        policy("D", risk_class="Preferred"),
    ]
    life_table = build_life_table(spark)
    groups = mortality.rating_relativities(
        make_df(spark, POLICIES, policies), life_table
    ).toPandas()
    assert_balanced(groups)
    assert list(groups.query("risk_class == 'Preferred'")["multiplier"]) == [0]


def test_delay_distribution_fit_maximizes_likelihood(spark, data_dir):
    claims = read_pandas_table(data_dir, "claims").rename(
        columns={"report_delay_days": "delay"}
    )
    death_dates = pd.to_datetime(claims["accident_date"])
    claims = claims.assign(
        year=death_dates.dt.year,
        wait=(pd.Timestamp("2025-12-31") - death_dates).dt.days,
    )
    claims = claims.query("delay <= wait")
    actual = collect_dicts(modelling.delay_law_fit(spark, data_dir))
    assert len(actual) == claims["year"].nunique()
    for row in actual:
        delay, max_delay = claims[claims["year"] == row["accident_year"]][
            ["delay", "wait"]
        ].values.T
        means = row["fitted_mean_days"] * np.array([[1 - 1e-5], [1], [1 + 1e-5]])
        report_prob = 1 - np.exp(-(max_delay + 1) / means)
        log_likelihoods = np.log(
            (np.exp(-delay / means) - np.exp(-(delay + 1) / means)) / report_prob
        )
        assert log_likelihoods.sum(axis=1).argmax() == 1
        assert (row["claim_count"], row["observed_mean_days"]) == (
            len(delay),
            delay.mean(),
        )
        unreported = (1 / report_prob[1] - 1).sum()
        assert row["expected_unreported"] == pytest.approx(
            unreported if unreported >= 0.001 else 0
        )


def test_delay_distribution_fit_is_null_without_finite_mle(spark):
    claims = [
        make_claim(
            "all zero", "A", accident_date=date(2023, 1, 1), report_delay_days=0
        ),
        make_claim(
            "half the wait", "A", accident_date=date(2025, 12, 21), report_delay_days=5
        ),
        make_claim(
            "not yet known", "A", accident_date=date(2026, 1, 1), report_delay_days=0
        ),
    ]
    assert collect_sorted_tuples(
        delays.fit_delay_distribution(make_df(spark, CLAIMS, claims))
    ) == [
        (2023, 1, 0.0, None, None),
        (2025, 1, 5.0, None, None),
    ]


def test_premium_formula_fit_matches_least_squares(spark, data_dir):
    risk_classes = read_rated_policies(data_dir).groupby("risk_class")
    actual = collect_dicts(modelling.premium_formula_fit(spark, data_dir))
    assert len(actual) == len(risk_classes)
    for row in actual:
        policies = risk_classes.get_group(row["risk_class"])
        design = np.c_[np.ones(len(policies)), policies["qx"] * policies["sum_assured"]]
        design /= policies[["annual_premium"]].to_numpy()
        scale = np.linalg.norm(design, axis=0)
        expense, loading = (
            np.linalg.lstsq(design / scale, np.ones(len(policies)))[0] / scale
        )
        rmse = np.sqrt(np.mean((1 - design @ [expense, loading]) ** 2))
        assert list(row.values())[1:] == pytest.approx(
            [len(policies), expense, loading - 1, rmse]
        )


def test_premium_formula_fit_recovers_exact_tariff_and_requires_distinct_pure_premiums(
    spark,
):
    sums_assured = (1e3, 7e3, 9e4)
    policies = [
        policy(str(s), sum_assured=s, annual_premium=90 + 1.3 * s / 100)
        for s in sums_assured
    ]
    policies += [
        policy(str(p), risk_class="Preferred", annual_premium=p) for p in (100.0, 300.0)
    ]
    life_table = make_df(spark, LIFE_TABLE, [make_rate(60, 0.01)])
    fit = tariff.fit_premium_formula(make_df(spark, POLICIES, policies), life_table)
    assert collect_sorted_tuples(fit) == [
        ("Preferred", 2, None, None, None),
        (
            "Substandard",
            3,
            pytest.approx(90),
            pytest.approx(0.3),
            pytest.approx(0, abs=1e-12),
        ),
    ]


def test_claim_model_log_loss_is_competitive_with_scaled_mortality_law(
    spark, medium_dir
):
    scores = modelling.claim_probability_model(spark, medium_dir).toPandas()
    policies = read_pandas_table(medium_dir, "policies").merge(
        scores, how="left", validate="1:1"
    )
    assert policies["claim_probability"].between(0, 1, inclusive="neither").all()
    assert (
        policies["is_holdout"] == policies["policy_id"].str[-1].isin(["0", "5"])
    ).all()
    assert (policies["claimed"] == (policies["status"] == "Claimed")).all()
    hazard = np.exp(0.075 * policies["holder_age"]) * 1.2 ** (
        policies["holder_gender"] == "Male"
    )
    hazard *= 2.3 ** policies["is_smoker"]
    is_train = ~policies["is_holdout"]
    baseline = (
        hazard * policies["claimed"][is_train].sum() / hazard[is_train].sum()
    ).clip(upper=0.99)

    def log_loss(probs):
        return -np.log(probs.where(policies["claimed"], 1 - probs))[~is_train].mean()

    assert log_loss(policies["claim_probability"]) <= 1.005 * log_loss(baseline)


def test_risk_class_model_accuracy_is_competitive_with_majority_class(
    spark, medium_dir
):
    predictions = modelling.risk_class_model(spark, medium_dir).toPandas()
    policies = read_pandas_table(medium_dir, "policies").merge(
        predictions, how="left", validate="1:1"
    )
    assert policies["predicted_class"].notna().all()
    train_groups = policies[~policies["is_holdout"]].groupby(
        ["holder_age", "is_smoker"]
    )["risk_class"]
    majority_class = (
        train_groups.agg(lambda labels: labels.mode()[0])
        .rename("commonest")
        .reset_index()
    )
    holdout = policies[policies["is_holdout"]].merge(majority_class)
    correct = holdout[["predicted_class", "commonest", "rule_class"]].eq(
        holdout["risk_class"], axis=0
    )
    assert correct["predicted_class"].mean() >= correct["commonest"].mean() - 0.005
    assert correct["predicted_class"].mean() > correct["rule_class"].mean()


@pytest.mark.parametrize(
    "model, label, value, prediction",
    [
        (scoring.claim_probability_model, "status", "Claimed", "claim_probability"),
        (scoring.risk_class_model, "risk_class", "Preferred", "predicted_class"),
    ],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, awkward_dir, model, label, value, prediction
):
    (policies_df,) = load(spark, awkward_dir, POLICIES)
    is_holdout = F.col("policy_id").rlike(r"[05]\z")
    relabelled_df = policies_df.withColumn(
        label, F.when(is_holdout, value).otherwise(F.col(label))
    )
    predictions = collect_sorted_tuples(model(policies_df), "policy_id", prediction)
    assert len(predictions) == policies_df.count()
    assert (
        collect_sorted_tuples(model(relabelled_df), "policy_id", prediction)
        == predictions
    )
    untrained_predictions = collect_sorted_tuples(
        model(policies_df.where(is_holdout)), prediction
    )
    assert (
        len(untrained_predictions) == policies_df.where(is_holdout).count()
        and (None,) not in untrained_predictions
    )


def assert_well_clustered(policies_df):
    active_policies = policies_df.where("status = 'Active'").toPandas()
    assignments = model_points.cluster_model_points(policies_df).toPandas()
    assert sorted(assignments["policy_id"]) == sorted(active_policies["policy_id"])
    for _, cohort in active_policies.merge(assignments).groupby(
        ["holder_gender", "is_smoker"]
    ):
        features = np.log(cohort[["sum_assured", "annual_premium"]])
        features["age"] = cohort["holder_age"] / 10
        centroids = features.groupby(cohort["model_point"]).mean()
        assert list(centroids.index) == list(
            range(1, min(12, len(features.drop_duplicates())) + 1)
        )
        nearest = ((features.values[:, None] - centroids.values) ** 2).sum(
            axis=2
        ).argmin(axis=1) + 1
        assert (nearest == cohort["model_point"]).mean() >= 0.97
        clusters = cohort.groupby("model_point")
        assert (
            cohort["point_policies"] == clusters["policy_id"].transform("size")
        ).all()
        assert np.allclose(
            cohort["point_age"], clusters["holder_age"].transform("mean")
        )
        assert np.allclose(
            cohort["point_cover"], clusters["sum_assured"].transform("sum")
        )


def test_model_points(spark, data_dir):
    assert_well_clustered(*load(spark, data_dir, POLICIES))


def test_model_points_handle_near_duplicates_and_small_cohorts(spark):
    policies = [
        policy(f"near {n}", annual_premium=200 + n % 30 / 100) for n in range(90)
    ]
    policies += [
        policy(f"few {n}", is_smoker=True, sum_assured=1000.1 + n % 3)
        for n in range(21)
    ]
    policies += [policy("alone", holder_gender="Male")]
    assert_well_clustered(make_df(spark, POLICIES, policies))


def test_model_points_raise_when_clustering_does_not_converge(spark):
    policies = [policy(f"{n}", annual_premium=200 + n / 100) for n in range(90)]
    with pytest.raises(RuntimeError, match="not settled"):
        model_points.cluster_model_points(
            make_df(spark, POLICIES, policies), max_passes=1
        )


def test_status_transitions_match_change_log_replay(spark, data_dir):
    start = pd.Timestamp("2023-01-01", tz="UTC")
    end = pd.Timestamp("2026-01-01", tz="UTC")
    change_logs = defaultdict(dict)
    for row in read_pandas_table(
        data_dir, "status_changes ORDER BY change_id"
    ).itertuples():
        if row.new_status in STATUSES and row.changed_at < end:
            change_logs[row.policy_id][row.changed_at] = row.new_status
    exposure_years, transitions = Counter(), Counter()
    for row in read_pandas_table(data_dir, "policies").itertuples():
        band = {0: "20-34", 1: "35-49", 2: "50-64"}.get(
            (row.holder_age - 20) // 15, "65+"
        )
        state, entered_at = "Active", start
        for changed_at, new_state in [
            *sorted(change_logs[row.policy_id].items()),
            (end, None),
        ]:
            exposure_years[row.risk_class, band, state] += (
                max(changed_at, start) - entered_at
            ) / timedelta(days=365.25)
            transitions[row.risk_class, band, state, new_state] += (
                changed_at >= start and new_state != state
            )
            state = new_state
            entered_at = max(changed_at, start)
    actual = collect_sorted_tuples(modelling.status_transition_model(spark, data_dir))
    assert len(actual) == 9 * len({key[:2] for key in exposure_years})
    for row in actual:
        assert row[4:6] == (
            pytest.approx(exposure_years[row[:3]], rel=1e-9),
            transitions[row[:4]],
        )
    for rates, probs in (
        np.array([row[6:] for row in actual]).reshape(-1, 9, 2).transpose(0, 2, 1)
    ):
        approx_expm = np.linalg.matrix_power(
            np.eye(3) + rates.reshape(3, 3) / 2**24, 2**24
        )
        assert probs == pytest.approx(approx_expm.ravel(), abs=1e-6)


def test_injected_anomalies_rank_first_with_expected_signal(spark, tmp_path):
    policies = [policy(f"P{n}") for n in range(200)] + [policy("young", holder_age=20)]
    claims = [
        make_claim(f"plain {n}", f"P{n}", report_delay_days=n % 4)
        for n in range(5, 200)
    ]
    claims += [
        make_claim("late_report", "P0", report_delay_days=700),
        make_claim("amount_mismatch", "P1", claim_amount=1.0),
        make_claim("low_risk_holder", "young"),
        make_claim("recent_change", "P2"),
        make_claim("not_in_force", "nobody"),
    ]
    book_dir = write_book(
        tmp_path,
        mortality_life_table=[make_rate(20, 0.0), make_rate(60, 0.01)],
        policies=policies,
        claims=claims,
        status_changes=[make_status_change(1, "P2", "Active", hours=-48)] * 2
        + [make_status_change(2, "P9", None)],
    )
    ranking = modelling.unusual_claims(spark, book_dir)
    ranking = collect_sorted_tuples(
        ranking, "review_rank", "unusual_score", "claim_id", "main_signal"
    )
    ranks, scores, claim_ids, signals = zip(*ranking)
    assert ranks == tuple(range(1, 201)) and list(scores) == sorted(
        scores, reverse=True
    )
    assert claim_ids[:5] == signals[:5]


def test_reserve_standard_errors_match_mack_example(spark):
    # Incremental claims of the Taylor-Ashe triangle, the worked example in Mack (1993).
    triangle = [
        [357848, 766940, 610542, 482940, 527326, 574398, 146342, 139950, 227229, 67948],
        [352118, 884021, 933894, 1183289, 445745, 320996, 527804, 266172, 425046],
        [290507, 1001799, 926219, 1016654, 750816, 146923, 495992, 280405],
        [310608, 1108250, 776189, 1562400, 272482, 352053, 206286],
        [443160, 693190, 991983, 769488, 504851, 470639],
        [396132, 937085, 847498, 805037, 705960],
        [440832, 847631, 1131398, 1063269],
        [359480, 1061648, 1443370],
        [376686, 986608],
        [344014],
    ]
    claims = []
    for month, amounts in enumerate(triangle, 3):
        accident_date = date(2025, month, 1)
        for lag, amount in enumerate(amounts):
            delay = (date(2025, month + lag, 1) - accident_date) // timedelta(1)
            date_fields = {"accident_date": accident_date, "report_delay_days": delay}
            claims.append(
                make_claim(
                    f"{month}-{lag}", "A", claim_amount=float(amount), **date_fields
                )
            )
    actual = (
        ibnr_uncertainty(make_df(spark, CLAIMS, claims))
        .toPandas()
        .set_index("accident_month")
    )
    assert round(actual.loc["ALL", "ibnr"] / 1000) == 18_681
    std_error_pct = (100 * actual["std_error"] / actual["ibnr"]).round()
    assert list(std_error_pct[1:]) == [80, 26, 19, 27, 29, 26, 22, 23, 29, 13]
    assert round(actual.loc["ALL", "std_error"] / 1000) == 2_447
    assert actual["lower_95"].between(0, actual["ibnr"]).all()
    assert (actual["upper_95"] >= actual["ibnr"]).all()


def test_reserve_intervals_cover_claims_reported_later(spark, samples):
    (claims_df,) = load(spark, str(samples / "sf0.1"), CLAIMS)
    covered = []
    for as_of in (
        date(2024, 6, 30),
        date(2024, 12, 31),
        date(2025, 6, 30),
        date(2025, 12, 31),
    ):
        backtest = (
            chain_ladder_ibnr(claims_df, as_of).toPandas().sort_values("accident_month")
        )
        outcomes = [*backtest["reported_later"], backtest["reported_later"].sum()]
        intervals = ibnr_uncertainty(claims_df, as_of).toPandas()
        covered.extend(
            pd.Series(outcomes).between(intervals["lower_95"], intervals["upper_95"])
        )
    assert np.mean(covered) >= 0.9
