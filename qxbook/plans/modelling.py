"""Jobs for model fitting, scoring and model point clustering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from qxbook.assumptions import STUDY_END, STUDY_START
from qxbook.models import (
    anomalies,
    delays,
    model_points,
    mortality,
    scoring,
    tariff,
    transitions,
)
from qxbook.schemas import CLAIMS, LIFE_TABLE, POLICIES, STATUS_CHANGES
from qxbook.sources.store import load


def mortality_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mortality law's parameters to the portfolio's observed deaths.

    Returns one row each for the base-age rate, its annual growth, and the male and smoker loadings.
    Each has a log-scale estimate, its standard error and the equivalent multiplicative factor.
    """
    return mortality.fit_mortality_law(*load(spark, data_dir, POLICIES))


def graduated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a graduated (smoothed) life table from the portfolio's observed deaths.

    Returns one row per cohort and insurable age. Smoothing preserves each cohort's total deaths and
    interpolates across ages with few or no policies.
    """
    return mortality.graduated_rates(*load(spark, data_dir, POLICIES))


def rating_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multipliers that calibrate the life table to observed deaths in every rating dimension.

    Returns one row per combination of age band, gender, smoker flag and risk class. Fitting them
    jointly avoids double-counting correlated effects, such as smokers being Substandard.
    """
    return mortality.rating_relativities(*load(spark, data_dir, POLICIES, LIFE_TABLE))


def delay_law_fit(
    spark: SparkSession, data_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Estimate the mean reporting delay per accident year, adjusting for unreported claims.

    Also estimates the number of unreported claims per year, which gives a count-based cross-check
    of the amount-based chain ladder.
    """
    return delays.fit_delay_distribution(*load(spark, data_dir, CLAIMS), as_of)


def premium_formula_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expense and profit loadings actually charged in each risk class.

    The fit minimises relative errors so that a few very large premiums do not dominate. The
    residual error shows how far a class deviates from a single tariff.
    """
    return tariff.fit_premium_formula(*load(spark, data_dir, POLICIES, LIFE_TABLE))


def claim_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each policy's claim probability, keeping a holdout set for evaluation.

    Policies whose id ends in 0 or 5 are scored but excluded from training. The features are age,
    gender, smoker flag, sum assured and risk class.
    """
    return scoring.claim_probability_model(*load(spark, data_dir, POLICIES))


def risk_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each policy's risk class, alongside its stored and rule-based classes.

    A mismatch between the stored and predicted class indicates an atypical underwriting decision.
    Policies whose id ends in 0 or 5 are scored but excluded from training.
    """
    return scoring.risk_class_model(*load(spark, data_dir, POLICIES))


def model_point_clusters(
    spark: SparkSession, data_dir: str, size: int = 12, max_passes: int = 300
) -> DataFrame:
    """Cluster active policies into a few model points per cohort to speed up projections.

    Similarity is based on age, sum assured and premium. Each row gives a policy's cluster, with the
    cluster's size, mean age and total sum assured.
    """
    (policies,) = load(spark, data_dir, POLICIES)
    return model_points.cluster_model_points(policies, size, max_passes=max_passes)


def status_transition_model(
    spark: SparkSession,
    data_dir: str,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
) -> DataFrame:
    """Estimate annual lapse, reinstatement and claim rates for use in projections.

    Returns nine rows per risk class and age band, one per pair of statuses: exposure in years in
    the source status, transition count, transition intensity and one-year transition probability.
    """
    tables = load(spark, data_dir, POLICIES, STATUS_CHANGES)
    return transitions.status_transition_model(*tables, first_day, last_day)


def unusual_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all claims by anomaly score to prioritise them for review.

    The score combines six signals: a large amount, a mismatch with the sum assured, a late report,
    low expected mortality, a status change shortly before death, and a policy not in force.
    """
    tables = load(spark, data_dir, CLAIMS, POLICIES, LIFE_TABLE, STATUS_CHANGES)
    return anomalies.rank_claim_anomalies(*tables)
