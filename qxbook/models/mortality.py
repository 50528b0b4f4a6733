"""Portfolio mortality models: a fitted mortality law, graduated rates and rating relativities."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qxbook.assumptions import DEFAULT_BANDS, DEFAULT_BASIS, AgeBands
from qxbook.numerics.regression import fit_poisson, has_finite_poisson_fit
from qxbook.numerics.smoothing import whittaker_henderson
from qxbook.operators.rating import (
    HOLDER_CELL_COLUMNS,
    attach_mortality,
    aggregate_by_cell,
    with_age_cohort,
)
from qxbook.schemas import HOLDER_AGES

LAW_COEFFICIENTS = ["intercept", "age_slope", "male", "smoker"]
RATING_DIMENSIONS = ["age_cohort", "holder_gender", "is_smoker", "risk_class"]


def fit_mortality_law(
    policies: DataFrame, base_age: int = DEFAULT_BASIS.base_age
) -> DataFrame:
    """Fit the exponential mortality law by Poisson regression.

    Returns the four coefficients with their standard errors. The estimates are null if there is no
    unique finite fit, for example when there are no smoker deaths.
    """

    def fit_coefficients(cells: pd.DataFrame) -> pd.DataFrame:
        design = cells[LAW_COEFFICIENTS].to_numpy(float)
        deaths = cells["deaths"].to_numpy()
        ages = cells.groupby(["male", "smoker"])["age_slope"]
        hull_vertices = design[np.union1d(ages.idxmin(), ages.idxmax())]
        if not has_finite_poisson_fit(hull_vertices, design[deaths > 0]):
            return pd.DataFrame()
        lives = cells["policy_count"].to_numpy()
        estimates = fit_poisson(design, deaths, lives)
        fisher_information = (design.T * lives * np.exp(design @ estimates)) @ design
        std_errors = np.sqrt(np.linalg.inv(fisher_information).diagonal())
        return pd.DataFrame(
            {
                "coefficient": LAW_COEFFICIENTS,
                "estimate": estimates,
                "std_error": std_errors,
            }
        )

    cells = aggregate_by_cell(policies).selectExpr(
        "1 AS intercept",
        f"holder_age - {base_age:d} AS age_slope",
        "int(holder_gender = 'Male') AS male",
        "int(is_smoker) AS smoker",
        "policy_count",
        "deaths",
    )
    # A single group is safe here: there are at most 252 cells.
    fitted = cells.groupBy().applyInPandas(
        fit_coefficients, "coefficient string, estimate double, std_error double"
    )
    coefficient_names = policies.sparkSession.tvf.explode(F.lit(LAW_COEFFICIENTS)).toDF(
        "coefficient"
    )
    return coefficient_names.join(
        F.broadcast(fitted), "coefficient", "left"
    ).withColumn("factor", F.exp("estimate"))


def graduated_rates(policies: DataFrame, smoothness: float = 1.0) -> DataFrame:
    """Smooth each cohort's crude death rates over all insurable ages, including ages with no data.

    ``smoothness`` is the curvature penalty per policy in the cohort. Cohorts observed at only one
    age are excluded because no slope can be estimated.
    """
    cohort_columns = ["holder_gender", "is_smoker"]

    def graduate_cohort(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        if len(cells) < 2:
            return pd.DataFrame()
        counts = cells.set_index("holder_age")[["policy_count", "deaths"]]
        table = (
            counts.reindex(HOLDER_AGES, fill_value=0).rename_axis("age").reset_index()
        )
        lives = table["policy_count"].to_numpy()
        deaths = table["deaths"].to_numpy()
        rates = whittaker_henderson(lives, deaths, smoothness * lives.sum())
        return table.assign(
            **dict(zip(cohort_columns, key)), graduated_qx=rates.clip(0, 1)
        )

    cells = aggregate_by_cell(policies).select(
        *HOLDER_CELL_COLUMNS, "policy_count", "deaths"
    )
    return cells.groupBy(*cohort_columns).applyInPandas(
        graduate_cohort,
        "holder_gender string, is_smoker boolean, age int, policy_count bigint, deaths bigint, "
        "graduated_qx double",
    )


def rating_relativities(
    policies: DataFrame, life_table: DataFrame, bands: AgeBands = DEFAULT_BANDS
) -> DataFrame:
    """Fit life table multipliers that match the marginal death totals of every rating dimension.

    Each multiplier is the product of one factor per dimension. A Poisson fit matches all marginal
    totals, and Newton's method converges quickly where iterative proportional fitting would be slow.
    """

    def fit_multipliers(groups: pd.DataFrame) -> pd.DataFrame:
        deaths = groups["actual_deaths"]
        expected = groups["expected_deaths"]
        marginal_deaths = [
            deaths.groupby(groups[name]).transform("sum") for name in RATING_DIMENSIONS
        ]
        fit_mask = np.all(marginal_deaths, axis=0)
        multiplier = np.zeros(len(groups))
        if fit_mask.any():
            categories = groups.loc[fit_mask, RATING_DIMENSIONS].astype(str)
            design = pd.get_dummies(categories).to_numpy(float)
            log_factors = fit_poisson(
                design, deaths[fit_mask].to_numpy(), expected[fit_mask].to_numpy()
            )
            multiplier[fit_mask] = np.exp(design @ log_factors)
        return groups.assign(fitted_deaths=expected * multiplier, multiplier=multiplier)

    cells = attach_mortality(
        aggregate_by_cell(policies, "risk_class"), life_table.where("qx > 0")
    )
    groups = (
        with_age_cohort(cells, bands)
        .groupBy(*RATING_DIMENSIONS)
        .agg(
            F.expr("sum(deaths) AS actual_deaths"),
            F.expr("sum(policy_count * qx) AS expected_deaths"),
        )
    )
    # A single group is safe here: there are at most twelve rows per age band.
    return groups.groupBy().applyInPandas(
        fit_multipliers,
        "age_cohort string, holder_gender string, is_smoker boolean, risk_class string, "
        "actual_deaths bigint, expected_deaths double, fitted_deaths double, multiplier double",
    )
