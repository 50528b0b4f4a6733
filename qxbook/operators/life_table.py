"""Life table construction, stress testing and survival projections.

A *cohort* is a gender and smoker flag, and a *cell* is a cohort at one age. A life table has one
row per cell, so its size is independent of the policy count and cohort window partitions stay small.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qxbook.assumptions import (
    DEFAULT_BASIS,
    INTEREST,
    SPECIMEN_AGES,
    STRESS_FACTOR,
    TERM_YEARS,
    MortalityBasis,
)
from qxbook.frames import sort_report
from qxbook.functions.labels import smoking_status
from qxbook.functions.mortality import (
    cap_rate,
    discount_factor,
    life_expectancy,
    mortality_rate,
    survival_probability,
)
from qxbook.functions.rounding import round_half_up
from qxbook.schemas import GENDERS, HOLDER_AGES

COHORT_COLUMNS = ("gender", "is_smoker")
CELL_COLUMNS = ("age", *COHORT_COLUMNS)


def build_rating_grid(
    spark: SparkSession, ages: Iterable[int] = HOLDER_AGES
) -> DataFrame:
    """Return every combination of the given ages, gender and smoker flag."""
    return (
        spark.tvf.explode(F.lit(sorted(set(ages))).cast("array<int>"))
        .toDF("age")
        .withColumn("gender", F.explode(F.lit(list(GENDERS))))
        .withColumn("is_smoker", F.explode(F.lit([False, True])))
    )


def build_life_table(
    spark: SparkSession,
    ages: Iterable[int] = HOLDER_AGES,
    basis: MortalityBasis = DEFAULT_BASIS,
    decimals: int | None = None,
) -> DataFrame:
    """Build a life table from a mortality basis; ``qx`` is rounded only if ``decimals`` is given."""
    cell_cols = [F.col(name) for name in CELL_COLUMNS]
    qx = cap_rate(mortality_rate(*cell_cols, basis), basis.max_rate)
    return build_rating_grid(spark, ages).withColumns(
        {
            "qx": qx if decimals is None else round_half_up(qx, decimals),
            "ex": life_expectancy(*cell_cols, basis),
        }
    )


def stress_mortality(life_table: DataFrame, factor: float = STRESS_FACTOR) -> DataFrame:
    """Multiply every mortality rate by ``factor``, capping the result at 1."""
    return life_table.withColumn("qx", cap_rate(F.col("qx") * factor))


def filter_ages(cells: DataFrame, ages: Iterable[int] | None) -> DataFrame:
    """Keep the given ages, or all if ``None``. Apply after any window that reads later ages."""
    return cells if ages is None else cells.where(F.col("age").isin(list(ages)))


def mortality_horizon(life_table: DataFrame, term: int = TERM_YEARS) -> DataFrame:
    """Return each cell's rates for ``term`` consecutive ages as ``q_x0``, ``q_x1`` and so on.

    A cell is dropped if its cohort is missing any of those ages.
    """
    if term < 1:
        raise ValueError(f"a term is at least one year, not {term}")
    age_window = Window.partitionBy(*COHORT_COLUMNS).orderBy("age")
    future_rates = life_table.select(
        *CELL_COLUMNS,
        *[
            F.lead("qx", year).over(age_window).alias(f"q_x{year}")
            for year in range(term)
        ],
        F.lead("age", term - 1).over(age_window).alias("last_age"),
    )
    return future_rates.where(f"last_age - age = {term - 1}").drop("last_age")


def horizon_rate_columns(term: int) -> list[Column]:
    """Return the rate columns produced by ``mortality_horizon``."""
    return [F.col(f"q_x{year}") for year in range(term)]


def survival_probabilities(
    life_table: DataFrame,
    ages: Iterable[int] | None = SPECIMEN_AGES,
    term: int = TERM_YEARS,
) -> DataFrame:
    """Compute annual and cumulative survival probabilities over a term, per starting age and cohort."""
    rates = horizon_rate_columns(term)
    column_names = ["px", *[f"p_x_plus_{year}" for year in range(1, term)]]
    cells = filter_ages(mortality_horizon(life_table, term), ages)
    return sort_report(cells, "age", "is_smoker", "gender").select(
        "gender",
        smoking_status(F.col("is_smoker")).alias("smoking_status"),
        F.col("age").alias("starting_age"),
        *[
            round_half_up(1 - rate, 5).alias(name)
            for rate, name in zip(rates, column_names)
        ],
        round_half_up(survival_probability(rates), 5).alias(f"cumulative_{term}_px"),
    )


def project_survival_by_year(
    life_table: DataFrame, max_years: int | None = None
) -> DataFrame:
    """Return one row per cell and projection ``year_no``, stopping at the first missing age.

    ``qx`` is the rate in that year; ``alive_at_start`` and ``survival`` are the probabilities of
    surviving to its start and its end.
    """
    age_window = Window.partitionBy(*COHORT_COLUMNS).orderBy("age")
    year_window = Window.partitionBy(*COHORT_COLUMNS, "age").orderBy("year_no")
    run_start_age = F.max(F.expr("IF(age_before = age - 1, NULL, age)")).over(
        age_window
    )
    # Explode each rate to every starting age that reaches it through consecutive ages.
    return (
        life_table.withColumn("age_before", F.lag("age").over(age_window))
        .withColumn(
            "reach", F.least(F.col("age") - run_start_age + 1, F.lit(max_years))
        )
        .selectExpr(*CELL_COLUMNS, "qx", "explode(sequence(1, reach)) AS year_no")
        .selectExpr("age - year_no + 1 AS age", *COHORT_COLUMNS, "year_no", "qx")
        .withColumn("survival", F.product(1 - F.col("qx")).over(year_window))
        .withColumn("alive_at_start", F.lag("survival", default=1.0).over(year_window))
    )


def survival_curves(life_table: DataFrame) -> DataFrame:
    """Compute survival, deferred mortality and expected whole years lived, per cell and year."""
    year_window = Window.partitionBy(*COHORT_COLUMNS, "age").orderBy("year_no")
    return project_survival_by_year(life_table).select(
        *CELL_COLUMNS,
        "year_no",
        "qx",
        "survival",
        F.expr("alive_at_start * qx AS deferred_mortality"),
        F.sum("survival").over(year_window).alias("expected_years"),
    )


def term_factors(
    life_table: DataFrame, terms: Iterable[int], interest: float = INTEREST
) -> DataFrame:
    """Compute the present values of a unit of cover and a unit annual payment, per cell and term.

    These are ``assurance`` and ``annuity_due``. Every price and reserve is a multiple of them, so
    the yearly projection runs once here rather than once per policy.
    """
    terms = list(terms)
    year_window = Window.partitionBy(*COHORT_COLUMNS, "age").orderBy("year_no")
    year = F.col("year_no")
    benefit_pv = discount_factor(interest, year) * F.expr("alive_at_start * qx")
    payment_pv = discount_factor(interest, year - 1) * F.col("alive_at_start")
    factors = project_survival_by_year(life_table, max(terms)).select(
        *CELL_COLUMNS,
        year.alias("term_years"),
        F.sum(benefit_pv).over(year_window).alias("assurance"),
        F.sum(payment_pv).over(year_window).alias("annuity_due"),
    )
    return factors.where(F.col("term_years").isin(terms))
