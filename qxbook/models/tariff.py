"""Estimation of the tariff implied by the premiums charged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qxbook.operators.rating import attach_mortality


def fit_premium_formula(policies: DataFrame, life_table: DataFrame) -> DataFrame:
    """Fit a flat expense and profit rate per risk class by minimising squared relative error.

    Dividing the formula by the premium gives ``1 = expense * unit + (1 + profit_rate) * cost``.
    The normal equations are solved from centred moments and the error is computed in a second
    scan, because raw sums of squares suffer catastrophic cancellation when the fit is good. The
    estimates are null for a class with only one distinct pure premium.
    """
    regressors = attach_mortality(policies, life_table).selectExpr(
        "risk_class",
        "qx * sum_assured AS pure_premium",
        "1 / annual_premium AS unit",
        "qx * sum_assured / annual_premium AS cost",
    )
    coefficients = (
        regressors.groupBy("risk_class")
        .agg(
            F.expr("min(pure_premium) < max(pure_premium) AS is_determined"),
            F.expr("avg(unit) AS mean_unit"),
            F.expr("avg(cost) AS mean_cost"),
            F.expr("var_pop(unit) AS var_unit"),
            F.expr("var_pop(cost) AS var_cost"),
            F.expr("covar_pop(unit, cost) AS covariance"),
        )
        .where("is_determined")
        .selectExpr(
            "*",
            "var_cost * mean_unit - covariance * mean_cost AS for_unit",
            "var_unit * mean_cost - covariance * mean_unit AS for_cost",
        )
        .selectExpr(
            "*",
            """var_unit * var_cost - covariance * covariance
               + mean_unit * for_unit + mean_cost * for_cost AS determinant""",
        )
        .selectExpr(
            "risk_class",
            "try_divide(for_unit, determinant) AS expense",
            "try_divide(for_cost, determinant) - 1 AS profit_rate",
        )
    )
    return (
        regressors.join(F.broadcast(coefficients), "risk_class", "left")
        .withColumn("error", F.expr("1 - expense * unit - (1 + profit_rate) * cost"))
        .groupBy("risk_class")
        .agg(
            F.expr("count(*) AS policy_count"),
            F.expr("any_value(expense) AS expense"),
            F.expr("any_value(profit_rate) AS profit_rate"),
            F.expr("sqrt(avg(error * error)) AS rms_relative_error"),
        )
    )
