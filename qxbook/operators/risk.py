"""Risk and concentration measures for one year of claims on the active book.

Policies are assumed independent; each pays its sum assured with probability ``qx``.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qxbook.assumptions import DEFAULT_BANDS, EXPENSE, AgeBands
from qxbook.frames import sort_report
from qxbook.functions.labels import ALL
from qxbook.numerics.total_claims import (
    MAX_CONFIDENCE_LEVEL,
    MAX_BUCKET,
    STEPS_PER_STD_DEV,
    tail_measures,
)
from qxbook.operators.rating import (
    filter_active,
    attach_mortality,
    with_claim_moments,
    with_age_cohort,
)
from qxbook.scaleout.ordering import OrderedGroups, RunningTotal, with_row_number

# Z-score of the normal distribution's 99.5% quantile.
CAPITAL_STD_DEVS = 2.576

RETENTION_TARGETS = (25, 50, 75, 90)
LEVELS_PER_MILLE = (500, 900, 990, 995)

# Each band's top N is first computed per salt bucket, so that no task has to rank a whole band.
_TOP_N_SALT_BUCKETS = 64


def risk_capital_allocation(
    policies: DataFrame,
    life: DataFrame,
    std_devs: float = CAPITAL_STD_DEVS,
    expense: float = EXPENSE,
) -> DataFrame:
    """Allocate risk capital in proportion to variance, and compute each policy's return on it."""
    risks = _get_active_claim_moments(policies, life)
    total_variance = risks.agg(F.sum("var_claim")).scalar()
    profit = F.expr("annual_premium - expected_claim") - expense
    return (
        risks.withColumn("variance", total_variance)
        .withColumn(
            "variance_share", F.expr("coalesce(try_divide(var_claim, variance), 0)")
        )
        .withColumn(
            "allocated_capital", F.expr("variance_share * sqrt(variance)") * std_devs
        )
        .withColumn("return_on_capital", F.try_divide(profit, "allocated_capital"))
        .select("policy_id", "variance_share", "allocated_capital", "return_on_capital")
    )


def largest_risks(
    policies: DataFrame,
    life: DataFrame,
    top_n: int = 100,
    bands: AgeBands = DEFAULT_BANDS,
) -> DataFrame:
    """Return each age band's ``top_n`` policies by variance, with cumulative variance share."""
    risks = with_age_cohort(_get_active_claim_moments(policies, life), bands)
    sort_order = (F.desc("var_claim"), "policy_id")
    salted_window = Window.partitionBy("age_cohort", "heat").orderBy(*sort_order)
    band_window = Window.partitionBy("age_cohort").orderBy(*sort_order)
    top_risks = (
        risks.withColumn(
            "heat", F.expr(f"pmod(xxhash64(policy_id), {_TOP_N_SALT_BUCKETS})")
        )
        .withColumn("heat_rank", F.row_number().over(salted_window))
        .where(F.col("heat_rank") <= top_n)
        .withColumn("risk_rank", F.row_number().over(band_window))
        .where(F.col("risk_rank") <= top_n)
    )
    band_variances = risks.groupBy("age_cohort").agg(
        F.sum("var_claim").alias("variance")
    )
    return top_risks.join(F.broadcast(band_variances), "age_cohort").select(
        "age_cohort",
        "risk_rank",
        "policy_id",
        "sum_assured",
        "var_claim",
        F.try_divide(F.sum("var_claim").over(band_window), "variance").alias(
            "cumulative_share"
        ),
    )


def cover_concentration(policies: DataFrame, life: DataFrame) -> DataFrame:
    """Aggregate cover and expected claims by exact percentile of sum assured."""
    risks = _get_active_claim_moments(policies, life).select(
        "sum_assured", "policy_id", "expected_claim"
    )
    percentiles = (
        with_row_number(risks, ["sum_assured", "policy_id"], "position")
        .withColumn("book_size", risks.agg(F.count("*")).scalar())
        .selectExpr("*", "int((100 * position - 1) div book_size) + 1 AS percentile_no")
        .groupBy("percentile_no")
        .agg(
            F.expr("count(*) AS policy_count"),
            F.expr("max(sum_assured) AS max_sum_assured"),
            F.expr("sum(sum_assured) AS sum_assured_total"),
            F.expr("sum(expected_claim) AS expected_claim_total"),
        )
    )
    running_window = Window.orderBy("percentile_no")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cover = F.sum("sum_assured_total")
    return sort_report(percentiles, "percentile_no").withColumn(
        "cumulative_cover_share", cover.over(running_window) / cover.over(total_window)
    )


def retention_for_target(
    policies: DataFrame,
    life: DataFrame,
    target_percents: Sequence[int] = RETENTION_TARGETS,
) -> DataFrame:
    """Find each risk class's reinsurance retention for each target standard deviation.

    If policies below a threshold are fully retained and the rest are capped at ``R``, the retained
    variance is linear in ``R`` squared. The true retained variance is the minimum of these linear
    functions, so the retention is the maximum of their solutions. This is exact and needs no
    iterative search.
    """
    totals_by_sum_assured = (
        _get_active_claim_moments(policies, life)
        .groupBy("risk_class", "sum_assured")
        .agg(
            F.expr("sum(var_claim) AS variance"),
            F.expr("sum(qx * (1 - qx)) AS weight"),
            F.expr("sum(qx) AS deaths"),
        )
    )
    ordered = OrderedGroups.of(totals_by_sum_assured, ["risk_class"], ["sum_assured"])
    coefficients = ordered.with_running(
        whole=RunningTotal("variance"), cut=RunningTotal("weight", ahead=True)
    ).rows
    targets = (
        ordered.rows.groupBy("risk_class")
        .agg(F.expr("sqrt(sum(variance)) AS gross_std_dev"))
        .withColumn("target_percent", F.explode(F.lit(list(target_percents))))
    )
    squared_retention_expr = (
        "try_divide(pow(gross_std_dev * target_percent / 100, 2) - whole, weight + cut)"
    )
    retentions = (
        coefficients.join(F.broadcast(targets), "risk_class")
        .groupBy("risk_class", "target_percent", "gross_std_dev")
        .agg(F.expr(f"sqrt(coalesce(max({squared_retention_expr}), 0)) AS retention"))
    )
    return (
        ordered.rows.join(F.broadcast(retentions), "risk_class")
        .groupBy(*retentions.columns)
        .agg(
            F.expr(
                "sum(greatest(sum_assured - retention, 0) * deaths) AS ceded_expected_claims"
            )
        )
    )


def aggregate_loss_quantiles(
    policies: DataFrame,
    life: DataFrame,
    levels_per_mille: Sequence[int] = LEVELS_PER_MILLE,
) -> DataFrame:
    """Compute the value at risk and tail mean of annual claims, per risk class and overall.

    Spark aggregates each class by mortality rate and size bucket. The bucket width is a fixed
    fraction of the class's standard deviation, so the bucket count is bounded and falls as the book
    grows. The buckets are then convolved, which is deterministic and stays accurate when a few
    large policies make the total far from normally distributed.
    """
    if not all(0 < level / 1000 <= MAX_CONFIDENCE_LEVEL for level in levels_per_mille):
        raise ValueError(
            f"levels lie above 0 and at most at {MAX_CONFIDENCE_LEVEL:.1%}"
        )
    risks = _get_active_claim_moments(policies, life).withColumn(
        "risk_class", F.explode(F.array("risk_class", F.lit(ALL)))
    )
    class_std_devs = risks.groupBy("risk_class").agg(
        F.expr("sqrt(sum(var_claim)) AS std_dev")
    )
    scaled_cover = F.try_divide("sum_assured", "std_dev") * STEPS_PER_STD_DEV
    buckets = (
        risks.join(F.broadcast(class_std_devs), "risk_class")
        .withColumn("bucket", F.floor(F.least(scaled_cover, F.lit(MAX_BUCKET))))
        .groupBy("risk_class", "std_dev", "bucket", "qx")
        .agg(
            F.expr("count(*) AS lives"),
            F.expr("sum(sum_assured) AS cover"),
            F.expr("sum(var_claim) AS variance"),
        )
    )

    def compute_tail_measures(pdf: pd.DataFrame) -> pd.DataFrame:
        std_dev = pdf["std_dev"].iloc[0]
        value_at_risk, tail_mean = tail_measures(
            pdf, std_dev, [n / 1000 for n in levels_per_mille]
        )
        return pd.DataFrame(
            {
                "risk_class": pdf["risk_class"].iloc[0],
                "level_per_mille": levels_per_mille,
                "expected_total": pdf["cover"] @ pdf["qx"],
                "std_dev": std_dev,
                "value_at_risk": value_at_risk,
                "tail_mean": tail_mean,
            }
        )

    return buckets.groupBy("risk_class").applyInPandas(
        compute_tail_measures,
        "risk_class string, level_per_mille int, expected_total double, std_dev double, "
        "value_at_risk double, tail_mean double",
    )


def _get_active_claim_moments(policies: DataFrame, life: DataFrame) -> DataFrame:
    return with_claim_moments(attach_mortality(filter_active(policies), life))
