"""Estimation of the claim reporting delay distribution."""

from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qxbook.assumptions import STUDY_END
from qxbook.numerics.delays import expected_unreported, fit_mean_delay

# Expected claim counts below this threshold are reported as zero.
NEGLIGIBLE_CLAIMS = 0.001


def fit_delay_distribution(claims: DataFrame, as_of: date = STUDY_END) -> DataFrame:
    """Fit an exponential delay distribution per accident year to the claims reported by ``as_of``.

    Delays are right-truncated: recent deaths are only observed if reported quickly, which biases
    the observed mean low. The fit corrects for this and estimates the number of unreported claims.
    Both estimates are null if the likelihood has no finite maximum.
    """

    def fit_accident_year(pdf: pd.DataFrame) -> pd.DataFrame:
        elapsed_days = pdf["wait"].to_numpy("int64")
        counts = pdf["claims"].to_numpy()
        total_delay = pdf["delay"].sum()
        mean_delay = fit_mean_delay(elapsed_days, counts, total_delay)
        unreported = None
        if mean_delay is not None:
            unreported = expected_unreported(elapsed_days, counts, mean_delay)
            unreported = unreported if unreported >= NEGLIGIBLE_CLAIMS else 0.0
        year = pdf["accident_year"].iloc[0]
        return pd.DataFrame(
            [(year, counts.sum(), total_delay / counts.sum(), mean_delay, unreported)]
        )

    daily_totals = (
        claims.withColumn("wait", F.datediff(F.lit(as_of), "accident_date"))
        .where("report_delay_days <= wait")
        .groupBy(F.year("accident_date").alias("accident_year"), "wait")
        .agg(F.expr("count(*) AS claims"), F.expr("sum(report_delay_days) AS delay"))
    )
    return daily_totals.groupBy("accident_year").applyInPandas(
        fit_accident_year,
        "accident_year int, claim_count bigint, observed_mean_days double, "
        "fitted_mean_days double, expected_unreported double",
    )
