"""Join policies to mortality rates without shuffling the policies.

A few life-table cells hold much of a book, so a shuffle on the cell key would be badly skewed. The
rates are broadcast instead: a life table has four cells per age, regardless of the book's size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qxbook.assumptions import DEFAULT_BANDS, AgeBands
from qxbook.functions.labels import age_band
from qxbook.operators.life_table import CELL_COLUMNS
from qxbook.schemas import ACTIVE, CLAIMED

HOLDER_CELL_COLUMNS = ("holder_age", "holder_gender", "is_smoker")

# Null-safe comparison: a policy with a null status is neither active nor claimed.
IS_CLAIMED = f"status <=> '{CLAIMED}'"


def filter_active(policies: DataFrame) -> DataFrame:
    """Return the in-force policies."""
    return policies.where(f"status = '{ACTIVE}'")


def with_age_cohort(holders: DataFrame, bands: AgeBands = DEFAULT_BANDS) -> DataFrame:
    """Add ``age_cohort``, the age band containing ``holder_age``."""
    return holders.withColumn("age_cohort", age_band(F.col("holder_age"), bands))


def join_on_cell(
    holders: DataFrame, cell_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast-join a lookup table that has a fixed number of rows per life-table cell."""
    renamed_lookup = cell_lookup.withColumnsRenamed(
        dict(zip(CELL_COLUMNS, HOLDER_CELL_COLUMNS))
    )
    return holders.join(F.broadcast(renamed_lookup), list(HOLDER_CELL_COLUMNS), how)


def attach_mortality(
    holders: DataFrame, life: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each holder's ``qx``. Holders without a rate are dropped unless ``how`` is ``left``."""
    return join_on_cell(holders, life.select(*CELL_COLUMNS, "qx"), how)


def aggregate_by_cell(policies: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate policies to counts and sums per cell. Spark prunes any unused aggregates.

    Any metric that is linear in these totals can then be computed from a few hundred rows.
    """
    return policies.groupBy(*HOLDER_CELL_COLUMNS, *extra_keys).agg(
        F.expr("count(*) AS policy_count"),
        F.expr(f"count_if({IS_CLAIMED}) AS deaths"),
        F.expr("sum(sum_assured) AS cover"),
        F.expr("sum(sum_assured * sum_assured) AS squared_cover"),
        F.expr(f"sum(IF({IS_CLAIMED}, sum_assured, 0)) AS claimed_cover"),
        F.expr("sum(annual_premium) AS premiums"),
    )


def with_claim_moments(rated_policies: DataFrame) -> DataFrame:
    """Add the mean and variance of the annual claim: the sum assured with probability ``qx``."""
    return rated_policies.selectExpr(
        "*",
        "sum_assured * qx AS expected_claim",
        "sum_assured * sum_assured * qx * (1 - qx) AS var_claim",
    )


def with_claim_actuals(policies: DataFrame) -> DataFrame:
    """Add the actual claim amount and count, derived from policy status, not the claims table."""
    return policies.selectExpr(
        "*",
        f"IF({IS_CLAIMED}, sum_assured, 0) AS actual_claim",
        f"int({IS_CLAIMED}) AS actual_claim_count",
    )
