"""Jobs for risk capital, concentration and reinsurance, per policy and per policyholder."""

from pyspark.sql import DataFrame, SparkSession

from qxbook.operators import holders, risk
from qxbook.schemas import CLAIMS, DEATH_NOTICES, LIFE_TABLE, POLICIES, STATUS_CHANGES
from qxbook.sources.store import load


def risk_capital_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate one-year risk capital to each active policy and compute its return on capital.

    Capital covers portfolio claims at the 99.5% level under a normal approximation and is allocated
    in proportion to variance. Large policies therefore need much more per unit of sum assured.
    """
    return risk.risk_capital_allocation(*load(spark, data_dir, POLICIES, LIFE_TABLE))


def largest_risks(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the active policies that contribute most to claim variance in each age band.

    These are the candidates for reinsurance. Each row includes the cumulative share of the band's
    variance up to its rank. Ties are broken by ascending policy id.
    """
    return risk.largest_risks(*load(spark, data_dir, POLICIES, LIFE_TABLE), top)


def cover_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sum assured and expected claims in each percentile of policy size.

    Active, rated policies are ranked exactly by sum assured and then id, and split into 100
    equal-count buckets.
    """
    return risk.cover_concentration(*load(spark, data_dir, POLICIES, LIFE_TABLE))


def retention_for_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reinsurance retentions that reduce claim volatility to set targets, and their cost.

    A retention is the maximum amount the insurer keeps on a single policy. Returns one row per risk
    class and target, with the expected claims ceded to the reinsurer.
    """
    return risk.retention_for_target(*load(spark, data_dir, POLICIES, LIFE_TABLE))


def aggregate_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value at risk and tail value at risk of annual claims, per risk class and overall.

    Uses the aggregate loss distribution of active policies rather than a normal approximation, so
    results hold for small and skewed portfolios too, to about 0.01 standard deviations.
    """
    return risk.aggregate_loss_quantiles(*load(spark, data_dir, POLICIES, LIFE_TABLE))


def holder_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policyholders with multiple active policies and the total payable on their death.

    Policyholders are identified by name (ignoring case and whitespace), age and gender. Those
    recorded as both smoker and non-smoker are flagged.
    """
    return holders.holder_accumulation(*load(spark, data_dir, POLICIES))


def holder_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a person key to every policy using fuzzy name matching.

    Policies with the same age and gender are linked if their names are within an edit distance of
    one, directly or transitively. Each row gives the person's id, policy count and sum assured.
    """
    return holders.holder_linkage(*load(spark, data_dir, POLICIES))


def unclaimed_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potentially unpaid benefits: policies with no claim whose holder is known to have died.

    A claim or dated death notice on any of the holder's policies counts as evidence, and the
    earliest sets the date of death. The sum assured is due if the policy was Active at the start of
    that day.
    """
    tables = load(spark, data_dir, POLICIES, CLAIMS, DEATH_NOTICES, STATUS_CHANGES)
    return holders.unclaimed_benefits(*tables)


def distinct_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of policyholders per risk class and age band.

    ``ALL`` marks a total, which counts each person once even if they appear in several classes. The
    relative error is typically within 0.5%.
    """
    return holders.distinct_lives(*load(spark, data_dir, POLICIES))
