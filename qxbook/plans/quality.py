"""Read-only data quality checks for incoming feeds and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qxbook.frames import union_all
from qxbook.operators import audits, constraints, intake
from qxbook.schemas import (
    CLAIM_FEED,
    CLAIMS,
    FEED_TARGET_TABLES,
    LIFE_TABLE,
    POLICIES,
    POLICY_FEED,
    RATE_FEED,
    STORED_TABLES,
    Table,
)
from qxbook.sources.store import load


def conform_policy_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the policy feed to the stored schema, with a count of failed casts per row.

    No validation rules are applied and invalid rows are kept. Malformed numbers and flags become
    null, and an empty status defaults to Active.
    """
    (feed,) = load(spark, data_dir, POLICY_FEED)
    return constraints.try_cast_to_schema(
        feed.select("row_id", *POLICIES.columns).distinct(), POLICIES
    )


def policy_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid field in the policy feed with the rule it violates.

    Each field is reported once with its raw value, under the first rule it fails out of
    ``required``, ``domain``, ``representable`` and ``range``.
    """
    return _find_feed_violations(spark, data_dir, POLICY_FEED)


def claim_and_rate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid field in the claim and mortality rate feeds with the rule it violates.

    Only row-level rules are checked, including date validity. Duplicate keys and unknown policies
    are handled by the load jobs.
    """
    feeds = (CLAIM_FEED, RATE_FEED)
    return union_all(
        _with_table_name(_find_feed_violations(spark, data_dir, feed), feed)
        for feed in feeds
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in each feed and report whether their rows conflict.

    A redelivered row counts once. More than one version of a key indicates a conflict. Keys are not
    checked against the store.
    """
    return union_all(
        _with_table_name(
            intake.duplicate_keys(*load(spark, data_dir, feed), table), feed
        )
        for feed, table in FEED_TARGET_TABLES.items()
    )


def store_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate a row rule, primary key, foreign key or strict schema limit.

    Parquet enforces none of these constraints, so run this on tables written by other tools.
    """
    return constraints.check_store(
        *load(spark, data_dir, *STORED_TABLES), capacities=True
    )


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored claims that reference a nonexistent policy.

    Ids must match exactly. A policy of any status counts as a match.
    """
    return constraints.orphan_claims(*load(spark, data_dir, CLAIMS, POLICIES))


def unrated_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise policies excluded from the studies because they have no life table rate.

    Returns one row per missing cell, with its policy count, sum assured, premiums and deaths.
    """
    return audits.unrated_policies(*load(spark, data_dir, POLICIES, LIFE_TABLE))


def claim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies whose status or sum assured is inconsistent with the claims table.

    Returns one row per finding: ``no_claim`` for a Claimed policy without a claim, ``not_marked``
    for the reverse, ``several_claims``, and ``amount_differs`` for a mismatch over half a cent.
    """
    return audits.claim_audit(*load(spark, data_dir, POLICIES, CLAIMS))


def claim_audit_sample(
    spark: SparkSession, data_dir: str, points: int = audits.SAMPLING_POINTS
) -> DataFrame:
    """Draw a deterministic, amount-weighted audit sample of each year's claims.

    Uses monetary unit sampling: claims are selected at fixed intervals of the year's cumulative
    amount in cents, so very large claims are always included.
    """
    return audits.claim_audit_sample(*load(spark, data_dir, CLAIMS), points)


def underwriting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored risk classes and premiums with the current underwriting rule and tariff.

    Returns one row per pair of stored and rule-based class, with the number of policies charged
    less than the tariff and their premium shortfall.
    """
    return audits.underwriting_audit(*load(spark, data_dir, POLICIES))


def life_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and implausible rates in the life table, and the policies they affect.

    Returns one row per finding: ``gap_after`` for missing ages after a cell, ``falls_with_age`` for
    a decreasing rate, and ``smoker_lighter`` for a smoker rate below the same-age non-smoker rate.
    """
    return audits.life_table_audit(*load(spark, data_dir, LIFE_TABLE, POLICIES))


def _find_feed_violations(spark: SparkSession, data_dir: str, feed: Table) -> DataFrame:
    violations = constraints.find_field_violations(
        *load(spark, data_dir, feed), FEED_TARGET_TABLES[feed]
    )
    return violations.select("row_id", "column_name", "rule", "bad_value")


def _with_table_name(rows: DataFrame, feed: Table) -> DataFrame:
    return rows.select(F.lit(feed.name).alias("table_name"), "*")
