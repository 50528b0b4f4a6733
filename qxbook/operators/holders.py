"""Policyholder entity resolution and per-life reports.

Policies have no person id, so an insured life is identified by normalized name, age and gender.
Blank names never match.
"""

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qxbook.assumptions import DEFAULT_BANDS, AgeBands
from qxbook.frames import union_all
from qxbook.functions.dates import utc_date
from qxbook.functions.labels import normalize_name, or_all
from qxbook.numerics.spellings import flag_fuzzy_match_candidates
from qxbook.operators.constraints import filter_valid_rows
from qxbook.operators.lifecycle import STATUS_CHANGE_STRUCT
from qxbook.operators.rating import filter_active, with_age_cohort
from qxbook.scaleout.components import connected_components
from qxbook.scaleout.joins import find_hot_keys, salted_lookup, bloom_filtered_lookup
from qxbook.scaleout.parallel import get_shuffle_partitions
from qxbook.scaleout.scratch import discard, written, materialize_and_count
from qxbook.schemas import ACTIVE, STATUS_CHANGES

IDENTITY_COLUMNS = ("name_key", "holder_age", "holder_gender")

# Each HyperLogLog sketch has 2 ** 16 buckets, for a standard error of 0.4%.
_SKETCH_BITS = 16

# Spellings are bucketed by a prefix and a suffix of up to this length. Each bucket is filtered in
# memory unless the total length of its names exceeds the character limit.
_AFFIX_LENGTH = 5
_SPELLINGS_PER_BUCKET = 4096
_MIN_BUCKETS_PER_TASK = 4
_MAX_BIN_CHARACTERS = 1 << 21


def holder_accumulation(policies: DataFrame) -> DataFrame:
    """Return the lives with multiple active policies and the total cover payable on each death."""
    lives = (
        _with_name_key(filter_active(policies))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.expr("count(*) AS policy_count"),
            F.expr("sum(sum_assured) AS sum_assured_total"),
            F.expr("sum(annual_premium) AS premium_total"),
            F.expr("max(sum_assured) AS largest_sum_assured"),
            F.expr("min(policy_id) AS first_policy_id"),
            F.expr("min(is_smoker) != max(is_smoker) AS smoker_conflict"),
        )
    )
    return lives.where("policy_count > 1")


def distinct_lives(policies: DataFrame, bands: AgeBands = DEFAULT_BANDS) -> DataFrame:
    """Estimate the number of distinct lives per risk class and age band, with totals.

    Totals merge the per-group HLL sketches, which avoids shuffling names and double counting.
    """
    dimensions = ("risk_class", "age_cohort")
    sketch = F.hll_sketch_agg(F.xxhash64(*IDENTITY_COLUMNS), _SKETCH_BITS)
    return (
        with_age_cohort(_with_name_key(policies), bands)
        .groupBy(*dimensions)
        .agg(F.count("*").alias("policy_count"), sketch.alias("lives"))
        .cube(*dimensions)
        .agg(
            F.expr("sum(policy_count) AS policy_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(lives)) AS approx_lives"),
        )
        .select(*map(or_all, dimensions), "policy_count", "approx_lives")
    )


def holder_linkage(policies: DataFrame) -> DataFrame:
    """Assign each policy a ``life_id``: the lowest policy id held by the same person.

    Spellings with the same age and gender match if a chain of single-character edits connects
    them. Matching runs on distinct spellings, so a trustee's name on many policies counts once.
    """
    spelling_counts = (
        _with_name_key(policies)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.count("*").alias("policies"))
    )
    spellings, count = materialize_and_count(
        spelling_counts.withColumn("node", F.monotonically_increasing_id())
    )
    candidates = _find_fuzzy_match_candidates(spellings.drop("policies"), count)
    lives = (
        candidates.unionByName(spellings.where("policies > 1").drop("policies"))
        .dropDuplicates(["node"])
        .join(connected_components(_build_one_edit_edges(candidates)), "node", "left")
        .selectExpr(*IDENTITY_COLUMNS, "coalesce(component, node) AS life")
    )
    keyed_policies = policies.withColumn("name_key", normalize_name("holder_name"))
    hot_keys = find_hot_keys(spellings, IDENTITY_COLUMNS, counted="policies")
    labelled = written(
        salted_lookup(
            keyed_policies, lives, IDENTITY_COLUMNS, "policy_id", hot_keys
        ).select("policy_id", "sum_assured", "life")
    )
    discard(spellings, candidates)
    matched = labelled.where("life IS NOT NULL")
    unmatched = labelled.where("life IS NULL")
    totals = matched.groupBy("life").agg(
        F.expr("min(policy_id) AS life_id"),
        F.expr("count(*) AS life_policies"),
        F.expr("sum(sum_assured) AS life_cover"),
    )
    return union_all(
        [salted_lookup(matched, totals, ["life"], "policy_id"), unmatched]
    ).selectExpr(
        "policy_id",
        "coalesce(life_id, policy_id) AS life_id",
        "coalesce(life_policies, 1) AS life_policies",
        "coalesce(life_cover, sum_assured) AS life_cover",
    )


def unclaimed_benefits(
    policies: DataFrame, claims: DataFrame, notices: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return policies with no claim whose holder is reported dead under any policy on that life.

    A policy with a blank name is treated as a separate life. The query starts from the death
    reports, so only policies on deceased lives are counted and looked up in the status log.
    Bloom filters drop most other rows at the scan, and joins on hot keys are salted.
    """
    death_reports = written(
        claims.selectExpr("policy_id", "accident_date", "true AS is_claim")
        .union(notices.selectExpr("policy_id", "accident_date", "false"))
        .where("accident_date IS NOT NULL")
        .groupBy("policy_id")
        .agg(
            F.expr("min(accident_date) AS died_on"),
            F.expr("bool_or(is_claim) AS has_claim"),
        )
    )
    matched = _match_policies_to_deaths(policies, death_reports)
    policy_counts = matched.groupBy("life").agg(F.expr("count(*) AS life_policies"))
    unclaimed = matched.join(death_reports.where("has_claim"), "policy_id", "left_anti")
    benefits = written(
        salted_lookup(
            unclaimed,
            policy_counts,
            ["life"],
            "policy_id",
            find_hot_keys(matched, ["life"]),
        ).select(
            "policy_id",
            "death_date",
            "evidence_policy_id",
            "life_policies",
            "sum_assured",
        )
    )
    discard(death_reports, matched)
    valid_changes = filter_valid_rows(changes, STATUS_CHANGES)
    hot_keys = find_hot_keys(changes, ["policy_id"])
    if hot_keys:
        # Duplicates do not affect which change is latest, but they would all get the same salt.
        valid_changes = valid_changes.distinct()
    latest_changes = (
        bloom_filtered_lookup(
            valid_changes, benefits, ["policy_id"], "change_id", hot_keys
        )
        .where(utc_date("changed_at") < F.col("death_date"))
        .groupBy("policy_id")
        .agg(F.expr(f"max({STATUS_CHANGE_STRUCT}) AS change"))
    )
    return (
        benefits.join(latest_changes, "policy_id", "left")
        .withColumn("status_at_death", F.coalesce("change.new_status", F.lit(ACTIVE)))
        .withColumn(
            "benefit_due", F.expr(f"IF(status_at_death = '{ACTIVE}', sum_assured, 0)")
        )
        .drop("sum_assured", "change")
    )


def _with_name_key(policies: DataFrame) -> DataFrame:
    return policies.where("trim(holder_name) != ''").withColumn(
        "name_key", normalize_name("holder_name")
    )


def _match_policies_to_deaths(
    policies: DataFrame, death_reports: DataFrame
) -> DataFrame:
    """Materialize the policies on deceased lives, with a ``life`` id and its earliest death report."""
    life_key = [*IDENTITY_COLUMNS, "nameless"]
    keyed_policies = (
        policies.withColumn("name_key", normalize_name("holder_name"))
        .withColumn("nameless", F.expr("IF(name_key = '', policy_id, '')"))
        .select("policy_id", "sum_assured", *life_key)
    )
    deceased = written(
        bloom_filtered_lookup(
            keyed_policies, death_reports, ["policy_id"], "policy_id", hot={}
        )
        .where("died_on IS NOT NULL")
        .groupBy(*life_key)
        .agg(
            F.expr(
                "min(struct(died_on AS death_date, policy_id AS evidence_policy_id)) AS first"
            )
        )
        .select(*life_key, "first.*", F.monotonically_increasing_id().alias("life"))
    )
    joined = bloom_filtered_lookup(keyed_policies, deceased, life_key, "policy_id")
    matched = written(joined.where("life IS NOT NULL").drop(*life_key))
    discard(deceased)
    return matched


def _find_fuzzy_match_candidates(spellings: DataFrame, count: int) -> DataFrame:
    """Materialize the subset of the ``count`` spellings that may be one edit from another.

    A single edit leaves one half of the shorter name unchanged, so both names share a prefix or
    suffix bucket. The number of buckets scales with the data, and each is filtered within one task.
    A bucket that is oversized because of a common affix is not loaded into memory: all its
    spellings become candidates.
    """
    min_buckets = _MIN_BUCKETS_PER_TASK * get_shuffle_partitions(spellings.sparkSession)
    num_buckets = max(min_buckets, count // _SPELLINGS_PER_BUCKET)
    affixes = [
        f"'{side}', {side}(name_key, least(int(({length}) / 2), {_AFFIX_LENGTH}))"
        for length in ("length(name_key)", "length(name_key) - 1")
        for side in ("left", "right")
    ]
    bucket_exprs = [
        f"pmod(xxhash64(holder_age, holder_gender, {affix}), {num_buckets})"
        for affix in affixes
    ]
    bucketed = spellings.selectExpr(
        "*", f"explode(array_distinct(array({', '.join(bucket_exprs)}))) AS bin"
    )
    bucket_sizes = bucketed.groupBy("bin").agg(
        F.expr("sum(length(name_key)) AS characters")
    )
    oversized = written(bucket_sizes.where(F.col("characters") > _MAX_BIN_CHARACTERS))

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        pdf = bucket.select(IDENTITY_COLUMNS).to_pandas(categories=["holder_gender"])
        names = pdf.pop("name_key").to_numpy()
        group_hashes = pd.util.hash_pandas_object(pdf, index=False).to_numpy()
        return bucket.filter(flag_fuzzy_match_candidates(names, group_hashes))

    within_limit, over_limit = (
        bucketed.join(F.broadcast(oversized), "bin", how) for how in ("anti", "semi")
    )
    filtered = within_limit.groupBy("bin").applyInArrow(
        filter_bucket, within_limit.schema
    )
    candidates = written(filtered.unionByName(over_limit).drop("bin").distinct())
    discard(oversized)
    return candidates


def _build_one_edit_edges(spellings: DataFrame) -> DataFrame:
    """Build enough edges to connect all spellings one edit apart, without enumerating every pair.

    Each name is expanded to itself and its single-character deletions. Two names with a common
    variant differ by a substitution if the deletion is at the same position, and by an insertion if
    one is unmodified. Each is linked to only one representative. A group has at most one name per
    position and letter of the alphabet, regardless of data size.
    """
    variant_expr = "IF(gap = 0, name_key, overlay(name_key, '', gap, 1))"
    # Nearly all variants match nothing. Prefilter by hash so only the rest are shuffled as strings.
    hash_matches = (
        spellings.selectExpr("*", "explode(sequence(0, length(name_key))) AS gap")
        .selectExpr(
            f"xxhash64(holder_age, holder_gender, {variant_expr}) AS hash",
            "node",
            "gap",
        )
        .withColumn("sharers", F.count("*").over(Window.partitionBy("hash")))
        .where("sharers > 1")
    )
    variant_key = ("hash", "holder_age", "holder_gender", "variant")
    window = Window.partitionBy(*variant_key).orderBy("gap", "node")
    insertion_match = F.first(F.expr("IF(gap = 0, node, NULL)")).over(window)
    substitution_match = F.when(
        F.lag("gap").over(window) == F.col("gap"), F.lag("node").over(window)
    )
    return (
        hash_matches.join(spellings, "node")
        .withColumn("variant", F.expr(variant_expr))
        .select("node", F.coalesce(insertion_match, substitution_match).alias("other"))
        .where("node != other")
    )
