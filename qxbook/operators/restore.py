"""Restore the book from a SQL dump, matching a line-by-line replay without running one."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qxbook.frames import union_all
from qxbook.operators.intake import accepted_rows, admit, refused_rows
from qxbook.scaleout.joins import salted_lookup
from qxbook.scaleout.scratch import checkpointed
from qxbook.schemas import CLAIMED, CLAIMS, LIFE_TABLE, POLICIES
from qxbook.sources.sql_dump import extract_inserts, parse_lines, extract_policy_updates


class RestoreResult(NamedTuple):
    """The three typed tables, plus rejected lines (``line_no``, ``line_text``, ``reason``)."""

    life: DataFrame
    policies: DataFrame
    claims: DataFrame
    rejected: DataFrame


def restore_dump(lines: DataFrame) -> RestoreResult:
    """Load a SQL dump, enforcing the store's constraints.

    The first valid insert for each key is kept. A claim or an update applies only if it appears
    after the line that inserted its policy.
    """
    parsed = checkpointed(parse_lines(lines))
    rates = admit(extract_inserts(parsed, LIFE_TABLE), LIFE_TABLE, "line_no")
    policies = checkpointed(
        admit(extract_inserts(parsed, POLICIES), POLICIES, "line_no")
    )
    valid_policies = accepted_rows(policies, POLICIES, "line_no").withColumnRenamed(
        "line_no", "inserted_at"
    )

    policy_inserts = valid_policies.select("policy_id", "inserted_at")
    claims = salted_lookup(
        extract_inserts(parsed, CLAIMS), policy_inserts, ["policy_id"], "line_no"
    )
    orphan_rule = {"orphan": "inserted_at IS NULL OR inserted_at > line_no"}
    claims = checkpointed(admit(claims, CLAIMS, "line_no", orphan_rule))

    last_update = F.max("line_no").alias("updated_at")
    updates = extract_policy_updates(parsed).groupBy("policy_id").agg(last_update)
    status = F.expr(f"IF(updated_at > inserted_at, '{CLAIMED}', status)")
    valid_policies = valid_policies.join(updates, "policy_id", "left").withColumn(
        "status", status
    )

    rejection_reasons = union_all(
        refused_rows(df).selectExpr("line_no", "coalesce(reason, outcome) AS reason")
        for df in (rates, policies, claims)
    )
    rejected = union_all(
        [
            parsed.join(rejection_reasons, "line_no"),
            parsed.where("target IS NULL").withColumn("reason", F.lit("malformed")),
        ]
    )
    return RestoreResult(
        accepted_rows(rates, LIFE_TABLE),
        valid_policies.select(*POLICIES.columns),
        accepted_rows(claims, CLAIMS),
        rejected.select("line_no", "line_text", "reason"),
    )
