"""Type casting and constraint validation, expressed as queries.

The ``check_*`` operators return one row per violation: ``table_name``, ``row_key``, ``rule`` and
``column_name``. They accept string or typed columns, and should run before ``cast_to_schema``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qxbook.frames import union_all
from qxbook.functions.fields import (
    DOMAIN,
    RANGE,
    REPRESENTABLE,
    REQUIRED,
    VALIDATION_RULES,
    cast_field_sql,
    rule_violation_conditions,
)
from qxbook.scaleout.joins import flag_matches
from qxbook.schemas import CLAIMS, STORED_TABLES, Table

_MAX_ERROR_EXAMPLES = 5


class ConstraintViolation(ValueError):
    """Raised when rows about to be stored violate a constraint of their table."""


def apply_defaults(rows: DataFrame, table: Table) -> DataFrame:
    """Add missing columns that have a default value. Explicit nulls are preserved."""
    missing_fields = [
        field
        for field in table.fields
        if field.default and field.name not in rows.columns
    ]
    return rows.withColumns(
        {field.name: F.lit(field.default) for field in missing_fields}
    )


def try_cast_to_schema(
    rows: DataFrame, table: Table, money: str = "double"
) -> DataFrame:
    """Convert the table's columns to their stored types; what does not convert becomes null.

    ``unconvertible_fields`` counts those values, so that none is lost unseen. Other columns are
    kept. ``money`` is ``double``, or ``decimal`` for the strict schema.
    """
    if money not in ("double", "decimal"):
        raise ValueError(f"money is 'double' or 'decimal', not {money!r}")
    rows = apply_defaults(rows, table)
    dtypes = dict(rows.dtypes)
    column_exprs = {name: name for name in dtypes}
    failure_flags = ["0"]
    for field in table.fields:
        target_type = field.strict_dtype if money == "decimal" else field.dtype
        column_exprs[field.name] = cast_field_sql(
            field, dtypes[field.name], target_type
        )
        if dtypes[field.name] != target_type:
            failure_flags.append(
                f"int({field.name} IS NOT NULL AND {column_exprs[field.name]} IS NULL)"
            )
    return rows.selectExpr(
        *[f"{expr} AS {name}" for name, expr in column_exprs.items()],
        f"{' + '.join(failure_flags)} AS unconvertible_fields",
    )


def cast_to_schema(rows: DataFrame, table: Table, money: str = "double") -> DataFrame:
    """The table's columns in their stored types. A value that does not convert fails the job."""
    cast_error = f"raise_error('a value does not convert to its type in {table.name}')"
    rows = try_cast_to_schema(rows, table, money)
    return rows.where(f"IF(unconvertible_fields = 0, true, {cast_error})").select(
        *table.columns
    )


def with_rejection_reason(rows: DataFrame, table: Table) -> DataFrame:
    """Add ``reason``: the first broken rule, such as ``holder_age: range``; null if none is."""
    dtypes = dict(rows.dtypes)
    when_clauses = [
        f"WHEN {condition} THEN '{field.name}: {rule}'"
        for field in table.fields
        for rule, condition in rule_violation_conditions(
            field, dtypes[field.name]
        ).items()
    ]
    return rows.selectExpr("*", f"CASE {' '.join(when_clauses)} END AS reason")


def filter_valid_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Return the rows that pass every row-level rule, cast to their stored types."""
    valid_rows = with_rejection_reason(rows, table).where("reason IS NULL")
    return try_cast_to_schema(valid_rows, table).select(*rows.columns)


def filter_invalid_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Return the deduplicated invalid rows with their original values and the ``reason``."""
    return with_rejection_reason(rows, table).where("reason IS NOT NULL").distinct()


def find_field_violations(
    rows: DataFrame, table: Table, rules: Sequence[str] = VALIDATION_RULES
) -> DataFrame:
    """Return one row per invalid field: ``column_name``, first violated ``rule`` and ``bad_value``.

    Only invalid rows are shuffled and unpivoted.
    """
    dtypes = dict(rows.dtypes)
    field_exprs = []
    for field in table.fields:
        conditions = rule_violation_conditions(field, dtypes[field.name])
        when_clauses = [
            f"WHEN {conditions.get(rule, 'false')} THEN '{rule}'" for rule in rules
        ]
        field_exprs.append(
            f"'{field.name}', CASE {' '.join(when_clauses)} END, string({field.name})"
        )
    stack_expr = f"stack({len(field_exprs)}, {', '.join(field_exprs)}) AS (column_name, rule, bad_value)"
    return (
        filter_invalid_rows(rows, table)
        .selectExpr(*rows.columns, stack_expr)
        .where("rule IS NOT NULL")
    )


def row_key(table: Table) -> Column:
    """Return the key as a ``|``-delimited string, with booleans as 0 or 1. Null if any part is."""
    parts = [
        (
            f"decode(string({field.name}), 'false', '0', 'true', '1', string({field.name}))"
            if field.dtype == "boolean"
            else f"string({field.name})"
        )
        for field in table.fields
        if field.name in table.key
    ]
    return F.expr(" || '|' || ".join(parts)).alias("row_key")


def check_rows(
    rows: DataFrame, table: Table, rules: Sequence[str] = VALIDATION_RULES
) -> DataFrame:
    """Find violations of row-level rules in a single scan."""
    return _format_violations(
        find_field_violations(rows, table, rules),
        table,
        F.col("rule"),
        F.col("column_name"),
    )


def check_required(rows: DataFrame, table: Table) -> DataFrame:
    """Find nulls in required columns."""
    return check_rows(rows, table, [REQUIRED])


def check_domains(rows: DataFrame, table: Table) -> DataFrame:
    """Find values outside a column's allowed set. The check is case-sensitive, and nulls pass."""
    return check_rows(rows, table, [DOMAIN])


def check_ranges(rows: DataFrame, table: Table) -> DataFrame:
    """Find numbers that are out of range, infinite or NaN."""
    return check_rows(rows, table, [RANGE])


def check_representable(rows: DataFrame, table: Table) -> DataFrame:
    """Find malformed numbers, invalid dates, and text or money too large for the strict schema."""
    return check_rows(rows, table, [REPRESENTABLE])


def check_unique(rows: DataFrame, table: Table) -> DataFrame:
    """Find duplicate keys."""
    duplicates = rows.groupBy(*table.key).count().where("count > 1")
    return _format_violations(
        duplicates, table, F.lit("unique"), F.lit("|".join(table.key))
    )


def orphan_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the claims whose policy does not exist."""
    flagged = flag_matches(claims, policies, ["policy_id"], "claim_id", "has_policy")
    return flagged.where("NOT has_policy").select(*claims.columns)


def check_references(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Find violations of the foreign key from claims to policies."""
    orphans = orphan_claims(claims, policies)
    return _format_violations(orphans, CLAIMS, F.lit("foreign_key"), F.lit("policy_id"))


def check_table(rows: DataFrame, table: Table) -> DataFrame:
    """Find violations of a table's row-level rules and unique key."""
    return check_rows(rows, table).union(check_unique(rows, table))


def check_store(
    life_table: DataFrame,
    policies: DataFrame,
    claims: DataFrame,
    capacities: bool = False,
) -> DataFrame:
    """Find all violations in the three stored tables. ``capacities`` adds the strict size limits."""
    table_violations = [
        check_table(rows, table if capacities else table.without_capacities())
        for rows, table in zip((life_table, policies, claims), STORED_TABLES)
    ]
    return union_all([*table_violations, check_references(claims, policies)])


def require_no_violations(violations: DataFrame) -> None:
    """Raise ``ConstraintViolation``, with a few examples, if there are any violations."""
    if count := violations.count():
        examples = "; ".join(
            str(tuple(row)) for row in violations.take(_MAX_ERROR_EXAMPLES)
        )
        raise ConstraintViolation(f"{count} violations, among them {examples}")


def _format_violations(
    rows: DataFrame, table: Table, rule: Column, column_name: Column
) -> DataFrame:
    return rows.select(
        F.lit(table.name).alias("table_name"),
        row_key(table),
        rule.alias("rule"),
        column_name.alias("column_name"),
    )
