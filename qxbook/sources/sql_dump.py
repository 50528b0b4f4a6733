"""Export the store as a SQL script and parse such scripts back into rows.

A dump contains two kinds of statement: a single-row INSERT, and an UPDATE that marks a policy as
claimed. Lines are only pattern-matched against those forms, never executed.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qxbook.frames import union_all
from qxbook.functions.dates import iso_date
from qxbook.functions.rounding import fixed_point, money_text
from qxbook.scaleout.ordering import (
    NearestValue,
    OrderedGroups,
    RunningTotal,
    with_row_number,
)
from qxbook.schemas import CLAIMS, LIFE_TABLE, POLICIES, STORED_TABLES, FieldSpec, Table
from qxbook.sources.csv_snapshot import RATE_DECIMALS

# The text that precedes the values in each of the two statement forms.
INSERT_PREFIX = "INSERT INTO {table} ({columns}) VALUES ("
UPDATE_PREFIX = "UPDATE policies SET status = 'Claimed' WHERE policy_id = "

UPDATE_TARGET = "update"

# Possessive quantifiers match a line of any length in linear time and without deep recursion.
_QUOTED_LITERAL_PATTERN = "'(?:[^']++|'')*+'"
_UNQUOTED_LITERAL_PATTERN = "[^'(),; ]++"


def build_dump_statements(
    life_table: DataFrame, policies: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return ``statement_no``, ``table_name`` and ``statement``, globally sorted in script order.

    Rates come first, then policies, then each claim followed by its update. Shorter IDs sort before
    longer ones, which gives numeric order for IDs from the same sequence.
    """
    sections = union_all(
        [
            life_table.selectExpr(
                "*", "0 AS section", "age AS major", "gender != 'Male' AS minor"
            ),
            policies.selectExpr(
                "*", "1 AS section", "length(policy_id) AS major", "policy_id AS id"
            ),
            claims.selectExpr(
                "*",
                "2 AS section",
                "length(claim_id) AS major",
                "claim_id AS id",
                "explode(array(false, true)) AS minor",
            ),
        ]
    )
    # The SQL text is much larger than the source rows, so generate it after the sort.
    sort_keys = ["section", "major", "id", "minor", "is_smoker"]
    numbered_df = with_row_number(sections, sort_keys, "statement_no", sections.count())
    update_statement = F.concat(
        F.lit(UPDATE_PREFIX), _quote(F.col("policy_id")), F.lit(";")
    )
    statement = (
        F.when(F.col("section") == 0, _build_insert_statement(LIFE_TABLE))
        .when(F.col("section") == 1, _build_insert_statement(POLICIES))
        .when(F.col("minor"), update_statement)
        .otherwise(_build_insert_statement(CLAIMS))
    )
    table_name = F.get(F.lit([table.name for table in STORED_TABLES]), "section")
    return numbered_df.select(
        "statement_no", table_name.alias("table_name"), statement.alias("statement")
    )


def save_script(statements: DataFrame, folder: str) -> None:
    """Write ``build_dump_statements`` output as UTF-8 files that form the script in name order."""
    statements.select("statement").write.text(folder)


def read_script(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder of them in name order, into a table of dump lines.

    A line that begins inside an open quote is merged into its statement, which keeps the number of
    its first line. A line that begins with a statement prefix always starts a new statement, so a
    malformed line cannot corrupt the next one.
    """
    position_cols = {
        "file": F.col("_metadata.file_path"),
        "block": F.col("_metadata.file_block_start"),
        "place": F.monotonically_increasing_id(),
    }
    insert_prefixes = [
        f"INSERT INTO {table.name} ({table.columns[0]}, " for table in STORED_TABLES
    ]
    has_statement_prefix = F.col("value").rlike(
        rf"\A(?:{'|'.join(map(re.escape, [*insert_prefixes, UPDATE_PREFIX]))})"
    )
    lines = spark.read.text(path, lineSep="\n").withColumns(
        {**position_cols, "script": F.lit(0), "is_opening": has_statement_prefix}
    )
    is_statement_start = (
        "is_opening OR (quotes - coalesce(quotes_at_opening, quotes)) % 2 = 0"
    )
    annotated_lines = (
        OrderedGroups.of(lines, ["script"], list(position_cols))
        .with_running(
            earlier=RunningTotal("1"),
            quotes=RunningTotal("regexp_count(value, chr(39))"),
        )
        .with_running(quotes_at_opening=NearestValue("IF(is_opening, quotes, NULL)"))
        .with_running(head=NearestValue(f"IF({is_statement_start}, earlier, NULL)"))
        .rows
    )
    statement_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("earlier", "value")))["value"], "\n"
    )
    statements = annotated_lines.groupBy(
        F.expr(f"IF({is_statement_start}, earlier, head) + 1 AS line_no")
    )
    return statements.agg(
        F.regexp_replace(statement_text, r"\r\z", "").alias("line_text")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank and comment lines, and parse the rest into ``target`` and string ``fields``.

    ``target`` is the table name for an INSERT, ``update`` for an UPDATE, or null for anything else.
    """
    text = F.col("line_text")
    target = F.when(
        text.rlike(rf"\A{UPDATE_PREFIX}{_QUOTED_LITERAL_PATTERN};\z"), UPDATE_TARGET
    )
    for table in STORED_TABLES:
        target = target.when(text.rlike(_build_insert_pattern(table)), table.name)
    values_start = F.when(text.startswith(UPDATE_PREFIX), len(UPDATE_PREFIX))
    values_start = values_start.otherwise(F.instr(text, "VALUES") + len("VALUES"))
    literals = F.regexp_extract_all(
        F.substr(text, values_start),
        F.lit(f"{_QUOTED_LITERAL_PATTERN}|{_UNQUOTED_LITERAL_PATTERN}"),
        0,
    )
    statements = lines.where("line_text != '' AND NOT startswith(line_text, '--')")
    return statements.withColumns(
        {"target": target, "fields": F.transform(literals, _unquote)}
    )


def extract_inserts(parsed_df: DataFrame, table: Table) -> DataFrame:
    """Return one table's INSERTs as string columns, with ``''`` for a column not supplied."""
    column_exprs = [
        f"IF(size(fields) > {index}, get(fields, {index}), '') AS {name}"
        for index, name in enumerate(table.columns)
    ]
    return parsed_df.where(F.col("target") == table.name).selectExpr(
        "line_no", *column_exprs
    )


def extract_policy_updates(parsed_df: DataFrame) -> DataFrame:
    """Return the ``line_no`` and ``policy_id`` of each UPDATE."""
    updates = parsed_df.where(F.col("target") == UPDATE_TARGET)
    return updates.selectExpr("line_no", "get(fields, 0) AS policy_id")


def _needs_quoting(field: FieldSpec) -> bool:
    return field.dtype in ("string", "date")


def _quote(text: Column) -> Column:
    return F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))


def _unquote(literal: Column) -> Column:
    unescaped = F.replace(
        F.substring(literal, 2, F.length(literal) - 2), F.lit("''"), F.lit("'")
    )
    return F.when(literal.startswith("'"), unescaped).when(literal != "NULL", literal)


def _to_sql_literal(field: FieldSpec) -> Column:
    value = F.col(field.name)
    if _needs_quoting(field):
        text = _quote(iso_date(value) if field.dtype == "date" else value)
    elif field.money_digits:
        text = money_text(value)
    elif field.name in RATE_DECIMALS:
        text = fixed_point(value, RATE_DECIMALS[field.name])
    else:
        text = value.cast("int").cast("string")
    return F.coalesce(text, F.lit("NULL"))


def _build_insert_statement(table: Table) -> Column:
    prefix = INSERT_PREFIX.format(table=table.name, columns=", ".join(table.columns))
    return F.concat(
        F.lit(prefix),
        F.concat_ws(", ", *map(_to_sql_literal, table.fields)),
        F.lit(");"),
    )


def _build_insert_pattern(table: Table) -> str:
    """Build a regex that matches an INSERT of all columns, or of only those without a default."""
    patterns = []
    for fields in {
        table.fields,
        tuple(field for field in table.fields if not field.default),
    }:
        columns = ", ".join(field.name for field in fields)
        values_pattern = ", ".join(
            (
                f"(?:{_QUOTED_LITERAL_PATTERN}|NULL)"
                if _needs_quoting(field)
                else _UNQUOTED_LITERAL_PATTERN
            )
            for field in fields
        )
        patterns.append(
            re.escape(INSERT_PREFIX.format(table=table.name, columns=columns))
            + values_pattern
        )
    return rf"\A(?:{'|'.join(sorted(patterns))})\);\z"
