"""Round-trip tests for CSV and SQL dumps, using synthetic strings of special characters."""

from itertools import product

import pytest

from qxbook.operators.restore import restore_dump
from qxbook.schemas import CLAIMS, LIFE_TABLE, POLICIES
from qxbook.sources.csv_snapshot import export_table, read_export
from qxbook.sources.sql_dump import build_dump_statements
from tests.support import make_df, policy, collect_sorted_tuples

CHARACTERS = [
    "a",
    " ",
    ",",
    '"',
    "'",
    "\\",
    "\n",
    "\r",
    "\t",
    "\0",
    "#",
    ";",
    ")",
    "\ufeff",
    "😀",
]


@pytest.fixture(scope="module")
def policies(spark):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(CHARACTERS, repeat=length)
    ]
    return make_df(spark, POLICIES, [policy(text, holder_name=text) for text in texts])


def dump_policy_statements(policies_df):
    life_table_df, claims_df = (
        make_df(policies_df.sparkSession, table, []) for table in (LIFE_TABLE, CLAIMS)
    )
    return build_dump_statements(life_table_df, policies_df, claims_df)


def test_csv_round_trip_preserves_special_characters(spark, policies, tmp_path):
    export_table(policies, str(tmp_path / "csv"))
    assert collect_sorted_tuples(
        read_export(spark, POLICIES, str(tmp_path / "csv"))
    ) == collect_sorted_tuples(policies)


def test_sql_dump_round_trip_preserves_special_characters(policies):
    lines_df = dump_policy_statements(policies).selectExpr(
        "statement_no AS line_no", "statement AS line_text"
    )
    assert collect_sorted_tuples(
        restore_dump(lines_df).policies
    ) == collect_sorted_tuples(policies)


def test_sql_dump_formats_amounts_without_scientific_notation(spark):
    expected_literals = {
        1e-9: "0",
        0.999: "1",
        100.1: "100.10",
        3e9: "3000000000",
        1e40: "1" + "0" * 40,
    }
    rows = [
        policy(str(n), sum_assured=amount) for n, amount in enumerate(expected_literals)
    ]
    statements = collect_sorted_tuples(
        dump_policy_statements(make_df(spark, POLICIES, rows))
    )
    assert [statement.split(", ")[-4] for _, _, statement in statements] == list(
        expected_literals.values()
    )
