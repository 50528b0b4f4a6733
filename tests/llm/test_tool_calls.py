"""Test tool call linking, ordering and validation. All chat turns and tools are synthetic."""

import json
import random
import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from qxbook.llm import dependencies
from qxbook.llm.json_schema import find_violations
from qxbook.llm.tool_calls import link_tool_calls
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import get_physical_plan, collect_dicts, collect_sorted_tuples

MESSAGES_SCHEMA = """conv_id long, turn long, role string, text string,
    tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"""

FORECAST_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 8},
        "unit": {"enum": ["C", 0]},
        "hours": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["at"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"forecast": FORECAST_SCHEMA, "any": {}}


def run_tool_call_linking(spark, rows):
    messages_df = spark.createDataFrame(
        random.Random(1).sample(rows, len(rows)), MESSAGES_SCHEMA
    )
    return link_tool_calls(with_conflicting_columns(messages_df), TOOLS)


def make_dependent_call(call_id, *dependency_ids):
    return (
        call_id,
        "any",
        json.dumps({"from": [{"$ref": dep_id} for dep_id in dependency_ids]}),
    )


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    forecast_call = ("b", "forecast", '{ "days": 2.0,\n "city": {"$ref": "a\\"1"} }')
    result_df = run_tool_call_linking(
        spark,
        [
            *[(1, 0, "user", "Weather?", None, None)] * 2,
            (1, 1, "tool", "Oslo", None, 'a"1'),
            (
                1,
                2,
                "assistant",
                None,
                [forecast_call, ('a"1', "any", '{"z": "\\u00e9", "a": null}')],
                None,
            ),
            (1, 3, "tool", "rain", None, "b"),
            (1, 4, "assistant", "Rain.", [], None),
            (2, 0, "tool", "another conversation", None, "b"),
        ],
    )
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
    assert collect_sorted_tuples(
        result_df.where("conv_id = 1 AND size(problems) = 0"), "position", "json"
    ) == [
        (0, '{"content":"Weather?","role":"user","type":"message"}'),
        (1, '{"role":"assistant","type":"message"}'),
        (2, '{"arguments":{"a":null,"z":"é"},"id":"a\\"1","name":"any","type":"call"}'),
        (3, '{"content":"Oslo","id":"a\\"1","type":"result"}'),
        (
            4,
            '{"arguments":{"city":{"$ref":"a\\"1"},"days":2},'
            '"id":"b","name":"forecast","type":"call"}',
        ),
        (5, '{"content":"rain","id":"b","type":"result"}'),
        (6, '{"content":"Rain.","role":"assistant","type":"message"}'),
    ]
    assert collect_sorted_tuples(
        result_df.where("conv_id = 2"), "position", "problems"
    ) == [(0, ["orphan_result"])]


def test_reports_all_problems_without_dropping_rows(spark):
    cases = [
        (make_dependent_call("x", "y"), ["cyclic_reference", "unanswered"]),
        (make_dependent_call("y", "x"), ["cyclic_reference", "unanswered"]),
        (make_dependent_call("lost", "nowhere"), ["unanswered", "unknown_reference"]),
        (("quote", "any", json.dumps({"a": '{"$ref":"nowhere"}'})), ["unanswered"]),
        (make_dependent_call("x"), ["duplicate_id"]),
        ((None, None, "{}"), ["missing_id", "unknown_tool"]),
        (("bad", "any", "{"), ["malformed_arguments", "unanswered"]),
        (("none", "any", None), ["malformed_arguments", "unanswered"]),
        (("last", "forecast", "{}"), ["$.city: required"]),
    ]
    long_text = generate_text(1, 200_000)
    rows = [
        (None, None, None, None, [None], None),
        (None, 1, "assistant", long_text, [call for call, _ in cases], None),
        *((None, 2, "tool", text, None, "last") for text in ("", "tied")),
        (None, 3, "tool", None, None, None),
    ]
    actual = collect_sorted_tuples(
        run_tool_call_linking(spark, rows), "position", "problems", "json"
    )
    expected = [
        [],
        [],
        *(problems for _, problems in cases),
        [],
        ["duplicate_result"],
        ["orphan_result"],
    ]
    assert [row[:2] for row in actual] == list(enumerate(expected))
    assert (
        json.loads(actual[1][2])["content"] == long_text
        and '"raw_arguments":"{"' in actual[8][2]
    )


def test_finds_json_schema_violations(spark):
    cases = {
        '{"city": "Oslo", "days": 7.0, "unit": 0, "hours": [{"at": null}]}': [],
        '{"city": "Oslo", "days": null}': [],
        '{"city": "o", "days": 8}': [
            "$.city: minLength",
            "$.city: pattern",
            "$.days: exclusiveMaximum",
        ],
        '{"city": 1, "days": "3", "unit": "0"}': [
            "$.city: type",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"city": null, "days": 0.5}': [
            "$.city: type",
            "$.days: minimum",
            "$.days: type",
        ],
        '{"town": "Oslo"}': ["$.city: required", "$: additionalProperties"],
        '{"city": "Oslo", "hours": [{"at": 1}, {}, null]}': [
            "$.hours: maxItems",
            "$.hours[1].at: required",
            "$.hours[2]: type",
        ],
        "[1]": ["$: type"],
    }
    json_df = spark.createDataFrame(list(enumerate(cases)), "n int, text string")
    actual = collect_sorted_tuples(
        json_df,
        "n",
        F.sort_array(find_violations(F.parse_json("text"), FORECAST_SCHEMA)).alias(
            "broken"
        ),
    )
    assert actual == list(enumerate(cases.values()))
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.parse_json("text"), {"oneOf": []})


def test_topological_levels_for_long_chain_random_dag_and_cycles(spark, monkeypatch):
    rng = random.Random(2)
    graph = {0: [], **{n: [n - 1] for n in range(1, 500)}}
    graph |= {n: rng.sample([0, -1, *range(1000, n)], 2) for n in range(1000, 1016)}
    due_by_node = {node: rng.randrange(999) for node in graph}
    expected = {}
    for node, deps in graph.items():
        upstream_rows = [expected[dep] for dep in deps if dep in graph]
        level = max((row[1] + 1 for row in upstream_rows), default=0)
        expected[node] = (
            node,
            level,
            max([due_by_node[node], *(row[2] for row in upstream_rows)]),
            -1 in deps,
        )
    cyclic_graph = {
        2000: [2001],
        2001: [2002],
        2002: [2000],
        2003: [2000, 5],
        2004: [2004],
    }
    rows = [
        (node, deps, due_by_node.get(node))
        for node, deps in (graph | cyclic_graph).items()
    ]
    advance_spy = Mock(wraps=dependencies._advance)
    monkeypatch.setattr(dependencies, "_advance", advance_spy)
    levels_df = dependencies.topological_levels(
        spark.createDataFrame(rows, "node int, needs array<int>, due int")
    )
    assert collect_sorted_tuples(levels_df) == sorted(expected.values())
    assert advance_spy.call_count < 15


def test_empty_input(spark):
    assert collect_dicts(run_tool_call_linking(spark, [])) == []
