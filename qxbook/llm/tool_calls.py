"""Link tool calls to their results and serialize chat logs as ordered, canonical JSON.

Implemented entirely in Spark SQL. Conversations of any length are processed without collecting
them into a single row or task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qxbook.llm.dependencies import topological_levels
from qxbook.llm.json_schema import find_violations
from qxbook.scaleout.joins import salted_lookup
from qxbook.scaleout.ordering import with_row_number
from qxbook.scaleout.scratch import written

# Matches an argument that references another call's result in canonical JSON. Quotes inside strings
# are escaped, so string values that merely contain this syntax do not match.
_REFERENCE_PATTERN = r'\{"\$ref":("(?:[^"\\]++|\\.)*+")\}'

_MESSAGE_COLUMNS = ("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Flatten each conversation into an ordered sequence of messages, calls and results.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (an array of ``id``,
    ``name`` and JSON ``arguments``) and ``tool_call_id``, which links a ``tool`` message to a call
    in the same conversation. An argument ``{"$ref": id}`` depends on the result of that call.
    ``tools`` maps each tool name to the JSON Schema of its arguments.

    Returns ``conv_id``, ``position`` (zero-based), ``turn``, ``kind``, ``call_id``, ``problems``
    and ``json`` (compact, with sorted keys and no null fields). Entries are ordered by turn, except
    that a call comes after its dependencies and a result immediately follows its call. Invalid
    entries are kept, with their errors listed in ``problems`` for downstream filtering:

    - calls: unknown_tool, malformed_arguments, each schema violation, missing_id, duplicate_id
      (already used by an earlier call), unanswered, unknown_reference and cyclic_reference;
    - results: orphan_result (no call with a matching ID) and duplicate_result.

    Null text is omitted from the JSON; other text is never truncated. Null conversation IDs form a
    single conversation, null turns sort first, and ties on turn are broken by content hash.
    Duplicate rows are removed. Empty input returns an empty DataFrame.
    """
    exploded_df = written(
        _explode_messages(messages, tools).withColumn(
            "entry", F.monotonically_increasing_id()
        )
    )
    # Drop the JSON payload so that it is not shuffled during linking and ordering.
    entries_df = written(exploded_df.drop("json").dropDuplicates(["place"]))
    links_df = _match_calls_to_results(entries_df)
    linked_df = salted_lookup(
        entries_df, links_df.hint("shuffle_hash"), ["link"], "place"
    ).selectExpr(
        "*",
        "kind = 'call' AND place <=> call AS is_call",
        "kind = 'result' AND place <=> result AND call IS NOT NULL AS is_answer",
    )
    error_conditions = {
        "missing_id": "kind = 'call' AND call_id IS NULL",
        "duplicate_id": "kind = 'call' AND call_id IS NOT NULL AND NOT is_call",
        "unanswered": "is_call AND result IS NULL",
        "unknown_reference": "is_call AND dangling",
        "cyclic_reference": "is_call AND level IS NULL",
        "orphan_result": "kind = 'result' AND call IS NULL",
        "duplicate_result": "kind = 'result' AND call IS NOT NULL AND NOT is_answer",
    }
    link_errors = F.array(
        *[
            F.when(F.expr(condition), name)
            for name, condition in error_conditions.items()
        ]
    )
    # Calls in a dependency cycle have no topological level and keep their original turn.
    sort_key_sql = """IF(is_call OR is_answer,
        struct(coalesce(due, call.turn) AS due, zeroifnull(level) AS level, call AS place,
               is_answer),
        struct(turn AS due, 0L AS level, place, is_answer))"""
    annotated_df = linked_df.select(
        *("entry", "conv_id", "turn", "kind", "call_id"),
        F.sort_array(F.concat("problems", F.array_compact(link_errors))).alias(
            "problems"
        ),
        F.expr(sort_key_sql).alias("slot"),
    )
    result_df = _with_positions(annotated_df).join(
        exploded_df.select("entry", "json"), "entry"
    )
    return result_df.select(
        "conv_id", "position", "turn", "kind", "call_id", "problems", "json"
    )


def _explode_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per message and per tool call, with ``place`` as its sort key in the log."""
    fingerprint = F.unhex(F.md5(F.to_json(F.struct(*_MESSAGE_COLUMNS)))).alias(
        "fingerprint"
    )
    call_sql = "struct(c.id AS id, c.name AS name, c.arguments AS arguments)"
    calls_sql = f"transform(array_compact(tool_calls), c -> {call_sql})"
    exploded_df = messages.select(*_MESSAGE_COLUMNS, fingerprint).selectExpr(
        "*",
        f"posexplode(array_prepend(coalesce({calls_sql}, array()), NULL)) AS (index, made)",
    )
    exploded_df = exploded_df.selectExpr(
        "*",
        "IF(index > 0, 'call', IF(role = 'tool', 'result', 'message')) AS kind",
        "CASE WHEN index > 0 THEN made.id WHEN role = 'tool' THEN tool_call_id END AS call_id",
        "try_parse_json(made.arguments) AS arguments",
    )
    quoted_refs = F.regexp_extract_all(
        F.to_json("arguments"), F.lit(_REFERENCE_PATTERN)
    )
    dependencies = F.transform(
        quoted_refs, lambda ref: _call_key(F.parse_json(ref).cast("string"))
    )
    canonical_json_sql = """to_json(struct(
        arguments,
        IF(kind = 'call', NULL, text) AS content,
        call_id AS id,
        made.name AS name,
        IF(arguments IS NULL, made.arguments, NULL) AS raw_arguments,
        IF(kind = 'message', role, NULL) AS role,
        kind AS type), map('ignoreNullFields', 'true'))"""
    return exploded_df.select(
        *("conv_id", "turn", "kind", "call_id"),
        _call_key(F.col("call_id")).alias("link"),
        F.struct("turn", "fingerprint", "index").alias("place"),
        F.coalesce(dependencies, F.array()).alias("needs"),
        _validate_arguments(tools).alias("problems"),
        F.expr(canonical_json_sql).alias("json"),
    )


def _call_key(call_id: Column) -> Column:
    """Build a join key from the nullable conversation ID and the call ID."""
    return F.concat(F.to_json(F.array("conv_id")), call_id)


def _validate_arguments(tools: Mapping[str, Mapping]) -> Column:
    arguments = F.col("arguments")
    problems = F.when(F.col("kind") != "call", F.array())
    problems = problems.when(arguments.isNull(), F.array(F.lit("malformed_arguments")))
    for name, schema in tools.items():
        violations = find_violations(arguments, schema, exempt=_is_reference)
        problems = problems.when(F.col("made.name") == name, violations)
    return problems.otherwise(F.array(F.lit("unknown_tool")))


def _is_reference(value: Column) -> Column:
    return F.to_json(value).rlike(f"^{_REFERENCE_PATTERN}$")


def _match_calls_to_results(entries_df: DataFrame) -> DataFrame:
    """Return the ``place`` of the first call and result, and the topological order, per call ID."""
    keyed_df = entries_df.where("link IS NOT NULL")
    calls_df = written(
        keyed_df.where("kind = 'call'")
        .groupBy("link")
        .agg(F.min("place").alias("call"), F.min_by("needs", "place").alias("needs"))
    )
    results_df = (
        keyed_df.where("kind = 'result'")
        .groupBy("link")
        .agg(F.min("place").alias("result"))
    )
    levels_df = topological_levels(
        calls_df.selectExpr("link AS node", "needs", "call.turn AS due")
    )
    return (
        calls_df.drop("needs")
        .join(results_df.hint("shuffle_hash"), "link", "left")
        .join(
            levels_df.withColumnRenamed("node", "link").hint("shuffle_hash"),
            "link",
            "left",
        )
    )


def _with_positions(entries_df: DataFrame) -> DataFrame:
    # Wrap the ID in an array to make the join null-safe.
    keyed_df = entries_df.withColumn("conversation", F.array("conv_id"))
    numbered_df = with_row_number(keyed_df, ["conv_id", "slot"], "number")
    offsets_df = numbered_df.groupBy("conversation").agg(F.min("number").alias("first"))
    joined_df = salted_lookup(numbered_df, offsets_df, ["conversation"], "number")
    return joined_df.withColumn("position", F.expr("number - first"))
