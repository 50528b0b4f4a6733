"""Compute topological levels of a dependency graph of any size using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qxbook.frames import union_all
from qxbook.scaleout.joins import salted_lookup
from qxbook.scaleout.scratch import materialize_and_count

_UNRESOLVED_CONDITION = "size(waits) > 0"

# Path lengths keep doubling only along cycles; cap them at this value to prevent overflow.
_INFINITY = 1 << 61


def topological_levels(nodes: DataFrame) -> DataFrame:
    """Compute levels for rows of a unique ``node``, its dependencies (``needs``) and ``due`` time.

    Returns ``node``; ``level``, the length of its longest dependency chain; ``due``, the latest due
    time of the node and its transitive dependencies; and ``dangling``, whether a direct dependency
    is unknown and was ignored. Sorting by ``due`` and ``level`` gives a topological order that
    delays a node only when necessary. Nodes in or downstream of a cycle cannot be ordered and are
    dropped.

    As in Kahn's algorithm, each iteration resolves the nodes whose dependencies are all resolved.
    A dependency that itself waits on exactly one node is also bypassed (pointer jumping), so a
    chain takes a logarithmic number of iterations.
    """
    waits_expr = (
        "transform(array_distinct(needs), need -> struct(need, 1L AS gap)) AS waits"
    )
    state, num_unresolved = materialize_and_count(
        nodes.selectExpr("node", "0L AS level", "due", "false AS dangling", waits_expr),
        _UNRESOLVED_CONDITION,
    )
    resolved = [state.where(f"NOT {_UNRESOLVED_CONDITION}")]
    while num_unresolved:
        all_nodes = union_all([*resolved[:-1], state])
        next_state = _advance(
            state.where(_UNRESOLVED_CONDITION), all_nodes, may_bypass=len(resolved) > 1
        )
        state, num_remaining = materialize_and_count(next_state, _UNRESOLVED_CONDITION)
        resolved.append(state.where(f"NOT {_UNRESOLVED_CONDITION}"))
        num_unresolved = num_remaining if num_remaining < num_unresolved else 0
    return union_all(resolved).drop("waits")


def _advance(waiting: DataFrame, known: DataFrame, may_bypass: bool) -> DataFrame:
    """Run one iteration of dependency resolution.

    Bypassing is disabled in the first iteration, which drops unknown dependencies, so that pointer
    jumping never leads to one.
    """
    edges = waiting.selectExpr("node", "level", "due", "dangling", "inline(waits)")
    dependencies = known.selectExpr(
        "node AS need", "level AS need_level", "due AS need_due", "waits AS onward"
    )
    unresolved_edge_expr = f"""CASE
        WHEN {may_bypass} AND size(onward) = 1
            THEN struct(onward[0].need AS need, least(gap + onward[0].gap, {_INFINITY}) AS gap)
        WHEN size(onward) > 0 THEN struct(need, gap)
    END"""
    return (
        salted_lookup(edges, dependencies, ["need"], "node")
        .groupBy("node")
        .agg(
            F.expr(
                f"least(max(greatest(level, need_level + gap)), {_INFINITY}) AS level"
            ),
            F.expr("max(greatest(due, need_due)) AS due"),
            F.expr("bool_or(dangling OR onward IS NULL) AS dangling"),
            F.expr(f"collect_set({unresolved_edge_expr}) AS waits"),
        )
    )
