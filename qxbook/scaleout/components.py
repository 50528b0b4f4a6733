"""Connected components by iterative graph contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qxbook.numerics.graphs import connected_component_labels
from qxbook.scaleout.joins import find_hot_keys, salted_lookup
from qxbook.scaleout.scratch import discard, written, materialize_and_count


def connected_components(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Label each endpoint of the ``(node, other)`` edges with a representative ``component`` node.

    Each iteration repartitions the edges round-robin and computes local components within each
    partition. Every node then merges into the node with the lowest hash across its local
    components, using a new seed per iteration. A constant fraction of the nodes is eliminated each
    time, so even a path graph needs only O(log n) iterations, each smaller than the last. All joins
    are salted to handle skew from high-degree nodes and giant components.
    """
    edges, edge_count = materialize_and_count(edges.select("node", "other"))
    merge_maps: list[DataFrame] = []
    while not merge_maps or edge_count:
        partitioned_edges = edges.repartition(
            max(1, math.ceil(edge_count / links_per_task))
        )
        merge_maps.append(
            written(_choose_merge_targets(partitioned_edges, seed=len(merge_maps)))
        )
        previous_edges, (edges, edge_count) = edges, materialize_and_count(
            _contract_edges(edges, merge_maps[-1])
        )
        discard(previous_edges)
    discard(edges)
    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = salted_lookup(
            merge_map, final_labels, ["component"], "node"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            endpoints, ranks = (
                pa.concat_arrays(
                    [batch[column] for column in columns for batch in partition_batches]
                )
                for columns in (("node", "other"), ("node_rank", "other_rank"))
            )
            sort_order = np.argsort(ranks.to_numpy())
            encoded = endpoints.take(sort_order).dictionary_encode()
            node_indices = np.empty_like(sort_order)
            node_indices[sort_order] = encoded.indices.to_numpy()
            nodes = encoded.dictionary
            roots = connected_component_labels(len(nodes), *np.split(node_indices, 2))
            yield pa.record_batch({"node": nodes, "other": nodes.take(roots)})

    ranked_edges = edges.selectExpr(
        "*",
        f"xxhash64({seed}, node) AS node_rank",
        f"xxhash64({seed}, other) AS other_rank",
    )
    candidates = ranked_edges.mapInArrow(find_local_components, edges.schema).groupBy(
        "node"
    )
    return candidates.agg(
        F.expr(f"min_by(other, xxhash64({seed}, other)) AS component")
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(
        edges.selectExpr("explode(array(node, other)) AS node"), ["node"]
    )
    other_map = merge_map.selectExpr("node AS other", "component AS other_component")
    labelled_edges = salted_lookup(
        salted_lookup(edges, merge_map, ["node"], "other", hot_keys),
        other_map,
        ["other"],
        "node",
        hot_keys,
    )
    return (
        labelled_edges.where("component != other_component")
        .selectExpr(
            "least(component, other_component) AS node",
            "greatest(component, other_component) AS other",
        )
        .distinct()
    )
