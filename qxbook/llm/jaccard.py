"""Near-duplicate clustering using a Jaccard similarity self-join on word shingles."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qxbook.llm.cliques import find_clique_edges, assign_candidate_groups
from qxbook.llm.lsh_forest import (
    DEPTH,
    ForestConfig,
    find_neighbourhood_candidates,
    crowded_sets,
    find_candidates,
    build_tries,
)
from qxbook.llm.selection import filter_by_row_key, row_key
from qxbook.llm.shingles import shingle_bitsets, compute_minhash_sketches
from qxbook.llm.texts import (
    Batches,
    to_byte_buffer,
    run_bounds,
    slice_batches,
    rebatch_by_key,
    clean_text,
)
from qxbook.numerics.graphs import connected_component_labels
from qxbook.scaleout.components import connected_components
from qxbook.scaleout.joins import find_hot_keys, salted_lookup, salted_join
from qxbook.scaleout.scratch import written, materialize_and_count

SHINGLE_WORDS = 5


def cluster_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Cluster rows whose ``width``-word shingle sets meet the LSH forest's Jaccard threshold.

    Returns ``doc_id``, ``n_links`` (the number of other rows it matches), ``class_id`` (the
    smallest id in its connected component) and ``class_size`` (the component's row count).

    Identical shingle sets are searched once, so exact duplicates cost linear time. Every candidate
    pair is verified against the actual words, so there are no false positives, and the number of
    matches per row is never capped. In a large near-duplicate group, members close to the centre
    are proved to form a clique with one comparison each. Only the remaining pairs are compared,
    distributed across tasks that emit just counts and spanning edges.

    Null text is treated as empty. A text shorter than ``width`` words matches only texts with the
    same words. Each row is a separate document even if its id is null or duplicated, and null ids
    sort last. Empty input gives empty output.
    """
    corpus = _Corpus(docs, width, forest)
    if (dense_sets := crowded_sets(corpus.tries)) is None:
        links = corpus.verify(find_candidates(corpus.tries))
    else:
        clique_edges = find_clique_edges(
            corpus.with_texts(assign_candidate_groups(dense_sets)),
            width,
            forest.exact_threshold(),
        )
        cliques = clique_edges.selectExpr("node", "other AS component")
        links = corpus.verify(find_candidates(corpus.tries, cliques)).unionByName(
            clique_edges
        )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = written(
        corpus.members(_spanning_edges(links))
        .join(degrees, "node", "left")
        .selectExpr(
            "digest",
            "low",
            "copies",
            "component",
            "zeroifnull(links) + copies - 1 AS n_links",
        )
    )
    cluster_stats = members.groupBy("component").agg(
        F.min("low").alias("class_id"), F.sum("copies").alias("class_size")
    )
    clusters = salted_lookup(members, cluster_stats, ["component"], "digest")
    clustered_rows = salted_lookup(
        corpus.rows.select("doc_id", "digest", "node"), clusters, ["digest"], "node"
    )
    return clustered_rows.select("doc_id", "class_id", "n_links", "class_size")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return the full row with the smallest id from each ``cluster_near_duplicates`` cluster.

    Links are not counted, so even a loose near-duplicate group needs no all-pairs comparison.
    Small neighbourhoods within the group are verified first, which connects its members in linear
    time. The search then compares only sets that are not yet connected. Edge cases are handled as
    in ``cluster_near_duplicates``, and only one copy of a duplicate row is kept.
    """
    corpus = _Corpus(docs, width, forest)
    if (dense_sets := crowded_sets(corpus.tries)) is None:
        links = _spanning_edges(corpus.verify(find_candidates(corpus.tries)))
    else:
        neighbourhood_links = corpus.verify(
            find_neighbourhood_candidates(corpus.tries, dense_sets)
        )
        components = written(connected_components(_spanning_edges(neighbourhood_links)))
        cross_links = _spanning_edges(
            corpus.verify(find_candidates(corpus.tries, components))
        )
        links = cross_links.union(
            _spanning_edges(components.withColumnRenamed("component", "other"))
        )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row_key")
    first_per_set = corpus.rows.groupBy("digest").agg(F.min(sort_key).alias("first"))
    clusters = corpus.members(links).join(first_per_set, "digest").groupBy("component")
    return filter_by_row_key(
        docs, clusters.agg(F.min("first")["row_key"].alias("row_key"))
    )


class _Corpus:
    """Document ``rows`` with MinHash signatures, their distinct shingle ``sets`` and LSH ``tries``."""

    def __init__(self, docs: DataFrame, width: int, forest: ForestConfig) -> None:
        self._width = width
        self._threshold = forest.exact_threshold()
        self._texts = docs.select(
            row_key(), clean_text(), F.spark_partition_id().alias("origin")
        )
        row_signatures = _compute_signatures(docs, width, forest)
        self.rows = written(
            row_signatures.withColumn("node", F.monotonically_increasing_id())
        )
        self.sets, set_count = materialize_and_count(
            self.rows.groupBy("digest").agg(
                F.min("node").alias("node"),
                F.min("doc_id").alias("low"),
                F.count("*").alias("copies"),
            )
        )
        self._distinct = self.rows.join(self.sets.select("node", "copies"), "node")
        self._repeated = find_hot_keys(self.rows, ["row_key"])
        set_signatures = written(self._distinct.select("node", "size", "paths"))
        self.tries = build_tries(set_signatures, set_count, forest)

    def with_texts(self, nodes: DataFrame) -> DataFrame:
        """Join ``copies`` and ``text`` onto each ``node``; duplicate input rows fan out the join."""
        keyed_nodes = nodes.join(
            self._distinct.select("node", "copies", "row_key"), "node"
        )
        return salted_join(
            self._texts, keyed_nodes, ["row_key"], "origin", "inner", self._repeated
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Join texts onto the candidate bundles and verify each pair's exact Jaccard similarity."""
        return written(
            _verified(self.with_texts(candidates), self._width, self._threshold)
        )

    def members(self, links: DataFrame) -> DataFrame:
        """Label each shingle set with its connected ``component`` in the ``links`` graph."""
        labelled = self.sets.join(connected_components(links), "node", "left")
        return labelled.withColumn("component", F.coalesce("component", "node"))


def _spanning_edges(links: DataFrame) -> DataFrame:
    return links.where("node != other").select("node", "other")


def _compute_signatures(docs: DataFrame, width: int, forest: ForestConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            digests, sizes, labels = compute_minhash_sketches(
                batch["text"], width, forest.trees * DEPTH
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * forest.trees
            paths = pa.ListArray.from_arrays(offsets, labels.view(np.int64).ravel())
            columns = [batch["doc_id"], batch["row_key"], digests, sizes, paths]
            yield pa.record_batch(
                columns, ["doc_id", "row_key", "digest", "size", "paths"]
            )

    return docs.select(
        F.col("doc_id").cast("long"), row_key(), clean_text()
    ).mapInArrow(
        sketch_batches,
        "doc_id long, row_key array<long>, digest binary, size long, paths array<long>",
    )


def _verified(bundles: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Return each matched ``node`` per bundle, its ``links`` count and its component's first node."""

    def verify_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "run"):
            spans = pairwise(run_bounds(batch["run"].to_numpy()))
            results = [
                _verify_candidates(batch.slice(start, end - start), width, least)
                for start, end in spans
            ]
            yield pa.record_batch(
                list(np.concatenate(results, axis=1)), ["node", "other", "links"]
            )

    bundle_keys = ["tile", "bundle"]
    return (
        bundles.select(*bundle_keys, "place", "node", "copies", "partners", "text")
        # Duplicate input rows match more than once in the text join.
        .dropDuplicates([*bundle_keys, "place"])
        .repartition(*bundle_keys)
        .sortWithinPartitions(*bundle_keys, "place")
        .withColumn("run", F.xxhash64(*bundle_keys))
        .mapInArrow(verify_batches, "node long, other long, links long")
    )


def _verify_candidates(
    bundle: pa.RecordBatch, width: int, least: Fraction
) -> np.ndarray:
    bitsets = shingle_bitsets(bundle["text"], width)
    sizes = np.array([bitset.bit_count() for bitset in bitsets])
    nodes = bundle["node"].to_numpy()
    copies = bundle["copies"].to_numpy()
    bitmaps = to_byte_buffer(bundle["partners"])[0].reshape(len(bundle), -1)
    left, right = np.nonzero(np.unpackbits(bitmaps, axis=1))
    pairs = zip(left.tolist(), right.tolist())
    overlap = np.array([(bitsets[a] & bitsets[b]).bit_count() for a, b in pairs])
    is_match = overlap * least.denominator >= least.numerator * (
        sizes[left] + sizes[right] - overlap
    )
    left, right = left[is_match], right[is_match]
    degrees = np.zeros(len(bundle), np.int64)
    np.add.at(degrees, left, copies[right])
    np.add.at(degrees, right, copies[left])
    return np.stack(
        [nodes, nodes[connected_component_labels(len(bundle), left, right)], degrees]
    )[:, degrees > 0]
