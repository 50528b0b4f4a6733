"""Candidate pair generation with a MinHash LSH forest.

A signature has one path of eight one-byte labels per tree. Each tree is stored as its sorted paths,
each with the length of the longest prefix it shares with an adjacent path, so a trie node is a
contiguous range of rows. See Bawa, Condie and Ganesan, "LSH forest: self-tuning indexes for
similarity search" (2005).

Pairs are never materialized as rows. The signatures under a trie node are compared in tiles of
bounded size. Only sets with candidates are emitted, each with a bitmap of its candidates, in
bundles small enough for their texts to fit in memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from qxbook.llm.texts import Batches, run_bounds, rebatch_by_key
from qxbook.scaleout.joins import find_hot_keys, salted_join
from qxbook.scaleout.scratch import discard, written, materialize_and_count

DEPTH = 8

# Maximum false negative rate of the full-signature filter for a pair at the threshold.
_SCREENING_MISS_RATE = 1e-12
# Less plausible candidates are still verified, but are down-weighted when choosing a search depth.
_PLAUSIBILITY_THRESHOLD = 0.05
# A set in two neighbourhoods links them, so all neighbourhoods of a hot bucket become connected.
_NEIGHBOURHOODS_PER_SET = 2

_BRANCH_KEYS = ("tree", "depth", "prefix")

_CANDIDATE_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("tile", "bundle", "place", "node")}
    | {"partners": pa.binary(), "doubt": pa.float64()}
)


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest settings: the similarity threshold, the target recall and the size limits.

    ``recall`` is the required probability that a set finds all of its links (similar sets).

    The size limits bound per-task memory and do not affect results. Half a tile holds about
    ``tile_sets`` signatures, half a bundle ``bundle_sets`` texts or ``bundle_shingles`` shingles,
    and a neighbourhood about ``circle_sets`` sets.
    """

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32
    tile_sets: int = 2048
    bundle_sets: int = 256
    bundle_shingles: int = 1 << 19
    circle_sets: int = 64

    def exact_threshold(self) -> Fraction:
        """Return the threshold as a fraction with terms small enough to multiply by set sizes."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def miss(self, similarity: np.ndarray | float, depth: int) -> np.ndarray | float:
        """Return the probability that two sets share no prefix of length ``depth`` in any tree."""
        return (1 - similarity**depth) ** self.trees

    def depth_for(self, links: float) -> int:
        """Return the maximum depth that finds all ``links`` at the threshold with target recall."""
        valid_depths = (
            d
            for d in range(DEPTH, 0, -1)
            if links * self.miss(self.threshold, d) <= 1 - self.recall
        )
        if depth := next(valid_depths, None):
            return depth
        raise ValueError("this threshold and recall need more trees")

    def plausibility(self) -> np.ndarray:
        """Return the binomial CDF of the number of matching labels for a pair at the threshold."""
        n, p = self.trees * DEPTH, self.threshold
        return np.cumsum(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def doubts(self) -> np.ndarray:
        """Return miss-risk weights by matching label count, relative to a link at the threshold."""
        depth = self.depth_for(1)
        plausibility = self.plausibility()
        similarity = np.linspace(0, 1, len(plausibility)).clip(self.threshold)
        relative_risk = self.miss(similarity, depth) / (
            self.miss(self.threshold, depth) or 1
        )
        return relative_risk * np.minimum(plausibility / _PLAUSIBILITY_THRESHOLD, 1)


@dataclass(frozen=True)
class Tries:
    """The forest index: all ``leaves`` sharing at least ``least_depth`` labels with another."""

    forest: ForestConfig
    signatures: DataFrame
    leaves: DataFrame
    least_depth: int


def build_tries(signatures: DataFrame, num_sets: int, forest: ForestConfig) -> Tries:
    """Build the prefix trees from ``num_sets`` rows of ``node``, ``size`` and ``paths``."""
    min_depth = forest.depth_for(max(num_sets, 1))
    leaves = written(_sorted_tries(signatures).where(F.col("shared") >= min_depth))
    return Tries(forest, signatures, leaves, min_depth)


def find_candidates(tries: Tries, components_df: DataFrame | None = None) -> DataFrame:
    """Find candidate pairs for all sets. This discards the leaves, so ``tries`` cannot be reused.

    Returns ``tile``, ``bundle``, the position in the bundle (``place``), the ``node`` at that
    position, and a bitmap of its candidates' positions (``partners``). Each pair is marked once, in
    the first tree in which it collides.

    The first pass uses the longest prefix that finds a single link at the threshold with the target
    recall. A set with candidates near the threshold may have missed similar ones, so its prefix is
    shortened in all trees until it would find them all with the target recall. That prefix length
    is its ``reach``. Most sets keep the initial length, while those in large near-duplicate
    clusters shorten it by a few labels. A second pass then searches all these lengths at once.

    ``components_df`` maps each ``node`` already known to be connected to others to its
    ``component``. Pairs within a component are skipped at no cost.
    """
    forest = tries.forest
    signatures = tries.signatures
    leaves = tries.leaves
    initial_depth = forest.depth_for(1)
    min_depth = tries.least_depth
    level_df = leaves.selectExpr(
        "*", f"{initial_depth} AS depth", f"{initial_depth} AS reach", "node AS child"
    )
    first_pass_df = written(
        _screened(
            _build_tiles(level_df, forest, components_df).join(signatures, "node"),
            forest,
        )
    )
    links = 1 + F.sum("doubt")
    valid_depths = [
        F.when(links * forest.miss(forest.threshold, depth) <= 1 - forest.recall, depth)
        for depth in range(initial_depth, min_depth, -1)
    ]
    search_depths_df = first_pass_df.groupBy("node").agg(
        F.coalesce(*valid_depths, F.lit(min_depth)).alias("reach")
    )
    level_df = written(
        _find_reachable_leaves(
            leaves,
            written(search_depths_df.where(F.col("reach") < initial_depth)),
            initial_depth,
        )
    )
    tiles = _build_tiles(level_df, forest, components_df).join(signatures, "node")
    second_pass_df = written(_screened(tiles, forest, done=initial_depth))
    discard(leaves, level_df)
    return first_pass_df.union(second_pass_df).drop("doubt")


def crowded_sets(tries: Tries) -> DataFrame | None:
    """Return each ``node`` in a hot bucket, with its hot buckets (``crowds``), largest first.

    A bucket holds the sets that share a prefix at the initial search depth, and is hot if it is too
    large for one tile. Returns None if there are no hot buckets.
    """
    depth = tries.forest.depth_for(1)
    level_df = tries.leaves.where(F.col("shared") >= depth).select(
        "node", F.xxhash64("tree", _prefix(depth)).alias("crowd")
    )
    bucket_sizes_df = level_df.groupBy("crowd").count()
    hot_buckets_df, num_hot_buckets = materialize_and_count(
        bucket_sizes_df.where(F.col("count") > tries.forest.tile_sets)
    )
    if not num_hot_buckets:
        return None
    hot_keys = find_hot_keys(hot_buckets_df, ["crowd"], counted="count")
    members_df = salted_join(
        level_df, hot_buckets_df, ["crowd"], "node", "inner", hot_keys
    )
    # The collected list is bounded: a set is in at most one hot bucket per tree.
    ranked_buckets = F.sort_array(F.collect_list(F.struct("count", "crowd")), asc=False)
    return written(
        members_df.groupBy("node").agg(ranked_buckets["crowd"].alias("crowds"))
    )


def find_neighbourhood_candidates(tries: Tries, hot_sets_df: DataFrame) -> DataFrame:
    """Find a linear number of candidates that connect the near-duplicates in ``crowded_sets``.

    Each set is compared with a small neighbourhood in each of its largest hot buckets. The result
    has the same schema as ``find_candidates``, but may mark a pair twice.
    """
    memberships_df = hot_sets_df.selectExpr(
        "node", f"explode(slice(crowds, 1, {_NEIGHBOURHOODS_PER_SET})) AS crowd"
    )
    num_neighbourhoods = F.ceil(F.count("*") / tries.forest.circle_sets).alias(
        "circles"
    )
    members_df = salted_join(
        memberships_df,
        memberships_df.groupBy("crowd").agg(num_neighbourhoods),
        ["crowd"],
        "node",
        "inner",
    )
    # Every pair collides at the root of the first tree, so none is attributed to another tree.
    tiles = members_df.selectExpr(
        "xxhash64(crowd, pmod(xxhash64(crowd, node), circles)) AS tile",
        *(
            "0 AS side",
            "0 AS reach",
            "0 AS tree",
            "node AS child",
            "node AS component",
            "node",
        ),
    )
    return written(
        _screened(tiles.join(tries.signatures, "node"), tries.forest).drop("doubt")
    )


def _sorted_tries(signatures: DataFrame) -> DataFrame:
    def add_shared_prefix_lengths(batches: Batches) -> Batches:
        for batch in batches:
            paths = batch["path"].to_numpy()
            path_xor = (paths[1:] ^ paths[:-1]).view(np.uint64)
            prefix_lengths = sum(
                path_xor >> 8 * shift_bytes == 0 for shift_bytes in range(DEPTH)
            )
            # Adjacent rows outside the batch are unavailable, so assume that they match in full.
            prefix_lengths = np.concatenate([[DEPTH], prefix_lengths, [DEPTH]])
            yield batch.append_column(
                "shared", np.maximum(prefix_lengths[:-1], prefix_lengths[1:])
            )

    leaves = signatures.select(F.posexplode("paths").alias("tree", "path"), "node")
    sorted_df = leaves.repartitionByRange("tree", "path", "node").sortWithinPartitions(
        "tree", "path"
    )
    return sorted_df.mapInArrow(
        add_shared_prefix_lengths, "tree int, path long, node long, shared long"
    )


def _prefix(depth: int | str) -> Column:
    return F.expr(f"shiftright(path, 8 * ({DEPTH} - {depth}))")


def _find_reachable_leaves(
    leaves: DataFrame, search_depths_df: DataFrame, start: int
) -> DataFrame:
    """Return the leaves in the subtrees searched by the sets in ``search_depths_df``.

    Each leaf appears once, with ``depth`` set to the minimum ``reach`` in its subtree.
    """
    min_depth = search_depths_df.agg(F.min("reach")).first()[0] or start
    subtree_keys = ["tree", "stem"]
    eligible_df = leaves.where(F.col("shared") >= min_depth).withColumn(
        "stem", _prefix(min_depth)
    )
    hot_keys = find_hot_keys(eligible_df, subtree_keys)
    eligible_df = eligible_df.join(search_depths_df, "node", "left")
    subtrees_df = (
        eligible_df.where("reach IS NOT NULL")
        .groupBy(*subtree_keys)
        .agg(F.min("reach").alias("depth"))
    )
    reachable_df = salted_join(
        eligible_df, subtrees_df, subtree_keys, "node", "inner", hot_keys
    )
    return reachable_df.withColumn("child", _prefix(start))


def _build_tiles(
    level_df: DataFrame, forest: ForestConfig, components_df: DataFrame | None
) -> DataFrame:
    """Split each trie node's leaves into chunks, and pair each active chunk with every chunk.

    Each leaf has the ``depth`` of its trie node, a ``reach`` if it is active (searching), and a
    ``child`` shared with the leaves it has already been compared with. Within a tile, leaves on
    different sides are compared, and leaves on side 0 are also compared with each other.
    """
    level_df = level_df.where("shared >= depth").withColumns(
        {"prefix": _prefix("depth"), "searches": F.col("reach").isNotNull()}
    )
    if components_df is None:
        level_df = level_df.withColumn("component", F.col("node"))
    else:
        level_df = written(_with_components(level_df, components_df))
    branches_df = level_df.groupBy(*_BRANCH_KEYS).agg(
        F.expr("min(child) != max(child) AS forks"),
        F.expr(f"ceil(count_if(searches) / {forest.tile_sets}) AS active"),
        F.expr(f"ceil(count_if(NOT searches) / {forest.tile_sets}) AS idle"),
    )
    own_chunk = (
        "IF(searches, 0, active) + pmod(xxhash64(node), IF(searches, active, idle))"
    )
    # An active chunk's self-comparison shares the tile that pairs it with the last idle chunk.
    num_tiles = "active + IF(searches, greatest(idle - 1, 0), 0)"
    other_chunk = "IF(met = own AND idle > 0, active + idle - 1, met)"
    return (
        salted_join(
            level_df,
            branches_df.where("forks AND active > 0"),
            _BRANCH_KEYS,
            "node",
            "inner",
        )
        .selectExpr(
            "*", f"{own_chunk} AS own", f"explode(sequence(0, {num_tiles} - 1)) AS met"
        )
        .selectExpr(
            f"xxhash64(tree, depth, prefix, least(own, {other_chunk}), greatest(own, {other_chunk})) AS tile",
            "int(sign(own - met)) AS side",
            f"coalesce(reach, {DEPTH}) AS reach",
            *("tree", "child", "component", "node"),
        )
    )


def _with_components(level_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each leaf's ``component``, and avoid comparisons within a large component.

    Under each trie node, the component with the most active leaves becomes idle and all other
    leaves become active, provided that this reduces the number of active leaves.
    """
    hot_keys = find_hot_keys(level_df, _BRANCH_KEYS)
    level_df = level_df.join(components_df, "node", "left")
    most_active = (
        "max(struct(active, idle, component)) FILTER (WHERE component IS NOT NULL)"
    )
    idle_components_df = (
        level_df.groupBy(*_BRANCH_KEYS, "component")
        .agg(
            F.expr("count_if(searches) AS active"),
            F.expr("count_if(NOT searches) AS idle"),
        )
        .groupBy(*_BRANCH_KEYS)
        .agg(F.expr(f"{most_active} AS busiest"), F.expr("sum(idle) AS all_idle"))
        .where("busiest.active > all_idle - busiest.idle")
        .selectExpr(*_BRANCH_KEYS, "busiest.component AS resting")
    )
    is_active = F.expr("IF(resting IS NULL, searches, NOT component <=> resting)")
    return (
        salted_join(
            level_df, idle_components_df, _BRANCH_KEYS, "node", "left", hot_keys
        )
        .withColumns(
            {"searches": is_active, "component": F.coalesce("component", "node")}
        )
        .drop("resting")
    )


def _screened(
    tiles: DataFrame, forest: ForestConfig, done: int | None = None
) -> DataFrame:
    """Return each tile's candidate bundles, excluding pairs sharing a prefix of length ``done``."""

    def screen_tiles(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "tile"):
            candidate_mask, candidate_rows, miss_risk = _mark_candidates(
                batch, forest, done
            )
            tile, node, size = (
                batch[name].to_numpy() for name in ("tile", "node", "size")
            )
            load = np.maximum(size / forest.bundle_shingles, 1 / forest.bundle_sets)
            records = []
            for bundle_index, (rows, adjacency) in enumerate(
                _split_into_bundles(tile, load, candidate_mask, candidate_rows)
            ):
                for position, (row, bitmap) in enumerate(
                    zip(rows, np.packbits(adjacency, axis=1))
                ):
                    bundle_id = 2 * bundle_index + bool(done)
                    records.append(
                        (
                            tile[row],
                            bundle_id,
                            position,
                            node[row],
                            bytes(bitmap),
                            miss_risk[row],
                        )
                    )
                miss_risk[rows] = 0
            if records:
                yield pa.record_batch(list(zip(*records)), _CANDIDATE_SCHEMA)

    partitioned_df = tiles.repartition("tile").sortWithinPartitions(
        "tile", "side", "node"
    )
    return partitioned_df.mapInArrow(screen_tiles, from_arrow_schema(_CANDIDATE_SCHEMA))


def _mark_candidates(
    batch: pa.RecordBatch, forest: ForestConfig, done: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare each row with the rows at offsets 1, 2, ..., vectorized over the batch's tiles.

    Returns a candidate mask indexed by row and offset, the rows that are in any candidate pair, and
    each row's total miss-risk weight, measured in equivalent links at the threshold.
    """
    tile, side, tree, size = (
        batch[name].to_numpy() for name in ("tile", "side", "tree", "size")
    )
    child = batch["child"].to_numpy()
    component = batch["component"].to_numpy()
    search_depth = batch["reach"].to_numpy().astype(np.uint64)
    paths = batch["paths"].flatten().to_numpy().reshape(len(batch), -1).view(np.uint64)
    candidate_mask = np.zeros((len(batch), np.diff(run_bounds(tile)).max()), bool)
    has_candidate = np.zeros(len(batch), bool)
    miss_risk = np.zeros(len(batch))
    rows = np.arange(len(batch))
    plausibility = forest.plausibility()
    weights = forest.doubts()
    for offset in count(1):
        rows = rows[rows + offset < len(batch)]
        rows = rows[tile[rows + offset] == tile[rows]]
        if not len(rows):
            return candidate_mask, np.flatnonzero(has_candidate), miss_risk
        # Size filter: Jaccard similarity is at most the smaller set size divided by the larger.
        sizes = size[rows], size[rows + offset]
        sizes_compatible = np.minimum(*sizes) + 1 > forest.threshold * np.maximum(
            *sizes
        )
        sides_compatible = (side[rows] != side[rows + offset]) | (side[rows] == 0)
        is_new_pair = (child[rows] != child[rows + offset]) & (
            component[rows] != component[rows + offset]
        )
        left = rows[sizes_compatible & sides_compatible & is_new_pair]
        path_xor = paths[left] ^ paths[left + offset]
        depth = np.minimum(search_depth[left], search_depth[left + offset])
        collisions = path_xor >> 8 * (DEPTH - depth[:, None]) == 0
        is_first_collision = collisions.any(axis=1) & (
            collisions.argmax(axis=1) == tree[left]
        )
        left = left[is_first_collision]
        path_xor = path_xor[is_first_collision]
        num_matching_labels = np.count_nonzero(path_xor.view(np.uint8) == 0, axis=1)
        is_candidate = plausibility[num_matching_labels] > _SCREENING_MISS_RATE
        if done:
            is_candidate &= (path_xor >> 8 * (DEPTH - done) != 0).all(axis=1)
        left = left[is_candidate]
        weight = weights[num_matching_labels[is_candidate]]
        candidate_mask[left, offset] = True
        for endpoints in (left, left + offset):
            has_candidate[endpoints] = True
            miss_risk[endpoints] += weight


def _split_into_bundles(
    tile: np.ndarray,
    load: np.ndarray,
    candidate_mask: np.ndarray,
    candidate_rows: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each bundle's row indices and the adjacency matrix of its candidate pairs."""
    for start, end in pairwise(run_bounds(tile[candidate_rows])):
        tile_rows = candidate_rows[start:end]
        chunk_ids = (np.cumsum(load[tile_rows]) - load[tile_rows]).astype(np.int64)
        chunks = np.split(tile_rows, run_bounds(chunk_ids)[1:-1])
        for left, right in combinations_with_replacement(chunks, 2):
            rows = left if left is right else np.concatenate([left, right])
            adjacency = np.zeros((len(rows), len(rows)), bool)
            offsets = np.maximum(right - left[:, None], 0)
            adjacency[: len(left), -len(right) :] = candidate_mask[
                left[:, None], offsets
            ]
            has_candidate = adjacency.any(axis=0) | adjacency.any(axis=1)
            yield rows[has_candidate], adjacency[has_candidate][:, has_candidate]
