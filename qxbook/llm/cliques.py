"""Count the edges in a large near-duplicate group without pairwise comparisons.

Take any C shingles as the group's centroid, and suppose a member lacks m of them and has e extra.
Two members have an intersection of at least C - m1 - m2 shingles and a union of at most
C + e1 + e2. All members with 2(m + te) <= (1 - t)C therefore have a pairwise Jaccard similarity of
at least t. The bound holds exactly for any centroid: a poor one only leaves more pairs to compare.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qxbook.scaleout.joins import find_hot_keys, salted_lookup, salted_join
from qxbook.scaleout.scratch import discard, written

# A group's centroid is the set of shingles found in a majority of this many sampled members.
_CENTROID_SAMPLE_SIZE = 7

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_candidate_groups(bucketed_nodes: DataFrame) -> DataFrame:
    """Assign each ``node`` a group (``family``) from its buckets (``crowds``, largest first).

    One group fills a bucket in every tree, but each bucket misses some of its members. Buckets are
    therefore merged by vote: each maps to the bucket that its members most often list first.
    """
    largest_bucket = F.col("crowds")[0]
    votes = bucketed_nodes.select(
        F.explode("crowds").alias("crowd"), largest_bucket.alias("family")
    )
    top_group = F.max(F.struct("count", "family"))["family"].alias("family")
    bucket_groups = (
        votes.groupBy("crowd", "family").count().groupBy("crowd").agg(top_group)
    )
    primary_buckets = bucketed_nodes.select("node", largest_bucket.alias("crowd"))
    return salted_lookup(primary_buckets, bucket_groups, ["crowd"], "node").drop(
        "crowd"
    )


def find_clique_edges(
    members: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Find the members that are close enough to their group's centroid to form a clique.

    Expects ``node``, ``family``, ``copies`` and ``text`` columns. Returns one row per qualifying
    ``node``, with the smallest node in its clique as ``other`` and the total ``copies`` of the
    remaining clique members as ``links``.
    """
    members = written(members.select("node", "family", "copies", "text"))
    hot_keys = find_hot_keys(members, ["family"])
    with_centroids = salted_join(
        members,
        _compute_centroids(members, shingle_size),
        ["family"],
        "node",
        "inner",
        hot_keys,
    )
    # Materialize before filtering, or Spark would split the text again for every shingle.
    overlaps = written(
        _with_words(with_centroids)
        .withColumn("shingles", _shingles(shingle_size))
        .selectExpr(
            *("node", "family", "copies"),
            "bigint(size(centre)) AS centre",
            "bigint(size(shingles)) AS own",
            "bigint(size(array_intersect(shingles, centre))) AS shared",
        )
    )
    discard(members)
    numerator, denominator = threshold.as_integer_ratio()
    distance = f"{denominator} * (centre - shared) + {numerator} * (own - shared)"
    clique_nodes = overlaps.where(
        f"2 * ({distance}) <= {denominator - numerator} * centre"
    ).distinct()
    cliques = clique_nodes.groupBy("family").agg(
        F.min("node").alias("other"), F.sum("copies").alias("n")
    )
    edges = salted_lookup(clique_nodes, cliques, ["family"], "node", hot_keys)
    return written(edges.selectExpr("node", "other", "n - copies AS links"))


def _compute_centroids(members: DataFrame, shingle_size: int) -> DataFrame:
    node_hash = F.xxhash64("node")
    sample_buckets = members.groupBy(
        "family", F.pmod(node_hash, F.lit(_CENTROID_SAMPLE_SIZE))
    )
    sampled_nodes = written(
        sample_buckets.agg(F.min_by("node", node_hash).alias("node")).select("node")
    )
    return (
        _with_words(
            members.join(sampled_nodes, "node", "left_semi").dropDuplicates(["node"])
        )
        .select("family", F.explode(_shingles(shingle_size)).alias("shingle"))
        .groupBy("family", "shingle")
        .count()
        .where(2 * F.col("count") > _CENTROID_SAMPLE_SIZE)
        .groupBy("family")
        .agg(F.collect_list("shingle").alias("centre"))
    )


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn("words", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0))


def _shingles(shingle_size: int) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - shingle_size + 1, F.lit(1))
    )
    return F.array_distinct(
        F.transform(
            starts,
            lambda start: F.array_join(F.slice("words", start, shingle_size), " "),
        )
    )
