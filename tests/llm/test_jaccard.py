"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from qxbook.llm import jaccard, lsh_forest, queries
from qxbook.llm.cliques import find_clique_edges
from qxbook.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from qxbook.llm.lsh_forest import ForestConfig
from qxbook.llm.shingles import compute_minhash_sketches
from tests.llm.support import make_documents_df, generate_text, read_sample_rows
from tests.support import collect_dicts, collect_sorted_tuples

SMALL_TASK_CONFIG = ForestConfig(tile_sets=20, bundle_sets=7, circle_sets=6)


def brute_force_clusters(rows):
    """Return each row's document ID, cluster ID, edge count and cluster size."""
    doc_words = [(text or "").encode().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1))} for w in doc_words
    ]
    clusters = [{n} for n in range(len(rows))]
    edge_counts = [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            edge_counts[a] += 1
            edge_counts[b] += 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    member_ids = [
        [rows[n][0] for n in members if rows[n][0] is not None] for members in clusters
    ]
    results = [
        (row[0], min(member_ids[n], default=None), edge_counts[n], len(clusters[n]))
        for n, row in enumerate(rows)
    ]
    return sorted(
        results, key=lambda row: [(value is not None, value) for value in row]
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def test_sample_matches_brute_force(spark, samples):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_sample_rows(samples, "documents")
    ]
    assert collect_sorted_tuples(
        queries.near_copies(spark, str(samples / "sf0.001"))
    ) == brute_force_clusters(rows)


def test_large_cluster_is_tiled_and_searched_at_shorter_prefixes_without_losing_edges(
    spark, as_if_large, monkeypatch
):
    shared_passage = generate_text(2, 90)
    texts = [apply_random_edits(generate_text(1, 150), n, n % 4) for n in range(240)]
    texts += [
        f"{shared_passage} {generate_text(n, 5 + n % 40)}" for n in range(100, 200)
    ]
    texts += [make_numbered_words(8 * n, 8 * n + 100) for n in range(40)]
    rows = list(enumerate(random.Random(1).sample(texts, len(texts))))
    screen_spy = Mock(wraps=lsh_forest._screened)
    monkeypatch.setattr(lsh_forest, "_screened", screen_spy)
    monkeypatch.setattr(lsh_forest, "discard", Mock())
    assert collect_sorted_tuples(
        cluster_near_duplicates(
            make_documents_df(spark, rows), forest=SMALL_TASK_CONFIG
        )
    ) == brute_force_clusters(rows)
    first_pass_df, second_pass_df = (call.args[0] for call in screen_spy.call_args_list)
    assert set(collect_sorted_tuples(first_pass_df, "reach")) == {(5,)} and (
        4,
    ) in collect_sorted_tuples(second_pass_df, "reach")
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                first_pass_df.union(second_pass_df).groupBy("tile").count()
            )
        )
        < 70
    )


def test_drop_near_duplicates_keeps_min_id_per_cluster_in_hot_buckets(
    spark, as_if_large
):
    # Two dense groups connected only by a chain of individual texts, plus an isolated third group.
    texts = [
        f"{make_numbered_words(start, start + 100)} end{n}"
        for start in (0, 40, 60)
        for n in range(70)
    ]
    texts += [make_numbered_words(8 * n, 8 * n + 100) for n in range(1, 5)]
    # A sparse group, plus texts that collide in the same LSH nodes without being near-duplicates.
    texts += [
        apply_random_edits(generate_text(1, 150), n, 1 + n % 5) for n in range(120)
    ]
    texts += [
        f"{generate_text(2, 90)} {generate_text(n, 5 + n % 40)}"
        for n in range(100, 180)
    ]
    rows = list(enumerate(random.Random(1).sample(texts, len(texts))))
    expected_ids = sorted(
        {(cluster_id,) for _, cluster_id, _, _ in brute_force_clusters(rows)}
    )
    assert {144, 70} <= {size for *_, size in brute_force_clusters(rows)}
    assert (
        collect_sorted_tuples(
            drop_near_duplicates(
                make_documents_df(spark, rows), forest=SMALL_TASK_CONFIG
            ),
            "doc_id",
        )
        == expected_ids
    )


def test_comparison_count_is_linear_in_cluster_size(spark, monkeypatch):
    size = 3000
    config = ForestConfig(tile_sets=200, circle_sets=16)
    rows = [(n, f"{make_numbered_words(0, 100)} end{n}") for n in range(1, size)]
    # Add a duplicate row, a text far from the centre that matches all, and one that matches none.
    rows += [
        rows[0],
        (0, make_numbered_words(9, 109)),
        (size, make_numbered_words(25, 125)),
    ]
    docs_df = make_documents_df(spark, rows)
    verify_spy = Mock(wraps=jaccard._verified)
    monkeypatch.setattr(jaccard, "_verified", verify_spy)

    def pop_comparison_count():
        candidate_dfs = [call.args[0] for call in verify_spy.call_args_list]
        bitmap_rows = [
            row for df in candidate_dfs for row in collect_sorted_tuples(df, "partners")
        ]
        verify_spy.reset_mock()
        return sum(
            int.from_bytes(bitmap, "big").bit_count() for (bitmap,) in bitmap_rows
        )

    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df, forest=config), "doc_id"
    ) == [(0,), (size,)]
    assert pop_comparison_count() < 20 * size
    expected_cluster = sorted((doc_id, 0, size, size + 1) for doc_id, _ in rows[:-1])
    assert collect_sorted_tuples(cluster_near_duplicates(docs_df, forest=config)) == [
        *expected_cluster,
        (size, size, 0, 1),
    ]
    assert pop_comparison_count() < 3 * size


def test_clique_excludes_only_members_that_could_fall_below_threshold(spark):
    # The centre has 90 shingles. Two texts with one edit each have a Jaccard similarity of 80/100.
    centre = make_numbered_words(0, 94)
    texts = [centre] * 300 + [centre.replace(f"w{n} ", "edit ") for n in (20, 40, 60)]
    texts[-1] += " more"
    rows = [(n, 1, 2, text) for n, text in enumerate(texts)] + [(999, 2, 1, "")]
    members_df = spark.createDataFrame(
        rows * 2, "node long, family long, copies long, text string"
    )
    assert collect_sorted_tuples(find_clique_edges(members_df, 5, Fraction(4, 5))) == [
        (n, 0, 602) for n in range(302)
    ]


def test_exact_threshold_handles_repeating_decimal():
    assert ForestConfig(threshold=2 / 3).exact_threshold() == Fraction(2, 3)


def test_shorter_prefixes_find_edges_missed_at_initial_depth(spark, monkeypatch):
    rows = [(n, apply_random_edits(generate_text(1, 190), n, 2)) for n in range(120)]
    rows += [
        (n, apply_random_edits(generate_text(1, 190), n, 12)) for n in range(120, 200)
    ]
    config = ForestConfig(trees=12, recall=0.95, tile_sets=25, bundle_sets=9)
    expected = {
        doc_id: edge_count for doc_id, _, edge_count, _ in brute_force_clusters(rows)
    }

    def count_missed_edges_per_doc():
        actual = collect_sorted_tuples(
            cluster_near_duplicates(make_documents_df(spark, rows), forest=config),
            "doc_id",
            "n_links",
        )
        return np.array(
            [expected[doc_id] - edge_count for doc_id, edge_count in actual]
        )

    # Disable clique detection, which would find the edges between these texts without a search.
    monkeypatch.setattr(jaccard, "crowded_sets", lambda _: None)
    missed_with_adaptive_depth = count_missed_edges_per_doc()
    monkeypatch.setattr(
        ForestConfig, "depth_for", lambda *_, depth=config.depth_for(1): depth
    )
    assert missed_with_adaptive_depth.min() == 0
    assert (
        np.mean(missed_with_adaptive_depth == 0)
        >= config.recall
        > np.mean(count_missed_edges_per_doc() == 0)
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        None,
        "",
        " \n",
        "a b",
        "a\tb",
        "a B",
        "a b c",
        "la " * 9,
        "la " * 90,
        long_text,
        apply_random_edits(long_text, 1, 300),
    ]
    # The first pair shares 40 of 50 shingles (at the threshold), the second 39 of 49 (just below).
    texts += [
        make_numbered_words(0, 44),
        make_numbered_words(0, 54),
        make_numbered_words(100, 143),
        make_numbered_words(100, 153),
    ]
    texts += [f"{long_text[:200_000]} {generate_text(2, 70_000)}"]
    rows = [
        *enumerate(texts),
        (11, texts[11]),
        (3, "same id"),
        (None, texts[12]),
        (None, "no id"),
    ]
    docs_df = make_documents_df(spark, rows)
    expected = brute_force_clusters(rows)
    assert {(12, 11, 3, 4), (14, 14, 0, 1), (10, 9, 1, 2), (15, 15, 0, 1)} <= set(
        expected
    )
    assert collect_sorted_tuples(cluster_near_duplicates(docs_df)) == expected
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, 0, 3, 3, 5, 6, 7, 9, 11, 13, 14, 15]


def test_prefix_collision_rate_matches_recall_model():
    texts = [
        make_numbered_words(1000 * n + shift, 1000 * n + shift + 94)
        for n in range(2000)
        for shift in (0, 10)
    ]
    signatures = compute_minhash_sketches(pa.array(texts), 5, 256)[2].reshape(
        2000, 2, 32, 8
    )
    matching_trees = (
        (signatures[:, 0] == signatures[:, 1])[:, :, :5].all(axis=2).sum(axis=1)
    )
    assert np.mean(matching_trees) == pytest.approx(32 * 0.8**5, rel=0.03)
    assert np.var(matching_trees) == pytest.approx(32 * 0.8**5 * (1 - 0.8**5), rel=0.15)


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="more trees"):
        ForestConfig(trees=2).depth_for(1)


def test_empty_input(spark):
    assert collect_dicts(cluster_near_duplicates(make_documents_df(spark, []))) == []
