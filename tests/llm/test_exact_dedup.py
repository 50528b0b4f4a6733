"""Test exact deduplication and the digest index across incremental batches and reruns."""

import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from qxbook.llm import queries
from qxbook.llm.exact_dedup import DigestIndex, deduplicate, drop_exact_duplicates
from tests.llm.support import make_documents_df, generate_text
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)

REPORT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_sample_matches_reference_sql(spark, samples):
    with duckdb.connect() as connection:
        connection.read_parquet(str(samples / "sf0.01/documents.parquet")).to_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries.EXACT_COPIES_SQL))
    assert_same_table(
        queries.exact_copies(spark, str(samples / "sf0.01")).toArrow(), expected
    )


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        "a b",
        "a \t\r\n b",
        "a\vb",
        "a b ",
        "a\xa0b",
        None,
        "",
        long_text,
        long_text + "!",
        long_text,
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (3, "a b "), (None, "a b"), (None, "alone")]
    )
    assert collect_sorted_tuples(
        deduplicate(docs_df, DigestIndex.open(spark), increments=3), *REPORT_COLUMNS
    ) == [
        (None, None, 1, True),
        (None, 0, 4, False),
        *[(n, 0, 4, n == 0) for n in range(3)],
        *[(3, 3, 2, True)] * 2,
        (4, 4, 1, True),
        *[(n, 5, 2, n == 5) for n in (5, 6)],
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 7, 2, False),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df, DigestIndex.open(spark))
    assert deduplicated_df.columns == docs_df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, 0, 3, 4, 5, 7, 8]


def test_reopened_index_appends_only_new_digests(spark, tmp_path, as_if_large):
    path = str(tmp_path / "it's an index")
    initial_index = DigestIndex.open(spark, path, buckets=3)
    deduplicate(
        make_documents_df(spark, [(n, f"text {n}") for n in range(10, 40)]),
        initial_index,
    )
    spark.sql(f"DROP TABLE {initial_index.table}")
    index = DigestIndex.open(spark, path, buckets=99)
    next_batch_df = make_documents_df(spark, [(1, "text 10"), (2, "new"), (50, "new")])
    for _ in range(2):
        assert collect_sorted_tuples(
            deduplicate(next_batch_df, index), *REPORT_COLUMNS
        ) == [(1, 10, 1, False), (2, 2, 2, True), (50, 2, 2, False)]
        assert (index.buckets, index.entries().count()) == (3, 31)
    for file in tmp_path.glob("*/part-*"):
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)
    plan = get_physical_plan(
        index.unseen(spark.createDataFrame([(1, b"x")], "doc_id long, digest binary"))
    )
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan


def test_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    index = DigestIndex.open(spark)
    assert (
        collect_dicts(deduplicate(docs_df, index))
        == collect_dicts(drop_exact_duplicates(docs_df, index))
        == []
    )
