"""Exact deduplication against a persistent index of text digests."""

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qxbook.llm.selection import filter_by_row_key, row_key
from qxbook.scaleout.joins import salted_lookup
from qxbook.scaleout.parallel import get_shuffle_partitions
from qxbook.scaleout.scratch import new_scratch_path, written
from qxbook.sources.files import Folder

_LAYOUT_FILE = "_layout.json"

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of the text after collapsing ASCII whitespace; null hashes as empty."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(F.coalesce(text, F.lit("")), _WHITESPACE_PATTERN, " "), 256
        )
    )


@dataclass(frozen=True)
class DigestIndex:
    """Persistent mapping from each text's ``digest`` to the ``keep_id`` of its first document.

    The index is a Parquet table bucketed and sorted by digest, so joins shuffle only the incoming
    digests and never the index itself. Concurrent writers are not supported.
    """

    spark: SparkSession
    table: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ) -> "DigestIndex":
        """Open or create the index at ``path``, which defaults to a scratch path for this process.

        ``buckets`` is fixed at creation and defaults to the session's shuffle partition count. It
        is stored in the index directory, so later sessions can open the index without a metastore.
        """
        folder = Folder(spark, path or new_scratch_path(spark))
        if not folder.holds(_LAYOUT_FILE):
            layout = {"buckets": buckets or get_shuffle_partitions(spark)}
            folder.write_text(_LAYOUT_FILE, json.dumps(layout))
        buckets = int(json.loads(folder.read_text(_LAYOUT_FILE))["buckets"])
        table = f"digest_index_{hashlib.sha256(folder.full_path().encode()).hexdigest()[:32]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION {{path}}",
            path=folder.full_path(),
        )
        return cls(spark, table, buckets)

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current contents."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return new index entries for ``(doc_id, digest)`` rows, using a sort-merge anti-join."""
        min_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        # observe() stops Spark from pushing the join below this shuffle and losing the bucketing.
        bucketed = min_ids.repartition(self.buckets, "digest").observe(
            "offered", F.count("*")
        )
        return bucketed.join(self.entries().hint("merge"), "digest", "left_anti")

    def admit(self, digests: DataFrame) -> None:
        """Append new digests as one sorted file per bucket. Safe to retry after an interruption."""
        self.unseen(digests).write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, increments: int = 2) -> DataFrame:
    """Add ``docs`` to the index and report the canonical document for each row's text.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in ``docs`` with that text),
    ``kept`` and ``digest``. An already indexed text keeps its existing document; a new text keeps
    the smallest id. Rows are appended in ``increments`` ascending id ranges, one write per range,
    so an interrupted load keeps its progress. Reruns are idempotent.

    Null text is treated as empty, and texts are hashed in full regardless of length. Null ids sort
    last. Duplicate rows are all counted and get the same result. Empty input gives empty output.
    """
    return _build_dedup_report(docs, index, increments).drop("row_key")


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, increments: int = 2
) -> DataFrame:
    """Return the full rows that ``deduplicate`` keeps, with one copy of any duplicate row."""
    kept_rows = _build_dedup_report(docs, index, increments).where("kept")
    return filter_by_row_key(
        docs, kept_rows.groupBy("digest").agg(F.min("row_key").alias("row_key"))
    )


def _build_dedup_report(
    docs: DataFrame, index: DigestIndex, increments: int
) -> DataFrame:
    doc_id = F.col("doc_id")
    digest = text_digest(F.col("text")).alias("digest")
    remaining = digests = written(docs.select(doc_id.cast("long"), digest, row_key()))
    min_id, max_id = digests.agg(
        F.zeroifnull(F.min(doc_id)), F.zeroifnull(F.max(doc_id))
    ).first()
    for step in range(1, increments):
        upper_bound = min_id + (max_id - min_id) * step // increments
        index.admit(remaining.where(doc_id <= upper_bound))
        remaining = digests.where((doc_id > upper_bound) | doc_id.isNull())
    index.admit(remaining)
    group_sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = group_sizes.join(index.entries().hint("merge"), "digest")
    return salted_lookup(digests, groups, ["digest"], "doc_id").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "digest",
        "row_key",
    )
