"""Jobs that run each operator with production settings on a full table in a data directory.

The constants hold equivalent DuckDB SQL for validating job output against a second engine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qxbook.llm import bpe
from qxbook.llm.exact_dedup import DigestIndex, deduplicate
from qxbook.llm.jaccard import cluster_near_duplicates
from qxbook.llm.kneser_ney import fit_ngrams
from qxbook.llm.language import fit_language_model, identify_languages
from qxbook.llm.licenses import scan_licenses
from qxbook.llm.packing import pack_texts
from qxbook.llm.quality import assess_quality
from qxbook.llm.site_templates import extract_text, learn_templates

EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS sha
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha AS text_sha256
FROM digests
WINDOW same AS (PARTITION BY sha)
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, best match score and marker phrase positions."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    scanned_df = scan_licenses(_read_documents(spark, data_dir))
    matches = F.col("matches")
    markers = F.col("markers")
    return scanned_df.withColumn(
        "markers", F.filter(matches, lambda match: match["is_marker"])
    ).select(
        "doc_id",
        "n_words",
        F.size(markers).cast("long").alias("n_base"),
        F.array_min(markers["start"]).alias("first_word"),
        F.array_max(markers["start"]).alias("last_word"),
        format_labels(markers).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out 25% of them to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.to_json("mixture").alias("mixture"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    chunks_df = pack_texts(_read_documents(spark, data_dir), bpe.load_tokenizer())
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    tokenizer = bpe.load_tokenizer()
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), tokenizer), tokenizer
    ).selectExpr(
        "doc_id",
        f"octet_length(token_ids) DIV {bpe.ID_BYTES} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def exact_copies(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the copy kept by exact dedup. Set ``index_dir`` to persist the index."""
    report_df = deduplicate(
        _read_documents(spark, data_dir), DigestIndex.open(spark, index_dir)
    )
    return report_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count (Jaccard threshold 0.8, 5-word shingles)."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, perplexity and pass/fail flags, using a corpus-wide model."""
    docs = _read_documents(spark, data_dir)
    return assess_quality(docs, fit_ngrams(docs))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate shared across its host's pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages, learn_templates(pages)).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_subtrees",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")
