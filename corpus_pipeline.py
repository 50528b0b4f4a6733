"""Turn raw documents into packed training sequences: filter, deduplicate, then pack.

Each stage takes the session, the output of the previous stage, and the data directory, and fits its
model or index on those input documents only. Every stage except the last returns a subset of its
input rows, unchanged.

The first stage drops null, empty and short texts, and duplicate rows are reduced to one. Nulls in
other columns do not cause a row to be dropped, extra columns pass through, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from qxbook.llm.bpe import load_tokenizer
from qxbook.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from qxbook.llm.jaccard import drop_near_duplicates
from qxbook.llm.kneser_ney import fit_ngrams
from qxbook.llm.language import fit_language_model, filter_by_language_confidence
from qxbook.llm.packing import pack_texts
from qxbook.llm.quality import filter_by_quality
from qxbook.scaleout.scratch import discard, written


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive texts, and those outside their language's perplexity range."""
    return filter_by_quality(docs, fit_ngrams(docs))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that cannot be confidently assigned to one of the corpus's labelled languages."""
    return filter_by_language_confidence(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs, DigestIndex.open(spark))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (word 5-gram Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids."""
    return pack_texts(docs, load_tokenizer())


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each output as Parquet in shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_outputs = []
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
        discard(*previous_outputs)
        previous_outputs = [docs]
    return docs
