"""Document quality filters: count-based heuristics, then per-language n-gram perplexity bounds."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qxbook.llm.kneser_ney import NgramModel, compute_cross_entropy
from qxbook.llm.selection import filter_by_row_key, row_key
from qxbook.llm.texts import (
    splitmix64,
    slice_batches,
    split_words,
    clean_text,
    window_ids,
)
from qxbook.scaleout.joins import salted_lookup
from qxbook.scaleout.scratch import written

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3
_MINHASH_SHINGLE_SIZE = 5
_METRIC_COLUMNS = (*COUNT_COLUMNS, "family")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the per-language perplexity bounds.

    The bounds are computed on cross-entropy in bits and extend ``fence`` interquartile ranges
    (IQRs) beyond the quartiles. The IQR is capped at twice the distance from the median to Q3,
    because the model overfits large groups of similar texts, which lowers Q1. The bounds always
    cover ``low_ratio`` to ``high_ratio`` times the median, even when the IQR is zero. A document is
    rejected only if it is more than ``standard_errors`` standard errors out of bounds, so a single
    quotation or access key does not disqualify a short, clean text.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    low_ratio: float = 0.8
    high_ratio: float = 1.1
    standard_errors: float = 3.0


def assess_quality(
    docs: DataFrame, model: NgramModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Score each row's full ``text`` relative to the documents with the same ``lang``.

    Returns ``doc_id``; ``n_words`` (split on ASCII whitespace) and their ``word_chars``;
    ``n_symbols`` (any of ``#*$%&|<>``); ``n_dup_lines`` (non-blank duplicates of an earlier line);
    ``n_repeat_words`` (words in repeated trigrams); ``base_failed`` (too short or too repetitive);
    ``kept``; and ``perplexity`` with its bounds, ``band_low`` and ``band_high``. High outliers are
    noise and markup; low outliers are boilerplate and repetition. The bounds are derived from the
    quartiles of the language's distinct texts that pass the base rules, and are null if there are
    none. For the IQR and the upper bound, each near-duplicate group counts once, using its mean.

    Null or empty text has no words and fails. A null language gets its own model and bounds. Rows
    with null or duplicate IDs are still scored. Empty input returns an empty DataFrame.
    """
    return _score_documents(docs, model, rules).drop("row_key")


def filter_by_quality(
    docs: DataFrame, model: NgramModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the deduplicated rows that pass ``assess_quality``, with all their columns."""
    return filter_by_row_key(docs, _score_documents(docs, model, rules).where("kept"))


def _score_documents(
    docs: DataFrame, model: NgramModel, rules: QualityRules
) -> DataFrame:
    metrics = F.arrow_udf(
        _compute_metrics, ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    )(clean_text())
    passthrough = F.struct(
        "doc_id",
        row_key(),
        F.xxhash64("lang").alias("language"),
        metrics.alias("counts"),
    )
    n_words = F.col("n_words")
    bits = F.col("bits")
    std_error = F.col("bits_error")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    scored_df = written(
        compute_cross_entropy(docs, model, passthrough)
        .select("carry.*", "carry.counts.*", bits, std_error)
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .drop("counts")
    )
    tolerance = rules.standard_errors * std_error
    in_bounds = (bits + tolerance >= F.col("low")) & (bits - tolerance <= F.col("high"))
    bounds_df = _perplexity_bounds(scored_df.where("NOT base_failed"), rules)
    return salted_lookup(scored_df, bounds_df, ["language"], "row_key").select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & in_bounds).alias("kept"),
        F.pow(2, bits).alias("perplexity"),
        F.pow(2, "low").alias("band_low"),
        F.pow(2, "high").alias("band_high"),
        "row_key",
    )


def _perplexity_bounds(scored_df: DataFrame, rules: QualityRules) -> DataFrame:
    # Deduplicate by cross-entropy: texts the model cannot distinguish have identical scores.
    distinct_df = scored_df.groupBy("language", "bits").agg(
        F.min("family").alias("family")
    )
    group_means_df = distinct_df.groupBy("language", "family").agg(
        F.avg("bits").alias("bits")
    )
    # Exact percentiles keep a count per distinct value, so round to bound the cardinality.
    rounded_bits = F.exp(F.round(F.log1p("bits"), 4)) - 1
    quartiles_df = group_means_df.groupBy("language").agg(
        F.percentile(rounded_bits, [0.25, 0.5, 0.75]).alias("q")
    )
    q1, median, q3 = (F.col("q")[i] for i in range(3))
    margin = rules.fence * F.least(q3 - q1, 2 * (q3 - median))
    # The model overfits large near-duplicate groups. Base the lower bound on the ungrouped Q1, or
    # the original document would be rejected along with its copies.
    ungrouped_q1_df = distinct_df.groupBy("language").agg(
        F.percentile(rounded_bits, 0.25).alias("start")
    )
    return quartiles_df.join(ungrouped_q1_df, "language").select(
        "language",
        F.least(F.col("start") - margin, rules.low_ratio * median).alias("low"),
        F.greatest(q3 + margin, rules.high_ratio * median).alias("high"),
    )


def _compute_metrics(texts: pa.Array) -> pa.Array:
    slices = slice_batches([pa.record_batch({"text": texts})])
    return pa.concat_arrays([_compute_slice_metrics(batch["text"]) for batch in slices])


def _compute_slice_metrics(texts: pa.Array) -> pa.StructArray:
    words, row_indices = split_words(texts)
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()[words.indices.to_numpy()]
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    columns = (
        np.bincount(row_indices, minlength=len(texts)),
        np.bincount(row_indices, word_lengths, minlength=len(texts)).astype(np.int64),
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded_texts],
        [_count_duplicate_lines(text) for text in encoded_texts],
        np.bincount(
            row_indices[_repeated_ngram_mask(words, row_indices)], minlength=len(texts)
        ),
        _minhash_group_keys(words, row_indices, len(texts)),
    )
    return pa.StructArray.from_arrays(columns, _METRIC_COLUMNS)


def _minhash_group_keys(
    words: pa.DictionaryArray, row_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Combine two MinHash values of each text's shingles into a key most near-duplicates share.

    With a single MinHash, one common line could put many unrelated texts in the same group.
    """
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = pd.util.hash_array(vocabulary, categorize=False)[
        words.indices.to_numpy()
    ]
    shingle_rows = row_indices[_MINHASH_SHINGLE_SIZE - 1 :]
    shingle_hashes = np.zeros(len(shingle_rows), np.uint64)
    for offset in range(_MINHASH_SHINGLE_SIZE):
        shingle_hashes = splitmix64(
            shingle_hashes ^ word_hashes[offset : offset + len(shingle_hashes)]
        )
    same_row = shingle_rows == row_indices[: len(shingle_rows)]
    minhashes = np.full((2, num_texts), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(minhashes[0], shingle_rows[same_row], shingle_hashes[same_row])
    np.minimum.at(
        minhashes[1], shingle_rows[same_row], splitmix64(shingle_hashes[same_row])
    )
    return (minhashes[0] ^ splitmix64(minhashes[1])).view(np.int64)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _repeated_ngram_mask(
    words: pa.DictionaryArray, row_indices: np.ndarray
) -> np.ndarray:
    # Word IDs are scoped to each text, so an n-gram spanning two texts never matches another.
    word_ids, _ = pd.factorize(row_indices << 32 | words.indices.to_numpy())
    ngram_ids = window_ids(word_ids, _REPEAT_NGRAM_SIZE)
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    mask = np.zeros(len(row_indices), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        mask[offset : offset + len(is_repeated)] |= is_repeated
    return mask
