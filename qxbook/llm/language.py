"""Language identification that treats each document as a mixture of languages.

See Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual
documents" (2014). This implementation fits the proportions by expectation-maximisation (EM).
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qxbook.llm.texts import (
    Batches,
    byte_windows,
    lengths_to_offsets,
    to_byte_buffer,
    slice_batches,
    clean_text,
)

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_NGRAM_ORDERS = (2, 4)
_PAD = " " * (max(_NGRAM_ORDERS) - 1)
_BUCKET_BITS = 18

# Interpolation weight of the pooled distribution, so a rare n-gram cannot decide a prediction.
_SMOOTHING_WEIGHT = 0.01
# Floor on a word's likelihood relative to its best language, as names and code occur in all.
_MIN_LIKELIHOOD = 0.02

_PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double, mixture: map<string, double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities for each bucket of hashed byte n-grams."""

    languages: list[str]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class InferenceConfig:
    """EM settings. An extra language must raise log-likelihood by ``penalty`` * log(words + 1)."""

    penalty: float = 1.5
    iterations: int = 10


def fit_language_model(docs: DataFrame, max_languages: int = 200) -> LanguageModel:
    """Fit a model on the n-grams of each full ``text``, skipping rows with null text or ``lang``.

    Tasks accumulate counts in fixed-size arrays, which Spark then sums. The model uses 1 MB per
    language regardless of corpus size. More than ``max_languages`` labels raises ``ValueError``.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    labels = labelled.select("lang").distinct().limit(max_languages + 1)
    languages = sorted(row.lang for row in labels.collect())
    if len(languages) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    partial_counts = labelled.select(
        F.col("lang").cast("string"), clean_text()
    ).mapInArrow(_count_ngrams, "lang string, bucket long, count long")
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    per_language = totals.groupBy("lang").agg(
        F.collect_list(F.struct("bucket", "count")).alias("seen")
    )
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
    for lang, entries in zip(*per_language.toArrow().columns):
        buckets, bucket_counts = entries.values.flatten()
        counts[languages.index(lang.as_py()), buckets.to_numpy()] = (
            bucket_counts.to_numpy()
        )
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    pooled = frequencies.sum(axis=0) / max(len(languages), 1) + 1 / counts.shape[1]
    log_probabilities = np.log(
        (1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT * pooled
    )
    log_probabilities[:, _whitespace_buckets()] = 0
    return LanguageModel(languages, log_probabilities)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    inference: InferenceConfig = InferenceConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``mixture``, using only the full ``text``.

    ``mixture`` maps each selected language to its proportion of the words. ``lang_pred`` is the
    language with the largest proportion, with ties broken alphabetically. ``score`` is that
    proportion times the probability that those words are in that language rather than another,
    which is low for very short texts.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Rows are classified independently, even if their ids are null or duplicated.
    Empty input gives empty output. No shuffle is required.
    """
    prediction = _prediction_column(docs.sparkSession, model, inference)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 1 / 3,
    min_share: float = 0.6,
) -> DataFrame:
    """Return the full rows that have a clear dominant language among the model's languages.

    That language must cover at least ``min_share`` of the words and score at least ``min_score``.
    Both metrics only compare the model's languages with each other, so the model must also predict
    the text better than chance.

    If the model has no languages (e.g. no row was labelled), only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(_LETTER_PATTERN))
    prediction = _prediction_column(docs.sparkSession, model, InferenceConfig())
    score = prediction["score"]
    share = F.array_max(F.map_values(prediction["mixture"]))
    is_above_chance = _beats_chance(docs.sparkSession, model)
    return docs.where(
        (score > 0) & (score >= min_score) & (share >= min_share) & is_above_chance
    )


def infer_mixtures(
    log_likelihoods: np.ndarray, word_counts: np.ndarray, inference: InferenceConfig
) -> np.ndarray:
    """Infer (language, document) mixture proportions from (language, word) log-likelihoods.

    ``word_counts`` must be at least 1 for each document. Languages are ranked by an EM fit over all
    of them, then added greedily in rank order while each improves the penalised likelihood.
    """
    likelihoods = _relative_likelihoods(log_likelihoods)
    ranking = np.argsort(
        -_run_em(likelihoods, word_counts, inference.iterations)[0],
        axis=0,
        kind="stable",
    )
    mixtures = np.zeros(ranking.shape)
    best_scores = np.full(len(word_counts), -np.inf)
    active_docs = np.arange(len(word_counts))
    active_words = np.arange(likelihoods.shape[1])
    for k in range(1, len(ranking) + 1):
        top_k = ranking[:k, active_docs]
        top_k_likelihoods = likelihoods[
            np.repeat(top_k, word_counts[active_docs], axis=1), active_words
        ]
        proportions, scores = _run_em(
            top_k_likelihoods,
            word_counts[active_docs],
            inference.iterations if k > 1 else 0,
        )
        scores -= inference.penalty * k * np.log1p(word_counts[active_docs])
        improved = scores > best_scores[active_docs]
        active_docs, active_words = (
            active_docs[improved],
            active_words[np.repeat(improved, word_counts[active_docs])],
        )
        if not len(active_docs):
            break
        best_scores[active_docs] = scores[improved]
        mixtures[top_k[:, improved], active_docs] = proportions[:, improved]
    return mixtures / mixtures.sum(axis=0)


def _relative_likelihoods(log_likelihoods: np.ndarray) -> np.ndarray:
    return np.maximum(
        np.exp(log_likelihoods - log_likelihoods.max(axis=0)), _MIN_LIKELIHOOD
    )


def _run_em(
    likelihoods: np.ndarray, word_counts: np.ndarray, iterations: int
) -> tuple[np.ndarray, ...]:
    """Run EM on all documents at once and return their proportions and log-likelihoods."""
    starts = lengths_to_offsets(word_counts)[:-1]
    proportions = np.full(
        (len(likelihoods), len(word_counts)), 1 / len(likelihoods), np.float32
    )
    for _ in range(iterations):
        joint = np.repeat(proportions, word_counts, axis=1) * likelihoods
        joint /= joint.sum(axis=0)
        proportions = np.add.reduceat(joint, starts, axis=1) / word_counts.astype(
            np.float32
        )
    marginals = (np.repeat(proportions, word_counts, axis=1) * likelihoods).sum(axis=0)
    return proportions, np.add.reduceat(np.log(marginals), starts, dtype=np.float64)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return padded lowercase bytes, with ASCII non-letters as spaces, and the per-text offsets."""
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(_PAD, pc.utf8_lower(texts), _PAD, "")
    )
    is_letter = (data >= 0x80) | (data >= ord("a")) & (data <= ord("z"))
    return np.where(is_letter, data, ord(" ")), offsets


def _hash_ngrams(text_bytes: np.ndarray, order: int) -> np.ndarray:
    # Fibonacci hashing: the multiplier is 2**32 divided by the golden ratio.
    return (byte_windows(text_bytes, order) * 0x9E3779B1 >> 32 - _BUCKET_BITS).astype(
        np.intp
    )


def _whitespace_buckets() -> list[int]:
    return [
        _hash_ngrams(np.full(order, ord(" "), np.uint8), order)[0]
        for order in _NGRAM_ORDERS
    ]


def _count_ngrams(batches: Batches) -> Batches:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in slice_batches(batches):
        for lang in batch["lang"].unique():
            text_bytes, _ = _normalize_texts(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            for order in _NGRAM_ORDERS:
                np.add.at(counts[lang.as_py()], _hash_ngrams(text_bytes, order), 1)
    for lang, bucket_counts in counts.items():
        bucket_counts[_whitespace_buckets()] = 0
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "count": bucket_counts[buckets],
            }
        )


def _word_log_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (language, word) log-likelihoods and word counts; an empty text has one blank word."""
    text_bytes, offsets = _normalize_texts(texts)
    is_space = text_bytes == ord(" ")
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    # Include the leading padding in each text's first word, so no n-gram counts for an adjacent text.
    is_word_start = np.zeros(len(text_bytes), bool)
    is_word_start[starts] = True
    first_word_indices = np.searchsorted(starts, offsets[:-1])
    is_word_start[starts[first_word_indices[first_word_indices < len(starts)]]] = False
    is_word_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_word_start)
    log_likelihoods = np.zeros((len(log_probabilities), len(starts)), np.float32)
    for order in _NGRAM_ORDERS:
        buckets = _hash_ngrams(text_bytes, order)
        for word_totals, lang_log_probs in zip(log_likelihoods, log_probabilities):
            # Each byte appears in ``order`` n-grams, so scale it to count once.
            word_totals += np.add.reduceat(lang_log_probs.take(buckets), starts) / (
                order * len(_NGRAM_ORDERS)
            )
    return log_likelihoods, np.diff(np.searchsorted(starts, offsets))


def _predict_batch(
    texts: pa.Array, model: LanguageModel, inference: InferenceConfig
) -> pa.StructArray:
    log_likelihoods, word_counts = _word_log_likelihoods(texts, model.log_probabilities)
    mixtures = infer_mixtures(log_likelihoods, word_counts, inference)
    top_lang = mixtures.argmax(axis=0)
    doc_indices = np.arange(len(word_counts))
    joint = np.repeat(
        mixtures.astype(np.float32), word_counts, axis=1
    ) * _relative_likelihoods(log_likelihoods)
    top_posterior = joint[
        np.repeat(top_lang, word_counts), np.arange(log_likelihoods.shape[1])
    ] / joint.sum(axis=0)
    evidence = np.add.reduceat(
        log_likelihoods * top_posterior,
        lengths_to_offsets(word_counts)[:-1],
        axis=1,
        dtype=np.float64,
    )
    odds = np.exp(evidence - evidence.max(axis=0))
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    mixtures *= has_letter
    languages = pa.array(model.languages)
    rows, lang_indices = np.nonzero(mixtures.T)
    map_offsets = lengths_to_offsets(np.count_nonzero(mixtures, axis=0)).astype(
        np.int32
    )
    columns = {
        "lang_pred": pc.if_else(has_letter, languages.take(top_lang), UNDETERMINED),
        "score": pa.array(
            mixtures[top_lang, doc_indices]
            * (odds[top_lang, doc_indices] / odds.sum(axis=0))
        ),
        "mixture": pa.MapArray.from_arrays(
            map_offsets, languages.take(lang_indices), mixtures[lang_indices, rows]
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _prediction_column(
    spark: SparkSession, model: LanguageModel, inference: InferenceConfig
) -> Column:
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.create_map()).cast(
            _PREDICTION_TYPE
        )
    broadcast_model = spark.sparkContext.broadcast(
        (model.languages, model.log_probabilities)
    )

    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(*broadcast_model.value)
        # Intermediate arrays have one row per language, so shrink the batches to bound memory.
        batches = slice_batches(
            [pa.record_batch([texts], ["text"])],
            size=(1 << 20) // len(local_model.languages),
        )
        return pa.concat_arrays(
            [_predict_batch(batch["text"], local_model, inference) for batch in batches]
        )

    return F.arrow_udf(predict, _PREDICTION_TYPE)(clean_text())


def _beats_chance(spark: SparkSession, model: LanguageModel) -> Column:
    """Check that a text's top-order n-grams, each under its best language, beat a uniform baseline."""
    # A language's probability mass is split about equally between the n-gram orders.
    log_ratios = model.log_probabilities.max(axis=0) + np.log(
        len(_NGRAM_ORDERS) << _BUCKET_BITS
    )
    log_ratios[_whitespace_buckets()] = 0
    broadcast_ratios = spark.sparkContext.broadcast(log_ratios)

    def is_above_chance(texts: pa.Array) -> pa.Array:
        totals = []
        for batch in slice_batches([pa.record_batch([texts], ["text"])]):
            text_bytes, offsets = _normalize_texts(batch["text"])
            ngram_scores = broadcast_ratios.value.take(
                _hash_ngrams(text_bytes, max(_NGRAM_ORDERS))
            )
            totals.append(np.add.reduceat(ngram_scores, offsets[:-1]))
        return pa.array(np.concatenate(totals) > 0)

    return F.arrow_udf(is_above_chance, "boolean")(clean_text())
