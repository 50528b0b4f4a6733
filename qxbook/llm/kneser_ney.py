"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing.

The model is trained in Spark on full texts, without pruning. It is stored as shards of sorted hash
arrays and is never broadcast or collected: each block of documents looks up only the entries it
needs.

Texts are normalized by lowercasing, mapping digits to 0 and collapsing ASCII whitespace. See Chen
and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qxbook.frames import union_all
from qxbook.llm.texts import (
    Batches,
    byte_windows,
    compress_column,
    decompress,
    lengths_to_offsets,
    to_byte_buffer,
    run_bounds,
    splitmix64,
    slice_batches,
    clean_text,
)
from qxbook.scaleout.joins import (
    find_hot_keys,
    salted_lookup,
    salted_join,
    bloom_filtered_lookup,
)
from qxbook.scaleout.scratch import discard, written, materialize_and_count

# Start- and end-of-text markers. These bytes never occur in valid UTF-8.
_START, _END = 0xFF, 0xFE
_NORMALIZATION_TABLE = bytes.maketrans(b"123456789\t\n\v\f\r", b"000000000     ")

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Entry type tags: an n-gram's discounted probability, or a context's backoff weight.
_SHARE, _BACKOFF = 1, 2

_SLICE_BYTES = 1 << 22
_SEGMENT_BYTES = 64
_BLOCKS_PER_LOOKUP = 16


@dataclass(frozen=True)
class NgramModel:
    """Sharded n-gram model. Each ``shards`` row has a ``shard``, sorted ``hashes`` and ``values``.

    Entries are assigned to shards by the top ``shard_bits`` bits of their hash.
    """

    order: int
    shard_bits: int
    shards: DataFrame

    def save(self, path: str) -> None:
        """Write the model as a new Parquet table."""
        metadata = {"order": self.order, "shard_bits": self.shard_bits}
        self.shards.withMetadata("shard", metadata).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load a model written by ``save``."""
        shards = spark.read.parquet(path)
        return cls(shards=shards, **shards.schema["shard"].metadata)


def fit_ngrams(
    docs: DataFrame, order: int = 4, ngrams_per_shard: int = 1 << 18
) -> NgramModel:
    """Fit an n-gram model on ``text`` for each ``lang``, treating null as a separate language.

    Within a language, texts that match after normalizing case, digits and whitespace count once.
    """
    if not 1 <= order <= 7:
        raise ValueError("the order must be from 1 to 7")

    def count_ngrams(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            for language, rows in _split_by_language(batch):
                occurrences, offsets = _extract_ngrams(rows["text"], order)
                indices, ngrams = pd.factorize(occurrences)
                weighted_counts = np.bincount(
                    indices, np.repeat(rows["weight"].to_numpy(), np.diff(offsets))
                )
                columns = [
                    np.full(len(ngrams), language),
                    ngrams.astype(np.int64),
                    weighted_counts,
                ]
                yield pa.record_batch(columns, ["language", "gram", "count"])

    exact_keys = ["language", "sha"]
    normalized_keys = ["language", "digest"]
    texts = docs.select("doc_id", _language_key(), clean_text())
    # Use a built-in hash as the join key so that each counting task needs only one Python worker.
    texts = texts.withColumn("sha", F.unhex(F.sha2("text", 256)))
    hashed_texts = texts.withColumn(
        "digest", F.arrow_udf(_hash_texts, "binary")("text")
    )
    variants = written(hashed_texts.groupBy(*exact_keys, "digest").count())
    duplicate_groups = (
        variants.groupBy(*normalized_keys)
        .agg(F.sum("count").alias("copies"))
        .where("copies > 1")
    )
    duplicate_counts = written(
        salted_join(variants, duplicate_groups, normalized_keys, "sha", "inner").select(
            *exact_keys, "copies"
        )
    )
    # Weight each of n duplicates by 1/n to avoid shuffling them together just to pick one.
    weighted = bloom_filtered_lookup(
        texts,
        duplicate_counts,
        exact_keys,
        "doc_id",
        find_hot_keys(variants, exact_keys, "count"),
    )
    weighted = weighted.selectExpr(
        "language", "text", "1 / coalesce(copies, 1) AS weight"
    )
    partial_counts = weighted.mapInArrow(
        count_ngrams, "language long, gram long, count double"
    )
    counts, ngram_count = materialize_and_count(_adjusted_counts(partial_counts, order))
    shard_bits = max(1, math.ceil(math.log2(ngram_count / ngrams_per_shard + 1)))
    shards = written(_as_hash_arrays(_estimate_parameters(counts), shard_bits))
    discard(variants, duplicate_counts, counts)
    return NgramModel(order, shard_bits, shards)


def compute_cross_entropy(
    docs: DataFrame, model: NgramModel, passthrough: Column, block_bytes: int = 1 << 24
) -> DataFrame:
    """Compute the cross-entropy of each row's full ``text`` under the model for its ``lang``.

    Returns ``carry`` (the ``passthrough`` value), ``bits`` and ``bits_error``. ``bits`` is the
    total cost of all bytes divided by the number of letter or digit bytes, with the end marker
    counting as one, so markup and punctuation add cost without diluting the average. Perplexity is
    ``2 ** bits``. ``bits_error`` is the standard error over 64-byte segments. Unseen n-grams back
    off to lower orders, down to a uniform distribution for an unknown language.

    Texts are compressed and shuffled once, into blocks of about ``block_bytes``.
    """
    order, shard_bits = model.order, model.shard_bits
    total_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + _SEGMENT_BYTES)).first()[
            0
        ]
        or 0
    )
    block_count = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(block_count)).alias("block"),
        _language_key(),
        F.zeroifnull(F.octet_length("text")).alias("size"),
        compress_column(clean_text()).alias("text"),
        passthrough.alias("carry"),
    )

    def build_requests(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        ngrams_by_language = defaultdict(list)
        for language, _, texts in _unpack_block(block):
            ngrams_by_language[language].append(
                pd.unique(_extract_ngrams(texts, order)[0])
            )
        query_hashes = [
            _entry_hashes(pd.unique(np.concatenate(parts)), language, order).ravel()
            for language, parts in ngrams_by_language.items()
        ]
        hashes = np.sort(pd.unique(np.concatenate(query_hashes)))
        offsets = run_bounds(shard_ids := hashes >> 64 - shard_bits)
        hash_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), hashes)
        return pa.table(
            {
                "block": pa.repeat(key[0], len(hash_lists)),
                "shard": shard_ids[offsets[:-1]],
                "hashes": hash_lists,
            }
        )

    def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("shard")
        hashes, values = (
            pc.list_flatten(entries[name]).to_numpy() for name in ("hashes", "values")
        )
        results = []
        for language, chunk, texts in _unpack_block(block):
            ngrams, offsets = _extract_ngrams(texts, order)
            indices, unique_ngrams = pd.factorize(ngrams)
            costs = -np.log2(
                _compute_probabilities(unique_ngrams, language, order, hashes, values)
            )
            bits, std_error = _cost_per_letter(
                costs[indices], _is_letter(unique_ngrams)[indices], offsets
            )
            results.append(
                pa.table(
                    {"carry": chunk["carry"], "bits": bits, "bits_error": std_error}
                )
            )
        return pa.concat_tables(results)

    blocks = rows.groupBy("block")
    requests = blocks.applyInArrow(
        build_requests, "block long, shard long, hashes array<long>"
    )
    entries = _lookup_model_entries(
        requests,
        model,
        lanes=math.ceil(block_count / (_BLOCKS_PER_LOOKUP << shard_bits)),
    )
    output_schema = (
        rows.select("carry").schema.add("bits", "double").add("bits_error", "double")
    )
    return blocks.cogroup(entries.groupBy("block")).applyInArrow(
        score_block, output_schema
    )


def _language_key() -> Column:
    return F.xxhash64("lang").alias("language")


def _adjusted_counts(partial_counts: DataFrame, order: int) -> DataFrame:
    """Use raw counts for top-order and text-initial n-grams, and continuation counts otherwise."""
    # The weights of a text's duplicates sum to 1, up to floating-point error.
    rounded_count = F.round(F.sum("count")).cast("long")
    levels = [
        partial_counts.groupBy("language", "gram").agg(rounded_count.alias("count"))
    ]
    for n in range(order - 1, 0, -1):
        suffixes = levels[-1].selectExpr(
            "language",
            f"gram & {(1 << 8 * n) - 1} AS gram",
            f"IF(shiftright(gram, {8 * n - 8}) & 255 = {_START}, count, 1) AS count",
        )
        levels.append(
            suffixes.groupBy("language", "gram").agg(F.sum("count").alias("count"))
        )
    return union_all(
        level.withColumn("n", F.lit(order - k)) for k, level in enumerate(levels)
    )


def _estimate_parameters(counts: DataFrame) -> DataFrame:
    """Return model entries as ``language``, ``code`` (type tag, then the bytes) and ``value``."""
    level_keys = ["language", "n"]
    counts_of_counts = counts.groupBy(*level_keys).agg(
        *[F.expr(f"count_if(count = {k}) AS n{k}") for k in (1, 2, 3, 4)]
    )
    discount_exprs = [
        f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        for k in (1, 2, 3)
    ]
    is_valid = " AND ".join(
        f"{expr} > 0 AND {expr} < {k}" for k, expr in enumerate(discount_exprs, 1)
    )
    discounts = counts_of_counts.selectExpr(
        *level_keys,
        f"IF({is_valid}, array({', '.join(discount_exprs)}), array{_FALLBACK_DISCOUNTS}) AS discounts",
    )
    # A context has at most 256 continuations, so window partitions stay small.
    context_window = Window.partitionBy(*level_keys, "context")
    context_total = F.sum("count").over(context_window)
    discounted = (
        salted_lookup(counts, discounts, level_keys, "gram")
        .selectExpr(
            "*",
            "discounts[int(least(count, 3)) - 1] AS cut",
            "shiftright(gram, 8) AS context",
        )
        .withColumn("share", (F.col("count") - F.col("cut")) / context_total)
        .withColumn("backoff", F.sum("cut").over(context_window) / context_total)
        .withColumn("is_first", F.col("gram") == F.min("gram").over(context_window))
    )
    unpivot_expr = f"""stack(2,
        gram | shiftleft({_SHARE}L, 8 * n), float(share),
        context | shiftleft({_BACKOFF}L, 8 * n - 8), float(IF(is_first, backoff, NULL))
    ) AS (code, value)"""
    return discounted.selectExpr("language", unpivot_expr).where("value IS NOT NULL")


def _as_hash_arrays(entries: DataFrame, shard_bits: int) -> DataFrame:
    def hash_entries(code: pa.Array, language: pa.Array) -> pa.Array:
        return pa.array(_hash_codes(code.to_numpy(), language.to_numpy()))

    hashed = entries.select(
        F.arrow_udf(hash_entries, "long")("code", "language").alias("hash"), "value"
    )
    shards = hashed.groupBy(F.shiftright("hash", 64 - shard_bits).alias("shard"))
    arrays = shards.agg(
        F.sort_array(F.collect_list(F.struct("hash", "value"))).alias("entries")
    )
    return arrays.selectExpr(
        "shard", "entries.hash AS hashes", "entries.value AS values"
    )


def _lookup_model_entries(
    requests: DataFrame, model: NgramModel, lanes: int
) -> DataFrame:
    """Look up hashes, replicating each shard ``lanes`` times so no task serves every block."""

    def lookup_shard(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        hashes, values = (
            pc.list_flatten(shard[name]).to_numpy() for name in ("hashes", "values")
        )
        query_hashes = shard_requests["hashes"].combine_chunks()
        indices, found = _search_hashes(hashes, query_hashes.flatten().to_numpy())
        offsets = lengths_to_offsets(found)[query_hashes.offsets.to_numpy()].astype(
            np.int32
        )
        list_columns = [
            pa.ListArray.from_arrays(offsets, array[indices[found]])
            for array in (hashes, values)
        ]
        return pa.table(
            [shard_requests["block"], shard_requests["shard"], *list_columns],
            ["block", "shard", "hashes", "values"],
        )

    salted_requests = requests.withColumn("lane", F.col("block") % lanes).groupBy(
        "shard", "lane"
    )
    replicas = model.shards.selectExpr(
        "*", f"explode(sequence(0L, {lanes - 1}L)) AS lane"
    )
    return salted_requests.cogroup(replicas.groupBy("shard", "lane")).applyInArrow(
        lookup_shard, "block long, shard long, hashes array<long>, values array<float>"
    )


def _split_by_language(rows: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for language in rows["language"].unique():
        yield language.as_py(), rows.filter(pc.equal(rows["language"], language))


def _unpack_block(block: pa.Table) -> Iterator[tuple[int, pa.Table, pa.Array]]:
    """Split a block into single-language chunks and yield each with its decompressed texts."""
    for language, rows in _split_by_language(block):
        chunk_ids = lengths_to_offsets(rows["size"].to_numpy())[:-1] // _SLICE_BYTES
        for start, end in pairwise(run_bounds(chunk_ids)):
            chunk = rows.slice(start, end - start)
            yield language, chunk, decompress(chunk["text"])


def _normalize_texts(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' normalized bytes, padded for the given order, and their offsets."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary())
    padded = pc.binary_join_element_wise(
        bytes([_START] * (order - 1)), lowercased, bytes([_END]), b""
    )
    data, offsets = to_byte_buffer(padded)
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    extra_spaces = np.flatnonzero((data[1:] == ord(" ")) & (data[:-1] == ord(" ")))
    return np.delete(data, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )


def _hash_texts(texts: pa.Array) -> pa.Array:
    digests = []
    for batch in slice_batches([pa.record_batch({"text": texts})]):
        data, offsets = _normalize_texts(batch["text"], order=1)
        digests += [
            xxhash.xxh3_128_digest(data[start:end]) for start, end in pairwise(offsets)
        ]
    return pa.array(digests, pa.binary())


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and each end marker, and the per-text offsets."""
    data, offsets = _normalize_texts(texts, order)
    ngrams = byte_windows(data, order)[data[order - 1 :] != _START]
    return ngrams, offsets - (order - 1) * np.arange(len(offsets))


def _is_letter(ngrams: np.ndarray) -> np.ndarray:
    last_byte = ngrams & 0xFF
    return (
        (last_byte >= 0x80)
        | (last_byte >= ord("a")) & (last_byte <= ord("z"))
        | (last_byte == ord("0"))
    )


def _hash_codes(codes: np.ndarray, language: np.ndarray | int) -> np.ndarray:
    return splitmix64(splitmix64(codes).view(np.int64) ^ language).view(np.int64)


def _entry_hashes(ngrams: np.ndarray, language: int, order: int) -> np.ndarray:
    """Return the hashes of the n-grams' probability and backoff entries for each order from 1 up."""
    codes = []
    for n in range(1, order + 1):
        suffixes = ngrams.astype(np.int64) & (1 << 8 * n) - 1
        codes.append(
            [suffixes | _SHARE << 8 * n, suffixes >> 8 | _BACKOFF << 8 * n - 8]
        )
    return _hash_codes(np.array(codes), language)


def _search_hashes(
    hashes: np.ndarray, query_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(hashes, query_hashes)
    found = indices < len(hashes)
    found[found] = hashes[indices[found]] == query_hashes[found]
    return indices, found


def _compute_probabilities(
    ngrams: np.ndarray,
    language: int,
    order: int,
    hashes: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    probabilities = np.full(len(ngrams), 1 / 256)
    for probability_hashes, backoff_hashes in _entry_hashes(ngrams, language, order):
        indices, found = _search_hashes(hashes, backoff_hashes)
        probabilities[found] *= values[indices[found]]
        indices, found = _search_hashes(hashes, probability_hashes)
        probabilities[found] += values[indices[found]]
    return probabilities


def _cost_per_letter(
    costs: np.ndarray, letter_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's cost per letter and the standard error of that ratio."""
    segment_counts = -(-np.diff(offsets) // _SEGMENT_BYTES)
    text_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
    starts = (
        offsets[text_ids]
        + (np.arange(len(text_ids)) - lengths_to_offsets(segment_counts)[text_ids])
        * _SEGMENT_BYTES
    )
    segment_costs = np.add.reduceat(costs, starts)
    segment_letters = np.add.reduceat(letter_mask, starts, dtype=np.uint8)
    total_letters = np.bincount(text_ids, segment_letters)
    ratio = np.bincount(text_ids, segment_costs) / total_letters
    residual_sum_squares = np.bincount(
        text_ids, (segment_costs - ratio[text_ids] * segment_letters) ** 2
    )
    return (
        ratio,
        np.sqrt(
            residual_sum_squares * segment_counts / np.maximum(segment_counts - 1, 1)
        )
        / total_letters,
    )
