"""Word shingling for batches of texts: MinHash signatures, and bitsets for exact comparison.

Words are split on ASCII whitespace and compared without normalization. A text shorter than the
shingle width, including an empty one, produces a single padded shingle.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from qxbook.llm.texts import (
    lengths_to_offsets,
    run_bounds,
    splitmix64,
    split_words,
    window_ids,
)


def compute_minhash_sketches(
    texts: pa.Array, width: int, num_hashes: int
) -> tuple[list[bytes], list[int], np.ndarray]:
    """Return the 128-bit digest, size and 8-bit MinHash values of each text's shingle set."""
    word_ids, vocabulary, starts, offsets = _padded_words(texts, width)
    padded_vocabulary = np.append("", vocabulary.to_numpy(zero_copy_only=False))
    word_hashes = pd.util.hash_array(padded_vocabulary, categorize=False)[word_ids]
    hashes = np.zeros(len(word_ids) - width + 1, np.uint64)
    for i, multiplier in enumerate(_hash_multipliers(width)):
        hashes += word_hashes[i : i + len(hashes)] * multiplier
    hashes = splitmix64(hashes[starts])
    shingle_sets = [_distinct(hashes[start:end]) for start, end in pairwise(offsets)]
    hashes32 = hashes.astype(np.uint32)
    multipliers = _hash_multipliers(num_hashes).astype(np.uint32)
    minhashes = np.stack(
        [np.minimum.reduceat(hashes32 * m, offsets[:-1]) for m in multipliers], axis=1
    )
    digests = [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets]
    return digests, list(map(len, shingle_sets)), splitmix64(minhashes).astype(np.uint8)


def shingle_bitsets(texts: pa.Array, width: int) -> list[int]:
    """Encode each text's shingles as an integer bitset. Uses exact IDs, so nothing collides."""
    word_ids, _, starts, offsets = _padded_words(texts, width)
    shingle_ids = window_ids(word_ids, width)[starts]
    bitsets = []
    for start, end in pairwise(offsets):
        mask = np.zeros(shingle_ids[start:end].max() + 1, bool)
        mask[shingle_ids[start:end]] = True
        bitsets.append(int.from_bytes(np.packbits(mask, bitorder="little"), "little"))
    return bitsets


def _padded_words(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Return word IDs (0 is padding), vocabulary, shingle starts and per-text shingle offsets."""
    words, row_indices = split_words(texts)
    word_counts = np.bincount(row_indices, minlength=len(texts))
    padding = np.maximum(width - word_counts, 0)
    word_ids = np.insert(
        words.indices.to_numpy() + 1, np.repeat(np.cumsum(word_counts), padding), 0
    )
    offsets = lengths_to_offsets(shingle_counts := word_counts + padding - width + 1)
    starts = np.arange(offsets[-1]) + np.repeat(
        np.arange(len(texts)) * (width - 1), shingle_counts
    )
    return word_ids, words.dictionary, starts, offsets


def _hash_multipliers(count: int) -> np.ndarray:
    return splitmix64(np.arange(1, count + 1)) | 1


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]
