"""Task-local candidate filter for fuzzy name matching."""

import numpy as np
import pandas as pd

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def flag_fuzzy_match_candidates(
    names: np.ndarray, group_hashes: np.ndarray
) -> np.ndarray:
    """Flag every name within one edit of another name with the same group hash.

    False positives are possible. Two such names are equal after deleting at most one character from
    each, and the polynomial hashes of all deletion variants are derived from a single prefix sum.
    """
    lengths = np.fromiter(map(len, names), np.int64, len(names))
    code_points = np.frombuffer("".join(names).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(lengths)
    row_ids = np.arange(len(names))
    starts = ends - lengths
    char_rows = np.repeat(row_ids, lengths)
    positions = np.arange(len(code_points)) - starts[char_rows]
    powers = np.cumprod(np.full(lengths.max(), _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum((code_points + 1) * powers[positions], out=prefix_sums[1:])
    offsets = group_hashes - prefix_sums[starts]
    end_sums = prefix_sums[ends]
    deletion_hashes = (
        offsets[char_rows]
        + prefix_sums[:-1]
        + (end_sums[char_rows] - prefix_sums[1:]) * np.uint64(_HASH_BASE_INVERSE)
    )
    # Deleting any of a run of repeated characters gives one variant; deduplicate to avoid self-matches.
    is_run_start = (positions == 0) | (code_points != np.roll(code_points, 1))
    variant_hashes = pd.Series(
        np.concatenate([offsets + end_sums, deletion_hashes[is_run_start]])
    )
    variant_rows = np.concatenate([row_ids, char_rows[is_run_start]])
    return (
        np.bincount(
            variant_rows[variant_hashes.duplicated(keep=False)], minlength=len(names)
        )
        > 0
    )
