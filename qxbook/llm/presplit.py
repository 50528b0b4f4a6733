r"""Vectorized pre-tokenization: split a batch of texts into words for byte-level BPE.

The word boundaries match those of the standard GPT-2 pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Classify in batches because the tokenizers library uses about 100 bytes per input character.
_CLASSIFY_BATCH_SIZE = 1 << 12


def character_classes() -> np.ndarray:
    """Return the class of every code point, using the ``tokenizers`` library's Unicode version."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    negated_patterns = {_LETTER: r"\P{L}+", _NUMBER: r"\P{N}+", _SPACE: r"\S+"}
    class_filters = {
        char_class: Replace(Regex(pattern), "")
        for char_class, pattern in negated_patterns.items()
    }
    for code_points in np.arange(len(classes), dtype="<u4").reshape(
        -1, _CLASSIFY_BATCH_SIZE
    ):
        characters = code_points.tobytes().decode("utf-32-le", "ignore")
        for char_class, class_filter in class_filters.items():
            classes[_code_points(class_filter.normalize_str(characters))] = char_class
    return classes


def word_bounds(
    data: np.ndarray,
    text_offsets: np.ndarray,
    classes: np.ndarray,
    special_tokens: Iterable[bytes],
) -> np.ndarray:
    """Return the start offset of each word in ``data``, followed by the end offset of the last.

    ``data`` holds UTF-8 texts delimited by ``text_offsets``. Each occurrence of a special token is
    a single word and acts as a text boundary on both sides.
    """
    special_spans = _find_special_tokens(data, text_offsets, special_tokens)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = is_text_boundary[
        [offset for span in special_spans for offset in span]
    ] = True
    byte_classes = _byte_classes(data, classes)
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]
    # Split off the last character of a whitespace run; if it is a space, it prefixes the next word.
    is_space = byte_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    is_word_boundary[:-2] |= is_last_space & (data[:-1] < 0x80)
    multibyte_ends = np.flatnonzero(is_last_space & (data[:-1] >= 0x80))
    is_word_boundary[
        np.where(
            data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
        )
    ] = True
    is_word_boundary[1:-1] &= ~(is_last_space & (data[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_word_boundary[:-1] & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        match_starts = apostrophes
        for i in range(1, len(contraction)):
            match_starts = match_starts[~is_text_boundary[match_starts + i]]
            match_starts = match_starts[data[match_starts + i] == contraction[i]]
        (
            is_word_boundary[match_starts + 1],
            is_word_boundary[match_starts + len(contraction)],
        ) = (False, True)
    for start, end in special_spans:
        is_word_boundary[start + 1 : end] = False
    return np.flatnonzero(is_word_boundary)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(bytearray(data).translate(classes[:256]), np.uint8)
    multibyte_indices = np.flatnonzero(data >= 0x80)
    code_points = _code_points(data[multibyte_indices].tobytes().decode())
    byte_classes[multibyte_indices] = np.repeat(
        classes[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return byte_classes


def _find_special_tokens(
    data: np.ndarray, text_offsets: np.ndarray, special_tokens: Iterable[bytes]
) -> list[tuple[int, int]]:
    pattern = b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    find_matches = re.compile(pattern).finditer
    text_spans = pairwise(text_offsets.tolist()) if pattern else ()
    return [
        match.span()
        for start, end in text_spans
        for match in find_matches(data, start, end)
    ]
