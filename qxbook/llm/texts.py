"""Whole texts as columns, and as Arrow and NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Working arrays are a small multiple of this, which bounds a task's memory and suits the caches.
_SLICE_BYTES = 1 << 20


def clean_text(name: str = "text") -> Column:
    """A text column with null as the empty text, and U+FFFD for bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def slice_batches(
    batches: Batches, column: str = "text", size: int = _SLICE_BYTES
) -> Batches:
    """Cut batches between rows into slices with about ``size`` bytes in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds(lengths_to_offsets(lengths)[:-1] // size)
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Recut batches that are sorted by a number, so that no run of one number is split."""
    held = []
    for batch in batches:
        batch = pa.concat_batches([*held, batch])
        last_run = run_bounds(batch[key].to_numpy())[-2]
        held = [batch.slice(last_run)]
        if last_run:
            yield batch.slice(0, last_run)
    yield from held


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the end of the last."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive pieces starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of text or binary values end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between consecutive offsets, as binary values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Every run of ``width`` bytes, at most 7, as a number whose last byte is the lowest."""
    windows = np.zeros(
        max(len(data) - width + 1, 0), np.uint32 if width <= 4 else np.int64
    )
    for place in range(width):
        windows <<= 8
        windows |= data[place : place + len(windows)]
    return windows


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between ASCII white space of all texts in order, and the row of each."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    rows = pc.list_parent_indices(parts).filter(real)
    return words.filter(real).dictionary_encode(), rows.to_numpy()


def window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Number every run of ``width`` ids so that exactly the equal runs get the same number."""
    windows = ids[: max(len(ids) - width + 1, 0)].astype(np.int64)
    for place in range(1, width):
        windows, _ = pd.factorize(windows << 32 | ids[place : place + len(windows)])
    return windows


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def compress(texts: pa.Array) -> pa.Array:
    """Shrink each text for a shuffle, whose own codec is fast but gains little on prose."""
    compressor = zstandard.ZstdCompressor()
    return pa.array(
        map(compressor.compress, texts.cast(pa.binary()).to_pylist()), pa.binary()
    )


def decompress(packed: Iterable[pa.Scalar]) -> pa.Array:
    """The texts that ``compress`` was given."""
    decompressor = zstandard.ZstdDecompressor()
    return pa.array(
        [decompressor.decompress(value.as_py()) for value in packed], pa.string()
    )


def compress_column(text: Column) -> Column:
    """``compress`` as a column; the text must not be null."""
    return F.arrow_udf(compress, "binary")(text)
