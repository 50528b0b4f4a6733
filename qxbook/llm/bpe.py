"""Byte-level BPE encoding and decoding with a tokenization automaton.

Token ids are packed into binary values, four little-endian bytes per id, which is the format that
trainers memory-map. ``unpack_token_ids`` converts such a value to an array.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qxbook.llm.automaton import Automaton, compile_merges
from qxbook.llm.presplit import character_classes, word_bounds
from qxbook.llm.texts import (
    Batches,
    from_byte_buffer,
    to_byte_buffer,
    slice_batches,
    clean_text,
)

ID_BYTES = 4
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Larger slices have a higher share of duplicate words, which are encoded only once.
_SLICE_BYTES = 1 << 21


@dataclass(frozen=True)
class Tokenizer:
    """A compiled vocabulary. ``labels`` maps every id to its bytes, including special tokens."""

    automaton: Automaton
    classes: np.ndarray
    special: dict[bytes, int]
    labels: list[bytes]


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load and compile a byte-level BPE file in the JSON format of the ``tokenizers`` library.

    Defaults to ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``. Only the driver reads the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return _compile_tokenizer(Path(path).read_text(encoding="utf-8"))


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row's ``text`` without a shuffle, returning ``doc_id`` and ``token_ids``.

    Special tokens are not added, but any that appear in the text are mapped to their ids. Null or
    empty text produces no ids, and nothing is truncated. Rows are encoded independently, even if
    ``doc_id`` is null or duplicated; empty input produces empty output. The broadcast size is
    bounded by the vocabulary size.
    """
    texts = docs.select(F.col("doc_id").cast("long"), clean_text())
    return texts.mapInArrow(
        make_batch_encoder(docs.sparkSession, tokenizer),
        "doc_id long, token_ids binary",
    )


def make_batch_encoder(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[Batches], Batches]:
    """Return the batch function behind ``encode``, for chaining steps in one Python worker."""
    tokenizer_state = (tuple(tokenizer.automaton), tokenizer.classes, tokenizer.special)
    broadcast_state = spark.sparkContext.broadcast(tokenizer_state)

    def encode_batches(batches: Batches) -> Batches:
        tables, char_classes, special_tokens = broadcast_state.value
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            ids = _encode_texts(
                batch["text"], Automaton(*tables), char_classes, special_tokens
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})

    return encode_batches


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode packed token ids, returning ``doc_id``, ``token_ids`` and ``text``.

    Null ids decode to an empty string and unknown ids are skipped. Invalid UTF-8, such as from a
    sequence split mid-character, is replaced with U+FFFD.
    """
    broadcast_labels = encoded_df.sparkSession.sparkContext.broadcast(
        [*tokenizer.labels, b""]
    )

    def decode_batches(batches: Batches) -> Batches:
        labels = pa.array(broadcast_labels.value, pa.large_binary())
        for batch in slice_batches(batches, "token_ids"):
            packed, offsets = to_byte_buffer(batch["token_ids"].fill_null(b""))
            data, token_offsets = to_byte_buffer(
                labels.take(np.minimum(packed.view("<u4"), len(labels) - 1))
            )
            raw_texts = from_byte_buffer(
                data, token_offsets[offsets // ID_BYTES]
            ).to_pylist()
            texts = pa.array(
                [raw.decode(errors="replace") for raw in raw_texts], pa.string()
            )
            yield batch.append_column("text", texts)

    tokens_df = encoded_df.select(F.col("doc_id").cast("long"), "token_ids")
    return tokens_df.mapInArrow(
        decode_batches, "doc_id long, token_ids binary, text string"
    )


def pack_token_id(token_id: int) -> bytes:
    """Serialize one token id in the packed binary format."""
    return token_id.to_bytes(ID_BYTES, "little")


def unpack_token_ids(token_ids: Column | str) -> Column:
    """Unpack binary token ids into an integer array; null becomes an empty array."""

    def unpack(values: pa.Array) -> pa.Array:
        packed, offsets = to_byte_buffer(values.fill_null(b""))
        return pa.ListArray.from_arrays(
            (offsets // ID_BYTES).astype(np.int32), packed.view("<i4")
        )

    return F.arrow_udf(unpack, "array<int>")(token_ids)


def _encode_texts(
    texts: pa.Array,
    automaton: Automaton,
    char_classes: np.ndarray,
    special_tokens: dict[bytes, int],
) -> pa.Array:
    """Encode texts to packed token ids, running the automaton once per distinct word."""
    data, text_offsets = to_byte_buffer(texts)
    word_offsets = word_bounds(data, text_offsets, char_classes, special_tokens)
    words = from_byte_buffer(data, word_offsets).dictionary_encode()
    tokens, token_offsets = automaton.encode(*to_byte_buffer(words.dictionary))
    packed = from_byte_buffer(tokens.astype("<u4"), token_offsets * ID_BYTES)
    for label, token_id in special_tokens.items():
        packed = pc.if_else(
            pc.equal(words.dictionary, label), pack_token_id(token_id), packed
        )
    ids, id_offsets = to_byte_buffer(packed.take(words.indices))
    return from_byte_buffer(
        ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
    )


@lru_cache(maxsize=2)
def _compile_tokenizer(definition: str) -> Tokenizer:
    config = json.loads(definition)
    _validate_byte_level_config(config)
    char_to_byte = _byte_alphabet()

    def to_bytes(token: str) -> bytes:
        return bytes(char_to_byte[character] for character in token)

    model = config["model"]
    vocab = {to_bytes(token): token_id for token, token_id in model["vocab"].items()}
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    labels = [b""] * (max([*vocab.values(), *special_tokens.values()]) + 1)
    for label, token_id in [*vocab.items(), *special_tokens.items()]:
        labels[token_id] = label
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    automaton = compile_merges(
        vocab, [(to_bytes(left), to_bytes(right)) for left, right in pairs]
    )
    return Tokenizer(automaton, character_classes(), special_tokens, labels)


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by vocabulary files.

    Printable Latin-1 bytes represent themselves; the rest use code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(0x100 + n): b for n, b in enumerate(unprintable)
    }


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalisation or options is supported"
        )
