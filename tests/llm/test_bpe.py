"""Test the automaton against naive BPE, and encoding and packing against the tokenizers library."""

import hashlib
import itertools
import os
import random
import struct
import zlib

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from qxbook.llm import bpe, queries
from qxbook.llm.automaton import compile_merges
from qxbook.llm.packing import assemble_sequences, pack_sequences, pack_texts
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_dicts, collect_sorted_tuples

FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0 　a'é1²漢😀.=-<l\0",
    "aa",
    "'s",
    "re",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    return tokenizers.Tokenizer.from_file(path)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def apply_merges_in_order(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for merge in merges:
        i = 0
        while i < len(tokens) - 1:
            if (tokens[i], tokens[i + 1]) == merge:
                tokens[i : i + 2] = [b"".join(merge)]
            i += 1
    return tokens


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14))
def test_automaton_matches_naive_bpe(index_pairs):
    vocab = {bytes([byte]): byte for byte in range(256)}
    known_tokens = [b"a", b"b"]
    merges = []
    for left, right in index_pairs:
        merge = (
            known_tokens[left % len(known_tokens)],
            known_tokens[right % len(known_tokens)],
        )
        if (token := b"".join(merge)) not in vocab and len(token) < 8:
            vocab[token] = len(vocab)
            known_tokens.append(token)
            merges.append(merge)
    words = [
        bytes(word) for n in range(1, 9) for word in itertools.product(b"ab", repeat=n)
    ]
    byte_offsets = np.cumsum([0, *map(len, words)])
    token_ids, token_offsets = compile_merges(vocab, merges).encode(
        np.frombuffer(b"".join(words), "u1"), byte_offsets
    )
    actual = [
        token_ids[start:end].tolist()
        for start, end in itertools.pairwise(token_offsets)
    ]
    assert actual == [
        [vocab[token] for token in apply_merges_in_order(word, merges)]
        for word in words
    ]


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(spark, library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(4000)]
    texts += [
        f"a{c}'s  {c}1{c}\n\n{c}"
        for c in map(chr, [*range(0, 0xD800, 23), *range(0xE000, 0x34000, 97)])
    ]
    texts += [None, "", "a" * 20_001, "=" * 777, generate_text(1, 200_000)]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    tokenizer = bpe.load_tokenizer()
    encoded_df = with_conflicting_columns(
        bpe.encode(make_documents_df(spark, rows), tokenizer)
    )
    actual = collect_sorted_tuples(
        bpe.decode(encoded_df, tokenizer),
        "doc_id",
        bpe.unpack_token_ids("token_ids"),
        "text",
    )
    expected = [
        (doc_id, encode_token_ids(library, text), text or "") for doc_id, text in rows
    ]
    assert actual == sorted(expected, key=lambda row: -1 if row[0] is None else row[0])


def test_decode_handles_null_unknown_and_truncated_ids(spark, library):
    truncated_ids = encode_token_ids(library, "a漢")[:-1]
    rows = [
        (1, None),
        (2, pack_token_ids([64, 99_999, 65])),
        (3, pack_token_ids(truncated_ids)),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids binary")
    actual = collect_sorted_tuples(
        bpe.decode(encoded_df, bpe.load_tokenizer()), "doc_id", "text"
    )
    assert actual == [(1, ""), (2, "ab"), (3, library.decode(truncated_ids))]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_sample_round_trips_without_shuffle(spark, samples, library):
    result_df = queries.token_round_trip(spark, str(samples / "sf0.001"))
    assert "Exchange" not in get_physical_plan(result_df)
    expected = []
    for doc in read_sample_rows(samples, "documents"):
        token_ids = encode_token_ids(library, doc["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(token_ids), doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_packing_and_padding_match_hand_computed_values(spark):
    rows = [
        (7, pack_token_ids([10, 11, 12])),
        (8, None),
        (None, pack_token_ids([20, 21, 22, 23, 24])),
        (8, b""),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids binary").coalesce(
        1
    )
    segments_df = pack_sequences(
        with_conflicting_columns(encoded_df), sequence_length=4
    )
    assert collect_sorted_tuples(
        segments_df, "sequence_id", "offset", "doc_id", "start", "length", "doc_tokens"
    ) == [
        (0, 0, 7, 0, 4, 4),
        (1, 0, 8, 0, 1, 1),
        (1, 1, None, 0, 3, 6),
        (2, 0, None, 3, 3, 6),
        (2, 3, 8, 0, 1, 1),
    ]
    padded_df = assemble_sequences(pack_sequences(encoded_df, 9), 9, padding_id=99)
    assert collect_sorted_tuples(
        padded_df, "sequence_id", bpe.unpack_token_ids("token_ids"), "boundaries.offset"
    ) == [
        (0, [10, 11, 12, 1, 1, 20, 21, 22, 23], [0, 4, 5]),
        (1, [24, 1, 1, *[99] * 6], [0, 2]),
    ]
    assert collect_sorted_tuples(
        assemble_sequences(pack_sequences(encoded_df, 8), 8), "n_tokens", "token_ids"
    )[0] == (4, pack_token_ids([23, 24, 1, 1]))


def test_packing_is_contiguous_and_lossless_across_partitions(spark, library):
    rows = [
        *((n, generate_text(n, n * 7)) for n in range(60)),
        (60, None),
        (61, ""),
        (62, generate_text(1, 30_000)),
    ]
    segments = collect_dicts(
        pack_texts(make_documents_df(spark, rows, partitions=7), bpe.load_tokenizer())
    )
    position = 0
    tokens_by_doc = dict.fromkeys(dict(rows), b"")
    for segment in sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    ):
        assert divmod(position, 2048) == (segment["sequence_id"], segment["offset"])
        assert 0 < segment["length"] <= 2048 - segment["offset"]
        assert 4 * segment["start"] == len(tokens_by_doc[segment["doc_id"]])
        position += segment["length"]
        tokens_by_doc[segment["doc_id"]] += segment["token_ids"]
    assert tokens_by_doc == {
        doc_id: pack_token_ids([*encode_token_ids(library, text), 1])
        for doc_id, text in rows
    }


def test_sample_checksums_match_reference_tokenizer(spark, samples, library):
    token_ids_by_doc = {
        doc["doc_id"]: [*encode_token_ids(library, doc["text"]), 1]
        for doc in read_sample_rows(samples, "documents")
    }
    segments = collect_sorted_tuples(
        queries.packed_sequences(spark, str(samples / "sf0.001"))
    )
    assert sum(segment[2] for segment in segments) == sum(
        map(len, token_ids_by_doc.values())
    )
    for doc_id, start, length, checksum, doc_tokens, *_ in segments:
        assert checksum == zlib.crc32(
            pack_token_ids(token_ids_by_doc[doc_id][start : start + length])
        )
        assert doc_tokens == len(token_ids_by_doc[doc_id])


def test_empty_input(spark):
    tokenizer = bpe.load_tokenizer()
    encoded_df = bpe.encode(make_documents_df(spark, []), tokenizer)
    assert (
        collect_dicts(bpe.decode(encoded_df, tokenizer))
        == collect_dicts(assemble_sequences(pack_sequences(encoded_df)))
        == []
    )
