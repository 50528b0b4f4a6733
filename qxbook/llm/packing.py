"""Pack documents into fixed-length training sequences by concatenating and splitting tokens."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qxbook.llm.bpe import ID_BYTES, Tokenizer, make_batch_encoder, pack_token_id
from qxbook.llm.texts import Batches, lengths_to_offsets, to_byte_buffer, clean_text
from qxbook.scaleout.scratch import written

SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 1

_OFFSETS_SCHEMA = "doc_id long, token_ids binary, before long, doc_tokens long"


def pack_sequences(
    encoded_df: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Append the separator to each row's ``token_ids`` and split the concatenation into sequences.

    Returns one row per document segment in a sequence: ``doc_id``, ``start`` (token offset in the
    document), ``length``, ``token_ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` (token
    offset in the sequence). Every sequence except the last is full.

    The first pass computes each row's offset within its partition and materializes it, so that task
    retries cannot change it. A prefix sum over the partition totals, one row per partition, then
    gives global offsets without shuffling any tokens. Partitions are ordered by their minimum
    ``doc_id`` and preserve row order, so the layout is deterministic for the same files and splits.

    A row with null or empty ``token_ids`` contributes only the separator, and a long row spans
    multiple sequences. All rows are packed, including those with null or duplicate IDs. Empty input
    produces empty output.
    """
    token_ids = F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
    offsets_df = encoded_df.select(F.col("doc_id").cast("long"), token_ids).mapInArrow(
        _add_token_offsets, _OFFSETS_SCHEMA
    )
    return _split_into_sequences(offsets_df, sequence_length, separator_id)


def pack_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenize ``text`` and pack it like ``pack_sequences``, using one Python worker per task.

    A null text is treated as empty.
    """
    encode = make_batch_encoder(docs.sparkSession, tokenizer)
    texts_df = docs.select(F.col("doc_id").cast("long"), clean_text())
    offsets_df = texts_df.mapInArrow(
        lambda batches: _add_token_offsets(encode(batches)), _OFFSETS_SCHEMA
    )
    return _split_into_sequences(offsets_df, sequence_length, separator_id)


def assemble_sequences(
    segments_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids`` and ``boundaries``.

    A short sequence is padded to ``sequence_length`` unless its own length is a power of two.
    ``boundaries`` lists each segment's ``offset``, ``length``, ``doc_id`` and ``start``, for
    building attention masks during training. A sequence has at most as many segments as tokens.
    """
    segment = F.struct("offset", "length", "doc_id", "start", "token_ids")
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(segment)).alias("pieces"),
    )
    padding_length = F.when(
        F.bit_count("n_tokens") > 1, sequence_length - F.col("n_tokens")
    ).otherwise(0)
    padding = F.substring(
        F.lit(pack_token_id(padding_id) * sequence_length),
        1,
        (padding_length * ID_BYTES).cast("int"),
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.concat(token_ids, padding).alias("token_ids"),
        F.transform("pieces", lambda x: x.dropFields("token_ids")).alias("boundaries"),
    )


def _add_token_offsets(batches: Batches) -> Batches:
    """Add each row's token offset within the partition and its length including the separator."""
    running_total = 0
    for batch in batches:
        lengths = np.diff(to_byte_buffer(batch["token_ids"])[1]) // ID_BYTES + 1
        *offsets, running_total = running_total + lengths_to_offsets(lengths)
        batch_with_offsets = batch.append_column(
            "before", pa.array(offsets, pa.int64())
        )
        yield batch_with_offsets.append_column("doc_tokens", lengths)


def _split_into_sequences(
    offsets_df: DataFrame, sequence_length: int, separator_id: int
) -> DataFrame:
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    ids_with_separator = F.concat(
        "token_ids", F.lit(pack_token_id(separator_id))
    ).alias("ids")
    partition_id = F.spark_partition_id().alias("part")
    offsets_df = written(
        offsets_df.select(
            "doc_id", ids_with_separator, partition_id, "before", "doc_tokens"
        )
    )
    partition_totals_df = offsets_df.groupBy("part").agg(
        F.sum("doc_tokens").alias("total"), F.min("doc_id").alias("low")
    )
    running_total = F.sum("total").over(Window.orderBy("low", "part"))
    partition_offsets_df = partition_totals_df.select(
        "part", (running_total - F.col("total")).alias("origin")
    )
    sequence_ids = (
        f"sequence(first DIV {sequence_length:d}, (end - 1) DIV {sequence_length})"
    )
    segment_end = f"least(end, (sequence_id + 1) * {sequence_length})"
    return (
        offsets_df.join(F.broadcast(partition_offsets_df), "part")
        .selectExpr(
            "*", "origin + before AS first", "origin + before + doc_tokens AS end"
        )
        .selectExpr("*", f"explode({sequence_ids}) AS sequence_id")
        .selectExpr("*", f"greatest(first, sequence_id * {sequence_length}) AS cut")
        .selectExpr("*", "cut - first AS start", f"{segment_end} - cut AS length")
        .selectExpr(
            "doc_id",
            "start",
            "length",
            f"substring(ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES})) AS token_ids",
            "doc_tokens",
            "sequence_id",
            f"cut % {sequence_length} AS offset",
        )
    )
