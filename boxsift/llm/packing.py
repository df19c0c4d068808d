"""Pack documents into training sequences by concatenating all token ids and splitting every ``length`` tokens.

The first pass tokenizes each document and records its offset within its run (the rows that one task read
consecutively). A prefix sum over the run totals makes the offsets global, and the second pass splits documents at
sequence boundaries. Token ids are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import suppress
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from boxsift.functions.python import iter_key_runs
from boxsift.llm.batches import (
    Ragged,
    to_ragged_buffer,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
)
from boxsift.llm.columns import create_literal_df
from boxsift.llm.encoding import supports_per_word_encoding, make_text_encoder
from boxsift.sources.scratch import materialize

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"

_SLICE_BYTES = 2 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 1024,
    eos_id: int = 0,
    in_file_order: bool = False,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (the part of a document within one sequence).

    A piece covers ``length`` of its document's ``doc_tokens`` tokens from ``start``, and sits at ``offset`` in sequence
    ``sequence_id``. ``ids`` holds its token ids as little-endian uint32. Only the last sequence can be incomplete.

    ``eos_id`` is appended to every document, so a null or empty text yields only that token. Rows are packed in
    partition order. Spark orders input files by size, so for a table that was written sorted, set ``in_file_order`` to
    pack by file path and file offset instead. Duplicate rows are each packed, document ids are passed through and may
    be null, other columns are ignored, and empty input returns no rows.
    """
    if length < 1:
        raise ValueError("A sequence must have room for at least one token.")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    id_type = "H" if max(tokenizer.get_vocab_size() - 1, eos_id) < 1 << 16 else "I"
    texts = docs.select(
        _run_key(docs, in_file_order).alias("run"), col("doc_id").cast("bigint"), "text"
    )
    tokenized = materialize(_tokenize(texts, tokenizer, id_type, eos_id))

    # Safe to collect and broadcast: there are only two numbers per input split.
    runs = (
        tokenized.groupBy("run").agg(F.sum("doc_tokens").alias("total")).orderBy("run")
    )
    run_totals = dict(runs.select(xxhash64("run"), "total").collect())
    start_records = [
        {"run": run, "run_start": start}
        for run, start in zip(run_totals, accumulate(run_totals.values(), initial=0))
    ]
    run_starts = broadcast(
        create_literal_df(
            docs.sparkSession, start_records, "run: bigint, run_start: bigint"
        )
    )
    positioned_docs = (
        tokenized.withColumn("run", xxhash64("run"))
        .join(run_starts, "run")
        .select(
            "doc_id", (col("run_start") + col("offset_in_run")).alias("position"), "ids"
        )
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_at_sequence_boundaries(batch, length, id_type)
            for batch in split_batches(batches, "ids", _SLICE_BYTES)
        )

    return positioned_docs.mapInArrow(split_documents, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ``ids``, ``n_tokens`` before padding and document ``boundaries``.

    An incomplete sequence is padded to ``length``, unless its token count is a power of two.
    """
    piece_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece_struct)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    n_padding = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(length - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), n_padding))
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    boundaries = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        "n_tokens",
        boundaries.alias("boundaries"),
    )


def _run_key(docs: DataFrame, in_file_order: bool) -> Column:
    """Return a run key that sorts in packing order. Falls back to the partition id if there is no file metadata."""
    if in_file_order:
        with suppress(AnalysisException):
            metadata = docs.metadataColumn("_metadata")
            return format_string(
                "%s %020d %010d",
                metadata.file_path,
                metadata.file_block_start,
                spark_partition_id(),
            )
    return format_string("%010d", spark_partition_id())


def _tokenize(
    texts: DataFrame, tokenizer: Tokenizer, id_type: str, eos_id: int
) -> DataFrame:
    # Broadcast so each worker reuses one tokenizer across tasks; every extra instance would leak its word cache.
    broadcast_tokenizer = texts.sparkSession.sparkContext.broadcast(tokenizer)
    encode_per_word = supports_per_word_encoding(tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, tokens_per_run = None, Counter()
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            encode = encode or make_text_encoder(
                broadcast_tokenizer.value, encode_per_word, id_type
            )
            ids = encode(batch["text"])
            ids = Ragged(
                np.insert(ids.values, ids.offsets[1:], eos_id),
                lengths_to_offsets(ids.lengths + 1),
            )
            offsets = ids.offsets[:-1].copy()
            for run, first_row, n_rows in iter_key_runs(batch, ["run"]):
                offsets[first_row : first_row + n_rows] += (
                    tokens_per_run[run] - ids.offsets[first_row]
                )
                tokens_per_run[run] += (
                    ids.offsets[first_row + n_rows] - ids.offsets[first_row]
                )
            yield pa.record_batch(
                [batch["run"], batch["doc_id"], offsets, ids.lengths, ids.to_binary()],
                ["run", "doc_id", "offset_in_run", "doc_tokens", "ids"],
            )

    return texts.mapInArrow(
        tokenize_batches,
        "run string, doc_id bigint, offset_in_run bigint, doc_tokens bigint, ids binary",
    )


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, length: int, id_type: str
) -> pa.RecordBatch:
    ids = to_ragged_buffer(batch["ids"], f"<{id_type}")
    doc_starts = batch["position"].to_numpy()
    doc_ends = doc_starts + ids.lengths
    n_pieces = (doc_ends - 1) // length - doc_starts // length + 1
    doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
    sequence_ids = concat_ranges(doc_starts // length, n_pieces)
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * length)
    piece_lengths = (
        np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * length) - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": piece_lengths,
            "doc_tokens": ids.lengths[doc_idx],
            "sequence_id": sequence_ids,
            "offset": piece_starts % length,
            "ids": Ragged(
                ids.values.astype("<u4"), lengths_to_offsets(piece_lengths)
            ).to_binary(),
        }
    )
