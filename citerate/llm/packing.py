"""Pack tokenised documents into training sequences using best-fit-decreasing bin packing.

Pieces of equal length are interchangeable, so the packing is planned on a histogram of their
lengths (Krell et al., 2021). The plan size depends only on the sequence length, not on the corpus
size. Each piece is then assigned to a planned slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citerate.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, ranges
from citerate.llm.text import iter_text_slices
from citerate.llm.tokens import TokenEncoder
from citerate.runtime import materialize, store, get_parallelism

CAPACITY = 2048

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 4 * 2**20


class Run(NamedTuple):
    """A rank range of same-length pieces, assigned to consecutive sequences ``per_sequence`` each."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, eos_token_id: int = 0
) -> DataFrame:
    """Return the pieces of all documents with their token ids, sequence ids and offsets."""
    return assign_to_sequences(
        split_into_pieces(docs, tokenizer, capacity, eos_token_id), capacity
    )


def split_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, eos_token_id: int = 0
) -> DataFrame:
    """Tokenise each row, append ``eos_token_id``, and split into pieces every ``capacity`` tokens.

    ``tokenizer`` is the content of a tokenizer file. Each piece has a ``doc_id``, a 0-based
    ``piece`` index, its ``start`` token offset in the document, its ``length``, and its
    ``token_ids`` as little-endian unsigned 32-bit integers. A null or empty text yields one piece
    containing only ``eos_token_id``. Duplicate rows and rows with a null id are processed
    normally. Other columns are not read.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TokenEncoder(tokenizer))

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            token_ids, n_tokens = encoder.value.encode(batch["text"])
            token_ids = np.insert(token_ids, n_tokens.cumsum(), eos_token_id).astype(
                _TOKEN_ID_DTYPE, copy=False
            )
            n_pieces = n_tokens // capacity + 1
            row_indices = lengths_to_segment_ids(n_pieces)
            piece_indices = ranges(0, n_pieces)
            lengths = np.minimum(
                n_tokens[row_indices] + 1 - piece_indices * capacity, capacity
            )
            byte_offsets = (
                lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "token_ids": pa.Array.from_buffers(
                        pa.binary(), len(row_indices), buffers
                    ),
                }
            )

    return docs.selectExpr("bigint(doc_id)", "string(text)").mapInArrow(
        encode_and_split, _PIECES_SCHEMA
    )


def assign_to_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both 0-based without gaps.

    Pieces are shuffled once, with all their columns. Pieces of the same length are ranked by a hash
    of ``doc_id`` and ``piece``, so the result does not depend on the partitioning, except that
    pieces with the same ``length``, ``doc_id`` and ``piece`` may swap positions.
    """
    spark = pieces.sparkSession
    # Bucket by the leading hash bits so that one task can sort a bucket even if lengths are skewed.
    range_bits = (4 * get_parallelism(spark)).bit_length()
    piece_hash = F.xxhash64("doc_id", "piece")
    bucketed_pieces = store(
        pieces.select(F.struct("*").alias("row"), "length", piece_hash.alias("ticket")),
        "pieces",
    ).withColumn("range", F.shiftright("ticket", 64 - range_bits))
    counts = materialize(bucketed_pieces.groupBy("length", "range").count())
    runs = plan_best_fit(
        dict(counts.groupBy("length").sum("count").collect()), capacity
    )
    columns = np.array(runs, np.int64).reshape(-1, len(Run._fields)).T
    plan = spark.createDataFrame(pa.table(list(columns), names=Run._fields))

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("range"))
    bucket_offsets = counts.select(
        "length", "range", (running_count - F.col("count")).alias("earlier")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "range").orderBy("ticket")
    )
    assignments = (
        bucketed_pieces.join(bucket_offsets.hint("shuffle_hash"), ["length", "range"])
        .withColumn("rank", F.col("earlier") + rank_in_bucket - 1)
        .join(F.broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    assigned_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assignments.select(assigned_row.alias("row")).select("row.*")


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return each sequence's ``token_ids``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ),
            "pieces.doc_id",
            "pieces.offset",
        )
        .toDF("sequence_id", "token_ids", "doc_ids", "offsets")
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Assign each piece, longest first, to the sequence with the least free space that fits it.

    Sequences with the same contents form a group that is filled in one step. Each length adds at
    most two groups, and filling a whole group more than halves its free space, so the plan has
    O(capacity × log(capacity)) runs.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must hold between 1 and {capacity} tokens")
    runs: list[Run] = []
    # Groups are (free space, first sequence id, size). Start with one empty sequence per piece.
    groups = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, group_size = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            n_used = min(group_size, (count - rank) // per_sequence)
            runs.append(
                Run(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            insort(groups, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < group_size:
                insort(
                    groups, (free_space, first_sequence + n_used, group_size - n_used)
                )
    return runs
