"""Validate vector columns and convert them between Arrow lists and matrices."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-empty and has no null, NaN or infinite values.

    Both checks support codegen, unlike a higher-order function. They rely on NaN sorting above
    infinity, and on ``array_contains`` returning null for an absent value if the array has a null.
    """
    below_infinity = F.array_max(vector) < math.inf
    has_negative_infinity = F.array_contains(vector, F.lit(-math.inf).cast("float"))
    return F.coalesce(below_infinity & ~has_negative_infinity, F.lit(False))


def is_valid_vector(vector: Column, width: int) -> Column:
    """Return whether a vector has exactly ``width`` values, all finite; never null."""
    return (F.size(vector) == width) & is_finite(vector)


def is_searchable(encoder_name: str, width: int) -> Column:
    """Return whether an index row has a valid embedding from the given encoder; never null."""
    return F.col("encoder").eqNullSafe(encoder_name) & is_valid_vector(
        F.col("embedding"), width
    )


def vector_status(encoder_name: str, width: int) -> Column:
    """Return ``ok`` for a searchable index row, otherwise the first validation failure."""
    vector = F.col("embedding")
    return (
        F.when(~F.col("encoder").eqNullSafe(encoder_name), "other_encoder")
        .when(vector.isNull(), "no_vector")
        .when(F.size(vector) != width, "wrong_width")
        .when(~is_finite(vector), "not_finite")
        .otherwise("ok")
    )


def vector_hash(vector: Column) -> Column:
    """Return a 128-bit hash of a valid vector, which is much cheaper than casting it to string."""
    return F.array(F.xxhash64(vector), F.xxhash64(F.reverse(vector), F.size(vector)))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null vectors of equal width to a matrix with one row per vector."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_sorted_matrix(vectors: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Return ``to_matrix(vectors)[order]`` for a full permutation, with one copy instead of two."""
    blocks = [to_matrix(chunk) for chunk in vectors.chunks if len(chunk)]
    matrix = np.empty((len(order), blocks[0].shape[1]), blocks[0].dtype)
    for block, target_rows in zip(
        blocks, np.split(order.argsort(), np.cumsum(list(map(len, blocks))))
    ):
        matrix[target_rows] = block
    return matrix


def from_matrix(
    matrix: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to Arrow lists, with nulls where ``valid_mask`` is false."""
    if valid_mask is None:
        valid_mask = np.ones(len(matrix), bool)
    offsets = np.concatenate([[0], np.cumsum(valid_mask) * matrix.shape[1]]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, matrix[valid_mask].ravel(), mask=pa.array(~valid_mask)
    )


def to_bytes(vectors: pa.Array) -> pa.Array:
    """Serialise non-null vectors to bytes, which Parquet writes and reads far faster than lists."""
    values = vectors.flatten().to_numpy()
    offsets = vectors.offsets.to_numpy()
    buffers = [
        None,
        pa.py_buffer((offsets - offsets[0]) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.BinaryArray.from_buffers(pa.binary(), len(vectors), buffers)


def from_bytes(packed: pa.BinaryArray, value_type: pa.DataType) -> pa.ListArray:
    """Deserialise the output of ``to_bytes`` without copying the vector values."""
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(packed) + 1, 4 * packed.offset)
    offsets = offsets // value_type.byte_width
    values = pa.Array.from_buffers(value_type, offsets[-1], [None, data])
    return pa.ListArray.from_arrays(offsets, values)
