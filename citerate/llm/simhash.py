"""Near-duplicate detection with SimHash fingerprints.

Texts are read once. Fingerprints are then deduplicated, so a group of exact duplicates costs no
more than one document. Distinct fingerprints are bucketed so that every pair within the Hamming
radius shares a bucket (Manku, Jain and Das Sarma, 2007). They are compared within each bucket in
bit-sliced form, and only a spanning forest of the matching pairs is emitted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citerate.functions.batches import gather
from citerate.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, ranges
from citerate.llm.bit_slices import WIDTH, find_pairs_within_radius
from citerate.llm.components import EDGES_SCHEMA, UnionFind, connected_components
from citerate.llm.frames import content_hash, skew_join
from citerate.llm.text import map_texts, split_words
from citerate.runtime import broadcast_if_small, materialize

_MEAN_BUCKET_SIZE = 2048
_MAX_TABLES = 256
_ROWS_PER_BATCH = 2**16


@dataclass(frozen=True)
class SimHashSettings:
    """Words per shingle, maximum Hamming distance for a match, and the bucket split threshold.

    Buckets with more than ``bucket_rows`` fingerprints are split across tasks, which does not
    affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    bucket_rows: int = 8192

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bucket_rows) < 1
            or not 0 <= self.max_distance < WIDTH
        ):
            raise ValueError(f"unusable settings: {self}")

    def fingerprint(self) -> Column:
        """Return the SimHash of ``text``: the bits set in over half of its XXH64 shingle hashes.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text with too few words
        forms a single shingle, and a null or blank text has fingerprint zero.
        """
        return map_texts(partial(_compute_fingerprints, self.shingle_words), "bigint")


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``component_size`` and ``root`` per row.

    Rows are grouped into connected components of near-duplicates. ``component_id`` is the minimum
    ``doc_id``, or null if all ids are null. ``root`` is the minimum fingerprint, which identifies
    the component even when ids are not unique. Null and blank texts count as duplicates of each
    other, as do repeated rows. Only ``doc_id`` and ``text`` are read.
    """
    fingerprints = materialize(
        docs.select("doc_id", settings.fingerprint().alias("fingerprint"))
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least"), F.count("*").alias("rows")
        )
    )
    n_distinct, n_rows = distinct.agg(
        F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))
    ).first()
    roots = connected_components(link_fingerprints(distinct, n_distinct, settings))
    with_roots = materialize(
        distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint",
            "least",
            "rows",
            F.coalesce("root", "fingerprint").alias("root"),
        )
    )
    components = with_roots.groupBy("root").agg(
        F.min("least").alias("component_id"), F.sum("rows").alias("component_size")
    )
    with_components = materialize(
        skew_join(with_roots, components, "root", "component_size", n_rows)
    )
    return skew_join(
        fingerprints, with_components, "fingerprint", "rows", n_rows
    ).select("doc_id", "fingerprint", "component_id", "component_size", "root")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate to one row per component, choosing the minimum id and keeping all columns.

    Exactly one row is kept even when ids are null or duplicated.
    """
    members = group_near_duplicates(docs, settings).withColumnRenamed("doc_id", "id")
    members = materialize(members.withColumn("leads", F.expr("id <=> component_id")))
    flagged_ids = materialize(
        members.groupBy("id")
        .agg(F.bool_or("leads").alias("leads"), F.count("*").alias("rows"))
        .filter("rows > 1 OR NOT leads")
    )
    same_id = docs["doc_id"].eqNullSafe(flagged_ids["id"])
    unique_docs = docs.join(
        broadcast_if_small(flagged_ids.select("id")), same_id, "left_anti"
    )
    if flagged_ids.filter("leads").isEmpty():
        return unique_docs
    ambiguous_docs = docs.join(
        flagged_ids.filter("leads"), same_id, "left_semi"
    ).select(
        F.col("doc_id").alias("own_id"),
        F.struct("*").alias("row"),
        content_hash(docs).alias("ticket"),
        settings.fingerprint().alias("fingerprint"),
    )
    representatives = (
        members.filter("leads").select("id", "fingerprint", "root").distinct()
    )
    candidates = ambiguous_docs.join(representatives, "fingerprint").filter(
        "own_id <=> id"
    )
    resolved_docs = candidates.groupBy("root").agg(
        F.min_by("row", "ticket").alias("row")
    )
    return unique_docs.union(resolved_docs.select("row.*"))


def link_fingerprints(
    distinct: DataFrame, n_distinct: int, settings: SimHashSettings
) -> DataFrame:
    """Return edges with the same connected components as the graph of all matching pairs.

    To limit skew, each oversized bucket is split into parts, and each pair of parts is processed
    as a separate tile.
    """
    masks = F.lit(_bucket_masks(n_distinct, settings.max_distance))
    bucketed = distinct.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).selectExpr("fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket")
    n_parts = F.ceil(F.count("*") / settings.bucket_rows)
    parts_per_bucket = bucketed.groupBy("bucket").agg(n_parts.alias("parts"))
    oversized_buckets = broadcast_if_small(
        materialize(parts_per_bucket.filter("parts > 1"))
    )
    tiles = (
        bucketed.join(oversized_buckets, "bucket", "left")
        .withColumn("part", F.expr("pmod(xxhash64(fingerprint), parts)"))
        .withColumn(
            "other", F.expr("explode_outer(array_remove(sequence(0, parts - 1), part))")
        )
        .selectExpr(
            "xxhash64(bucket, least(part, other), greatest(part, other)) AS tile",
            "fingerprint",
        )
    )
    link_tiles = partial(_link_tiles, settings.max_distance)
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link_tiles, EDGES_SCHEMA)
    )


def _bucket_masks(n_distinct: int, radius: int) -> np.ndarray:
    """Return bit masks such that fingerprints within ``radius`` are equal under at least one.

    If the bits are split into ``radius + k`` bands, at least ``k`` bands must match exactly.
    ``k`` grows with the number of fingerprints to keep the buckets small.
    """
    n_matching = 1
    while (
        n_distinct
        > _MEAN_BUCKET_SIZE * 2 ** (WIDTH * n_matching / (radius + n_matching))
        and math.comb(radius + n_matching + 1, radius) <= _MAX_TABLES
    ):
        n_matching += 1
    n_bands = radius + n_matching
    bands = [
        sum(1 << bit for bit in range(band, WIDTH, n_bands)) for band in range(n_bands)
    ]
    return np.array(
        [sum(subset) for subset in combinations(bands, n_matching)], np.uint64
    ).view(np.int64)


def _link_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_tile(batches):
        tiles = table["tile"].to_numpy()
        fingerprints = table["fingerprint"].to_numpy()
        forest = UnionFind(fingerprints)
        for pairs in find_pairs_within_radius(
            fingerprints, np.searchsorted(tiles, tiles, "right"), radius
        ):
            forest.link(*pairs)
        yield forest.stars()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by tile so that no tile is split across batches."""
    pending = None
    for table in gather(batches, _ROWS_PER_BATCH):
        if pending is not None:
            tiles = pending["tile"].to_numpy()
            if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
                yield pending[:last_tile_start]
            table = pa.concat_tables([pending[last_tile_start:], table])
        pending = table
    if pending is not None:
        yield pending


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, n_words = split_words(pc.ascii_lower(texts))
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
    shingle_ends = (
        shingle_starts
        + np.minimum(n_words, shingle_words)[lengths_to_segment_ids(n_shingles)]
    )
    # Join all words with single spaces so that every shingle is a slice of one buffer.
    buffer = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary())), b" "
    )
    buffer, offsets = buffer[0].as_py(), lengths_to_offsets(
        pc.binary_length(words).to_numpy() + 1
    )
    spans = zip(offsets[shingle_starts].tolist(), (offsets[shingle_ends] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], 42) for start, end in spans], np.uint64
    )

    non_empty = np.flatnonzero(n_shingles)
    starts = lengths_to_offsets(n_shingles)[non_empty]
    thresholds = n_shingles[non_empty] // 2
    fingerprints = np.zeros(len(texts), np.int64)
    hashes = hashes.view(np.int64)
    for bit in range(WIDTH):
        has_majority = np.add.reduceat(hashes >> bit & 1, starts) > thresholds
        fingerprints[non_empty] |= has_majority.astype(np.int64) << bit
    return pa.array(fingerprints)
