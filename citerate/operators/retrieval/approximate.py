"""Approximate nearest neighbour search and recall evaluation for an inverted file (IVF) index.

A query is compared only with the vectors in its nearest cells (Jégou, Douze and Schmid, 2011).
Scores are still exact distances; only the candidate set is approximate.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citerate.functions.vectors import to_matrix
from citerate.operators.retrieval.cells import Cells
from citerate.operators.retrieval.neighbours import NeighbourJoin, build_in_filter
from citerate.operators.sampling import SEED, random_fraction
from citerate.plugins.encoders import Encoder
from citerate.runtime import materialize

TARGET_RECALL = 0.97
PROBE_COUNTS = (1, 2, 4, 8, 16, 32)

_TUNING_PASSAGES = 256
_TUNING_TOP_K = 40
_QUESTION_WORDS = 6


def find_approximate_neighbours(
    join: NeighbourJoin,
    queries: DataFrame,
    candidates: DataFrame,
    cells: Cells,
    payload: DataFrame | None = None,
) -> DataFrame:
    """Run ``join`` within each query's nearest cells, pruning all other cells from the scan.

    ``candidates`` and ``payload`` must have a ``cell_id`` column. At least ``k`` non-empty cells
    are probed, so every query gets its full number of hits. Hits do not depend on other queries.
    """
    if cells.sizes.any():
        query_probes = materialize(cells.probe(queries, max(cells.n_probe, join.k)))
    else:
        query_probes = queries.withColumn("probes", F.array().cast("array<int>"))
    probed_cell_ids = query_probes.select(F.explode("probes")).distinct().toArrow()[0]
    is_probed = build_in_filter("cell_id", probed_cell_ids.to_pylist())
    pruned_payload = (
        None if payload is None else payload.filter(is_probed).drop("cell_id")
    )
    return join.in_cells(query_probes, candidates.filter(is_probed), pruned_payload)


def tune_probe_count(cells: Cells, passages: DataFrame, encoder: Encoder) -> Cells:
    """Tune ``n_probe`` on sample queries, once at index build time.

    The queries come from a few hundred sampled passages: their embeddings, and embeddings of their
    first few words to mimic short questions. Unlike real questions, these always have close
    matches, so tuning uses a much larger ``k`` than a normal search.
    """
    if not cells:
        return cells
    sample_key = random_fraction("trial", SEED, "embedding") * int(cells.sizes.sum())
    grouped_sample = passages.filter(sample_key < _TUNING_PASSAGES).groupBy("embedding")
    text_prefix = F.min(F.substring_index("text", " ", _QUESTION_WORDS)).alias("text")
    embedded_sample = encoder.embed(
        grouped_sample.agg(text_prefix).withColumnRenamed("embedding", "own")
    )
    vectors = embedded_sample.select(
        F.explode(F.array("own", "embedding")).alias("embedding")
    ).dropna()
    tuning_queries = materialize(
        vectors.withColumn("query", F.monotonically_increasing_id())
    )
    join = NeighbourJoin(_TUNING_TOP_K, ["query"], [])
    return replace(
        cells, n_probe=choose_probe_count(join, tuning_queries, passages, cells)
    )


def choose_probe_count(
    join: NeighbourJoin,
    tuning_queries: DataFrame,
    candidates: DataFrame,
    cells: Cells,
    target_recall: float = TARGET_RECALL,
) -> int:
    """Return the smallest probe count that reaches ``target_recall``.

    Uses exact search as ground truth, so it is intended for a few hundred queries.
    """
    join_with_cell_id = replace(join, candidate_id=[*join.candidate_id, "cell_id"])
    hits = join_with_cell_id.exact(tuning_queries, candidates)
    hit_cells = hits.groupBy(*join.query_id).agg(
        F.collect_list("cell_id").alias("homes")
    )
    table = hit_cells.join(tuning_queries, list(join.query_id)).toArrow()
    squared_norms = np.square(cells.centroids).sum(axis=1)
    hits_by_rank = np.zeros(len(cells) + 1)
    for vector, cell_ids in zip(
        to_matrix(table["embedding"]), table["homes"].to_pylist()
    ):
        cell_scores = squared_norms - 2 * (cells.centroids @ vector)
        np.add.at(
            hits_by_rank,
            np.searchsorted(np.sort(cell_scores), cell_scores[cell_ids], "right"),
            1,
        )
    return max(
        1,
        int(np.searchsorted(hits_by_rank.cumsum(), target_recall * hits_by_rank.sum())),
    )


def build_recall_report(
    join: NeighbourJoin,
    queries: DataFrame,
    candidates: DataFrame,
    cells: Cells,
    probe_counts: Sequence[int] = PROBE_COUNTS,
) -> DataFrame:
    """Report the recall and the fraction of query-candidate pairs compared for each probe count.

    A hit is correct if it is no farther than the query's last exact hit. To search each cell only
    once per query, the cells added by each larger probe count form a tier, and results are
    accumulated across tiers.
    """
    spark = queries.sparkSession
    query_id = list(join.query_id)
    counts = sorted(set(probe_counts))
    n_queries = queries.count()
    tiers = materialize(
        _probe_tiers(queries if cells else queries.limit(0), cells, counts)
    )
    ground_truth = (
        join.exact(queries, candidates)
        .groupBy(*query_id)
        .agg(F.count("*").alias("n_exact"), F.max("score").alias("last_score"))
    )
    approximate_hits = replace(join, query_id=[*query_id, "tier"]).in_cells(
        tiers, candidates
    )
    is_correct = F.col("score") <= F.col("last_score")
    recalls = (
        ground_truth.join(approximate_hits, query_id, "left")
        .groupBy(*query_id, "n_exact")
        .agg(
            *(
                F.count_if(is_correct & (F.col("tier") <= n)).alias(f"right_{n}")
                for n in counts
            )
        )
        .agg(
            *(
                F.sum(F.least(f"right_{n}", "n_exact")) / F.sum("n_exact")
                for n in counts
            )
        )
    )
    cell_sizes = pa.table({"cell_id": np.arange(len(cells)), "n_passages": cells.sizes})
    n_pairs = float(n_queries) * float(cells.sizes.sum())
    compared_fractions = (
        tiers.select("tier", F.explode("probes").alias("cell_id"))
        .join(F.broadcast(spark.createDataFrame(cell_sizes)), "cell_id")
        .agg(
            *(
                F.sum(F.when(F.col("tier") <= n, F.col("n_passages"))) / n_pairs
                for n in counts
            )
        )
    )
    return (
        _unpivot_by_probe_count(recalls, counts, "recall")
        .join(
            _unpivot_by_probe_count(compared_fractions, counts, "compared_share"),
            "n_probe",
        )
        .withColumn("n_queries", F.lit(n_queries).cast("bigint"))
        .select("n_probe", "n_queries", "recall", "compared_share")
    )


def _probe_tiers(
    queries: DataFrame, cells: Cells, probe_counts: list[int]
) -> DataFrame:
    tiers = [
        F.struct(
            F.lit(end).alias("tier"),
            F.slice("near", start + 1, end - start).alias("probes"),
        )
        for start, end in pairwise([0, *probe_counts])
    ]
    query_probes = cells.probe(queries, probe_counts[-1]).withColumnRenamed(
        "probes", "near"
    )
    return query_probes.select(*queries.columns, F.inline(F.array(*tiers)))


def _unpivot_by_probe_count(
    wide_df: DataFrame, probe_counts: list[int], value_column: str
) -> DataFrame:
    column_names = [f"probing_{count}" for count in probe_counts]
    values_by_count = F.map_from_arrays(F.lit(probe_counts), F.array(*column_names))
    return wide_df.toDF(*column_names).select(
        F.explode(values_by_count).alias("n_probe", value_column)
    )
