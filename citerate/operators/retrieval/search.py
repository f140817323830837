"""Retrieve passages for a DataFrame of query texts or vectors."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citerate.functions.hits import distinct_sources
from citerate.functions.vectors import is_searchable, is_valid_vector
from citerate.operators.repeats import VALUE_KEY, apply_per_distinct_value
from citerate.operators.retrieval.approximate import find_approximate_neighbours
from citerate.operators.retrieval.cells import Cells
from citerate.operators.retrieval.neighbours import NeighbourJoin
from citerate.plugins.encoders import Encoder
from citerate.runtime import materialize

# Composite key of an index row, in the order used to break ties between equal scores.
PASSAGE_ORDER = ("passage_id", "source", "page", "chunk_no", "chunk_id")

_HIT_COLUMNS = (*PASSAGE_ORDER, "title", "text")


@dataclass(frozen=True)
class Retriever:
    """Finds the ``top_k`` nearest ``index`` rows among those compatible with the encoder.

    The search is exact unless ``cells`` is set, in which case index rows must have a ``cell_id``.
    Duplicate texts or vectors are searched only once.
    """

    index: DataFrame
    encoder: Encoder
    top_k: int = 3
    cells: Cells | None = None

    @property
    def passages(self) -> DataFrame:
        return self.index.filter(is_searchable(self.encoder.name, self.encoder.width))

    def with_hits(
        self,
        df: DataFrame,
        text_col: str = "question",
        id_cols: Sequence[str] = ("query_id",),
        then: Callable[[DataFrame], DataFrame] = lambda texts: texts,
    ) -> DataFrame:
        """Add a ``hits`` array sorted by rank, which is empty for text without an embedding.

        ``then`` derives additional columns from the text and its hits. It runs on one row per
        distinct text, so expensive transformations belong there.
        """

        def search(texts: DataFrame) -> DataFrame:
            embedded = materialize(self.encoder.embed(texts, text_col))
            hit_lists = self._hit_lists(embedded.filter(F.col("embedding").isNotNull()))
            joined = embedded.drop("embedding").join(hit_lists, VALUE_KEY, "left")
            return then(joined.withColumn("hits", F.coalesce("hits", F.array())))

        return apply_per_distinct_value(df, text_col, id_cols, search)

    def search(self, questions: DataFrame) -> DataFrame:
        """Search for each ``question`` and return one row per ``query_id`` and hit."""
        return self.with_hits(questions).select("query_id", F.inline("hits"))

    def count_hits(self, questions: DataFrame) -> DataFrame:
        """Return ``n_hits`` per ``query_id``: min(``top_k``, passage count), or 0 if not embedded."""
        n_hits = F.nvl2(
            "embedding", F.lit(self.passages.limit(self.top_k).count()), F.lit(0)
        )

        def add_hit_count(texts: DataFrame) -> DataFrame:
            embedded = self.encoder.embed(texts, "question")
            return embedded.withColumn("n_hits", n_hits).drop("embedding")

        return apply_per_distinct_value(
            questions, "question", ["query_id"], add_hit_count
        ).drop("question")

    def search_vectors(self, queries: DataFrame, id_col: str) -> DataFrame:
        """Return one row per hit for each valid ``embedding``, without the passage text."""

        def search(vectors: DataFrame) -> DataFrame:
            vectors = materialize(vectors)
            return vectors.join(self._neighbours(vectors), VALUE_KEY)

        valid_df = queries.filter(
            is_valid_vector(F.col("embedding"), self.encoder.width)
        )
        return apply_per_distinct_value(valid_df, "embedding", [id_col], search).drop(
            "embedding"
        )

    def _hit_lists(self, queries: DataFrame) -> DataFrame:
        hits = F.sort_array(F.collect_list(F.struct("rank", "score", *_HIT_COLUMNS)))
        neighbours = self._neighbours(queries, with_texts=True)
        return neighbours.groupBy(VALUE_KEY).agg(hits.alias("hits"))

    def _neighbours(self, queries: DataFrame, with_texts: bool = False) -> DataFrame:
        knn_join = NeighbourJoin(self.top_k, [VALUE_KEY], PASSAGE_ORDER)
        columns = (*_HIT_COLUMNS, "cell_id") if self.cells else _HIT_COLUMNS
        # Read texts from the unfiltered index so that this second scan skips the embeddings.
        texts = self.index.select(*columns) if with_texts else None
        if not self.cells:
            return knn_join.exact(queries, self.passages, texts, origin=self.index)
        return find_approximate_neighbours(
            knn_join, queries, self.passages, self.cells, texts
        )


def deduplicate_questions(questions: DataFrame) -> DataFrame:
    """Return distinct ``query_id`` and ``question`` pairs, dropping duplicate deliveries."""
    return questions.select("query_id", "question").distinct()


def count_citations(results: DataFrame, passages: DataFrame) -> DataFrame:
    """Count the hits and citing questions per indexed document, including those with no hits."""
    source_hits = F.filter("hits", lambda hit: hit["source"] == F.col("source"))
    cited = results.select(
        "hits", F.explode(distinct_sources("hits")).alias("source")
    ).select("source", source_hits["score"].alias("scores"))
    indexed = passages.filter(F.col("source").isNotNull()).select("source")
    return (
        indexed.unionByName(cited, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.count_if(F.col("scores").isNull()).alias("n_passages"),
            F.coalesce(F.sum(F.array_size("scores")), F.lit(0)).alias("n_hits"),
            F.count("scores").alias("n_questions"),
            F.min(F.array_min("scores")).alias("best_score"),
        )
    )
