"""Streaming jobs for incremental indexing, question answering and standing searches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citerate.functions.text import digest
from citerate.functions.vectors import is_searchable
from citerate.operators.repeats import apply_per_distinct_value
from citerate.operators.retrieval.answers import answer_from_passages, is_asked
from citerate.operators.retrieval.neighbours import NeighbourJoin
from citerate.operators.retrieval.search import deduplicate_questions
from citerate.plans.answering import SavingCaller
from citerate.plans.indexing import merge_changes
from citerate.plans.search import open_retriever
from citerate.plugins.encoders import Encoder
from citerate.runtime import materialize
from citerate.settings import Settings
from citerate.sources.call_log import BatchLog
from citerate.sources.stored import StoredTable
from citerate.sources.tables import empty_frame
from citerate.streaming.feeds import Run

_STANDING_KEY = ["question_key"]
_STANDING_SCHEMA = (
    "question_key string, hits array<struct<score: double, passage_id: bigint>>"
)


def start_indexing(changes: DataFrame, settings: Settings, run: Run) -> StreamingQuery:
    """Merge each micro-batch of file changes into the stored index.

    The index records the latest change for each path, including deletions, so stale, duplicate
    or replayed changes have no effect and the stream needs no watermark.
    """
    filtered_df = changes.filter(settings.file_filter.matches(F.col("path")))
    return run.each_batch(filtered_df, lambda batch, _: merge_changes(batch, settings))


def start_answering(
    questions: DataFrame, settings: Settings, output: str, run: Run
) -> StreamingQuery:
    """Answer each ``query_id`` once, using the index as of the question's arrival.

    IDs stay in the state store indefinitely, since a duplicate can arrive arbitrarily late. A batch
    replayed after a restart does not repeat model calls whose answers were saved.
    """
    model = settings.ready_model()
    template = settings.question_template

    def answer_batch(batch: DataFrame, label: str) -> None:
        # The state store must process each batch fully and exactly once, even if already committed.
        batch, table = materialize(batch), StoredTable(batch.sparkSession, output)
        if table.has_label(label):
            return
        retriever = open_retriever(table.spark, settings)
        with BatchLog.open(table.spark, output, label) as call_log:
            caller = SavingCaller(
                model, settings.temperature, call_log, settings.replies_per_save
            )
            table.append(
                answer_from_passages(batch, retriever, caller.complete, template), label
            )

    valid_df = questions.filter(is_asked("question")).select("query_id", "question")
    return run.each_batch(valid_df.dropDuplicates(["query_id"]), answer_batch)


def start_standing_search(
    passages: DataFrame,
    questions: DataFrame,
    encoder: Encoder,
    output: str,
    run: Run,
    top_k: int = 3,
) -> StreamingQuery:
    """Maintain the top-k hits for a static table of questions as passages arrive.

    Only new passages are searched, and only questions whose hits improve are upserted. Read
    the result with ``read_standing_hits``.
    """
    texts = questions.select(_question_key(), "question").distinct()
    queries = materialize(
        encoder.embed(texts, "question").filter(F.col("embedding").isNotNull())
    )
    search = NeighbourJoin(top_k, _STANDING_KEY, ["passage_id"]).prepare(queries)
    table = StoredTable(questions.sparkSession, output)
    if not table.commits():
        table.append(empty_frame(questions.sparkSession, _STANDING_SCHEMA))

    def upsert_hits(batch: DataFrame, _: str) -> None:
        new_hits_df = (
            search(batch)
            .groupBy(*_STANDING_KEY)
            .agg(F.collect_list(F.struct("score", "passage_id")).alias("found"))
        )
        current_hits = F.coalesce("hits", F.array())
        top_hits = F.slice(F.sort_array(F.array_union(current_hits, "found")), 1, top_k)
        updates_df = (
            new_hits_df.join(
                table.latest(_STANDING_KEY, _STANDING_SCHEMA), _STANDING_KEY, "left"
            )
            .filter(top_hits != current_hits)
            .select(*_STANDING_KEY, top_hits.alias("hits"))
        )
        table.upsert(updates_df, _STANDING_KEY)

    searchable_df = passages.filter(is_searchable(encoder.name, encoder.width))
    return run.each_batch(searchable_df.select("passage_id", "embedding"), upsert_hits)


def read_standing_hits(
    spark: SparkSession, questions: DataFrame, output: str
) -> DataFrame:
    """Read the current hits of a standing search, one row per ``query_id`` and rank."""
    stored_hits_df = StoredTable(spark, output).latest(_STANDING_KEY, _STANDING_SCHEMA)
    query_hits_df = apply_per_distinct_value(
        deduplicate_questions(questions),
        "question",
        ["query_id"],
        lambda texts: texts.select("*", _question_key()).join(
            stored_hits_df, _STANDING_KEY
        ),
    )
    return query_hits_df.select(
        "query_id", F.posexplode("hits").alias("place", "hit")
    ).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.passage_id", "hit.score"
    )


def _question_key() -> Column:
    return digest("question").alias("question_key")
