"""Build prompts and generate answers for DataFrames of independent questions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citerate.functions.hits import (
    citations,
    context,
    distinct_sources,
    extract_references,
)
from citerate.functions.text import fill_template
from citerate.operators.retrieval.calls import Caller, CallJournal
from citerate.operators.retrieval.search import Retriever
from citerate.plugins.language_models import LanguageModel, Reply
from citerate.runtime import get_parallelism

TEMPERATURE = 0.1
QUESTION_TEMPLATE = (
    "Answer briefly from the context alone and cite it, or say that it is not enough.\n\n"
    "Context:\n{context}\n\nQuestion: {question}"
)

_REPLY_TYPE = pa.struct([("answer", pa.string()), ("error", pa.string())])


def is_asked(column: str) -> Column:
    """Return whether the column is non-null and non-empty. Whitespace counts as non-empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def build_question_prompt(template: str = QUESTION_TEMPLATE) -> Column:
    """Build the prompt from a row's ``question`` and ``hits``."""
    return fill_template(template, context=context("hits"), question=F.col("question"))


def generate_answers(
    df: DataFrame,
    prompt: Column,
    model: LanguageModel,
    temperature: float = TEMPERATURE,
    journal: CallJournal | None = None,
) -> DataFrame:
    """Call the model with each row's prompt and add its ``answer``, or ``error`` on failure.

    Calls are latency-bound, so even small inputs are first repartitioned across all tasks.
    Without a ``journal``, a task retry or a second action repeats the calls.
    """
    model.check()

    @F.arrow_udf("answer string, error string")
    def call_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        caller = Caller(model, temperature, journal)

        def get_reply(text: str | None) -> Reply:
            return caller.reply(text) if text else Reply()

        with closing(caller), ThreadPoolExecutor(model.concurrency) as pool:
            map_fn = pool.map if model.concurrency > 1 else map
            for prompts in batches:
                yield pa.array(
                    list(map_fn(get_reply, prompts.to_pylist())), _REPLY_TYPE
                )

    repartitioned_df = df.repartition(
        journal.n_tasks if journal else get_parallelism(df.sparkSession)
    )
    replies = repartitioned_df.withColumn(
        "_reply", call_model.asNondeterministic()(prompt)
    )
    return replies.select("*", "_reply.answer", "_reply.error").drop("_reply")


def answer_from_passages(
    questions: DataFrame,
    retriever: Retriever,
    generate_fn: Callable[[DataFrame, Column], DataFrame],
    template: str = QUESTION_TEMPLATE,
) -> DataFrame:
    """Generate answers with citations, using one search and one model call per distinct question.

    ``generate_fn`` must behave like ``generate_answers``. The model is called even without hits.
    Sources, citations, hits and ``prompt_id`` (the prompt's hash) are preserved if a call fails.
    """
    prompt = build_question_prompt(template)
    retrieval_columns = {
        "n_hits": F.size("hits"),
        "sources": distinct_sources("hits"),
        "citations": citations("hits"),
        "hits": extract_references("hits"),
    }

    def add_answers(questions_with_hits: DataFrame) -> DataFrame:
        prompts = questions_with_hits.withColumn("prompt_id", F.sha2(prompt, 256))
        return generate_fn(prompts, prompt).withColumns(retrieval_columns)

    return retriever.with_hits(
        questions.filter(is_asked("question")), then=add_answers
    ).select("query_id", "question", "prompt_id", "answer", "error", *retrieval_columns)
