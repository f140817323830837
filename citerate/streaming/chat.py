"""Streaming job that answers chat messages.

Each conversation is ordered using Spark's state store, which tracks the next expected turn, whether
the conversation has ended, and a buffer of out-of-order turns. Only the questions emitted by this
step go on to retrieval and answering. The answers table doubles as the conversation history. It is
hash-bucketed by ``conv_id``, so a batch reads the history of active conversations and skips idle ones.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from citerate.operators.retrieval.conversations import (
    MESSAGE_KEY,
    answer_in_order,
    is_exit,
    is_question,
    with_context,
)
from citerate.plans.answering import open_assistant, with_paid_answers
from citerate.plans.search import open_retriever
from citerate.runtime import materialize
from citerate.settings import Settings
from citerate.sources.call_log import BatchLog
from citerate.sources.keyed import BucketedTable
from citerate.streaming.feeds import Run

_QUESTIONS_SCHEMA = "conv_id bigint, turn bigint, text string"
_STATE_SCHEMA = """next_turn bigint, ended boolean,
    waiting array<struct<turn: bigint, is_exit: boolean, text: string>>"""


def start_chat(
    messages: DataFrame, settings: Settings, output: str, run: Run
) -> StreamingQuery:
    """Answer each question once all preceding turns have arrived, and append to ``output``.

    A batch replayed after a restart does not repeat model calls whose answers were saved.
    """
    assistant = open_assistant(settings)

    def answer_batch(batch: DataFrame, label: str) -> None:
        # The state store must process each batch fully and exactly once, even if already committed.
        questions = materialize(batch)
        table = BucketedTable(batch.sparkSession, output, "conv_id")
        if table.has_label(label):
            return
        chat_df = with_context(questions, open_retriever(batch.sparkSession, settings))
        chat_df = chat_df.unionByName(
            _memories(table, questions), allowMissingColumns=True
        )
        chat_df = chat_df.withColumn("role", F.lit("user"))
        with BatchLog.open(table.spark, output, label) as call_log:
            chat_df = with_paid_answers(chat_df, call_log)
            with call_log.journal(
                questions.count(), settings.replies_per_save
            ) as journal:
                table.append(answer_in_order(chat_df, assistant, journal), label)

    question = F.when(is_question() & ~is_exit(), F.col("text"))
    turns_df = messages.select(
        *MESSAGE_KEY, is_exit().alias("is_exit"), question.alias("text")
    )
    ready_questions_df = turns_df.groupBy("conv_id").applyInPandasWithState(
        _emit_in_order,
        _QUESTIONS_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return run.each_batch(ready_questions_df, answer_batch)


def _memories(answers: BucketedTable, questions: DataFrame) -> DataFrame:
    """Read the history of these conversations: earlier questions with their ``saved`` answers."""
    history_df = answers.rows_of(questions, f"{_QUESTIONS_SCHEMA}, answer string")
    return history_df.withColumnRenamed("answer", "saved")


def _emit_in_order(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit questions whose preceding turns have all arrived, and buffer the rest in state."""
    next_turn, ended, buffered = state.get if state.exists else (0, False, [])
    pending = {turn: tuple(rest) for turn, *rest in buffered}
    for pdf in arrivals:
        columns = (pdf[name].tolist() for name in ("turn", "is_exit", "text"))
        pending |= {
            turn: tuple(rest) for turn, *rest in zip(*columns) if turn >= next_turn
        }
    output_rows = []
    while not ended and next_turn in pending:
        ended, question = pending.pop(next_turn)
        if not pd.isna(question):
            output_rows.append((key[0], next_turn, question))
        next_turn += 1
    buffered = [] if ended else [(turn, *rest) for turn, rest in pending.items()]
    state.update((next_turn, ended, buffered))
    if output_rows:
        yield pd.DataFrame(output_rows, columns=[*MESSAGE_KEY, "text"])
