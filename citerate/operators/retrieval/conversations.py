"""Build histories, prompts and answers from logs of ``conv_id``, ``turn``, ``role`` and ``text``.

History is never truncated, so the last prompt contains the whole conversation. It is the only
value here whose size grows with conversation length. Retrieval runs for all turns in parallel, and
the histories of a long conversation are built across many tasks.
"""

from collections.abc import Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextlib import closing
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citerate.functions.hits import context, extract_references
from citerate.functions.text import validate_template, fill_template
from citerate.operators.retrieval.answers import TEMPERATURE
from citerate.operators.retrieval.calls import Caller, CallJournal
from citerate.operators.retrieval.search import Retriever
from citerate.plugins.language_models import LanguageModel
from citerate.runtime import materialize, repartition_evenly, get_parallelism

MESSAGE_KEY = ("conv_id", "turn")
CHAT_TEMPLATE = "History:\n{history}\n\nContext:\n{context}\n\nQuestion: {question}"

# User messages that end a conversation (case-insensitive).
EXIT_WORDS = ("exit", "quit")

_TURN_BUCKET_BITS = 8
_MESSAGES_PER_JOB = 64
_RESULT_SCHEMA = "n_earlier int, n_history int, answer string, error string"


@dataclass
class ConversationMemory:
    """The conversation history so far, formatted for the model's prompt."""

    history: str = ""
    n_entries: int = 0
    n_questions: int = 0

    def remember(self, role: str, text: str | None) -> None:
        separator = "\n" if self.n_entries else ""
        self.history += f"{separator}{role}: {text or ''}"
        self.n_entries += 1


@dataclass(frozen=True)
class Assistant:
    """Answers the questions in a conversation using a language model and a prompt template."""

    model: LanguageModel
    temperature: float = TEMPERATURE
    template: str = CHAT_TEMPLATE

    def __post_init__(self) -> None:
        self.model.check()
        validate_template(self.template, ["history", "context", "question"])

    def follow(
        self, caller: Caller, memory: ConversationMemory, message: dict
    ) -> dict | None:
        """Answer the message if it has a ``context``, then add it and any answer to ``memory``.

        The retrieved context is not added to the history.
        """
        result = (
            None if message["context"] is None else self._reply(caller, memory, message)
        )
        answer = result["answer"] if result else message.get("saved")
        memory.n_questions += message["role"] == "user" and message["text"] is not None
        memory.remember(message["role"], message["text"])
        if answer is not None:
            memory.remember("assistant", answer)
        return result

    def _reply(self, caller: Caller, memory: ConversationMemory, message: dict) -> dict:
        prompt = self.template.format(
            history=memory.history, context=message["context"], question=message["text"]
        )
        cached = {
            reply["call_id"]: reply["answer"] for reply in message.get("paid") or ()
        }
        reply = caller.reply(
            prompt, cached, conv_id=message["conv_id"], turn=message["turn"]
        )
        counts = {"n_earlier": memory.n_questions, "n_history": memory.n_entries}
        return message | counts | reply._asdict()


def is_question() -> Column:
    return (F.col("role") == "user") & F.col("text").isNotNull()


def is_exit() -> Column:
    """Match user messages that are exactly an exit word, with no surrounding whitespace."""
    return is_question() & F.col("text").rlike(rf"(?i)\A({'|'.join(EXIT_WORDS)})\z")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of the same message."""
    return messages.select(*MESSAGE_KEY, "role", "text").distinct()


def truncate_at_exit(messages: DataFrame) -> DataFrame:
    """Keep the messages before each conversation's first exit word and add an ``ended`` flag."""
    exits = (
        messages.where(is_exit()).groupBy("conv_id").agg(F.min("turn").alias("_exit"))
    )
    return (
        _join_conversation_stats(messages, exits)
        .where(F.col("_exit").isNull() | (F.col("turn") < F.col("_exit")))
        .withColumn("ended", F.col("_exit").isNotNull())
        .drop("_exit")
    )


def with_history(messages: DataFrame) -> DataFrame:
    """Add ``history``, the role and text of every earlier message in the conversation."""
    return _join_earlier_messages(messages, messages, F.struct("role", "text"))


def with_context(questions: DataFrame, retriever: Retriever) -> DataFrame:
    """Add the ``context`` and ``hits`` retrieved for each message's text, ignoring its history."""
    context_cols = {"context": context("hits"), "hits": extract_references("hits")}
    return retriever.with_hits(
        questions, "text", MESSAGE_KEY, then=lambda df: df.withColumns(context_cols)
    )


def build_logged_prompts(
    messages: DataFrame, retriever: Retriever, template: str = CHAT_TEMPLATE
) -> DataFrame:
    """Build a ``prompt`` per logged question from its history and newly retrieved context."""
    line = F.concat("role", F.lit(": "), F.coalesce("text", F.lit("")))
    prompt = fill_template(
        template,
        history=F.array_join("history", "\n"),
        context=F.col("context"),
        question=F.col("text"),
    )
    questions = with_context(messages.where(is_question()), retriever).drop("hits")
    return _join_earlier_messages(questions, messages, line).select(
        *MESSAGE_KEY, prompt.alias("prompt")
    )


def build_replay_script(messages: DataFrame, retriever: Retriever) -> DataFrame:
    """Build a script of each conversation's questions up to its exit, ignoring logged replies."""
    return with_context(truncate_at_exit(messages.where(is_question())), retriever)


def build_pending_script(
    messages: DataFrame, retriever: Retriever, saved_answers: DataFrame | None = None
) -> DataFrame:
    """Build a script that asks the questions after each open conversation's last logged reply.

    The full log is used as history. Questions with an ``answer`` in ``saved_answers`` are not asked
    again, but that answer is included in the history.
    """
    stats = messages.groupBy("conv_id").agg(
        F.max(is_exit()).alias("_ended"),
        F.max(F.when(F.col("role") == "assistant", F.col("turn"))).alias("_replied"),
    )
    active = _join_conversation_stats(messages, stats).where(~F.col("_ended"))
    is_pending = is_question() & (
        F.col("_replied").isNull() | (F.col("turn") > F.col("_replied"))
    )
    if saved_answers is not None:
        answers = saved_answers.select(
            *MESSAGE_KEY, F.col("answer").alias("saved")
        ).dropna()
        active = active.join(answers, list(MESSAGE_KEY), "left")
        is_pending &= F.col("saved").isNull()
    pending = materialize(active.where(is_pending))
    history = active.where(~is_pending).join(
        pending.select("conv_id"), "conv_id", "left_semi"
    )
    return with_context(pending, retriever).unionByName(
        history, allowMissingColumns=True
    )


def answer_in_order(
    script: DataFrame, assistant: Assistant, journal: CallJournal | None = None
) -> DataFrame:
    """Answer the messages that have a ``context``; the others are only added to the history.

    A history-only message may carry its ``saved`` answer. A question may list cached replies in
    ``paid``; one is reused if its ``call_id`` matches the exact prompt. With a ``journal``, a
    retried task resumes its conversations from the saved answers.

    Each answer is part of the next prompt, so a conversation must run sequentially. Conversations
    are partitioned across all tasks, and each task runs up to the model's ``concurrency`` at once.
    """
    passthrough_fields = script.select(*MESSAGE_KEY, "text", "hits").schema
    schema = StructType(
        [*passthrough_fields, *StructType.fromDDL(_RESULT_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def answer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = (message for batch in batches for message in batch.to_pylist())
        with closing(Caller(assistant.model, assistant.temperature, journal)) as caller:
            for answers in batched(
                _process_conversations(messages, assistant, caller), 1024
            ):
                yield pa.RecordBatch.from_pylist(answers, arrow_schema)

    n_tasks = journal.n_tasks if journal else get_parallelism(script.sparkSession)
    partitioned = script.repartition(n_tasks, "conv_id")
    return partitioned.sortWithinPartitions(*MESSAGE_KEY).mapInArrow(
        answer_partition, schema
    )


def _join_earlier_messages(
    targets: DataFrame, messages: DataFrame, entry: Column
) -> DataFrame:
    """Add a ``history`` array to ``targets``, with one ``entry`` per earlier message.

    Total history size is quadratic in conversation length, so histories are built after the last
    shuffle: each bucket of turns gets one copy of the transcript and is exploded independently.
    """
    sorted_entries = F.sort_array(F.collect_list(F.struct("turn", entry.alias("said"))))
    transcripts = (
        messages.groupBy("conv_id")
        .agg(sorted_entries.alias("log"))
        .select("conv_id", F.col("log.turn").alias("turns"), "log.said")
    )
    bucket = F.shiftright("turn", _TURN_BUCKET_BITS)
    bucketed = targets.groupBy("conv_id", bucket).agg(
        F.collect_list(F.struct("*")).alias("own")
    )
    history = F.slice("said", 1, F.array_position("turns", F.col("message.turn")) - 1)
    return (
        repartition_evenly(bucketed.join(transcripts, "conv_id", "left"))
        .select("turns", "said", F.explode("own").alias("message"))
        .select("message.*", history.alias("history"))
    )


def _join_conversation_stats(messages: DataFrame, stats: DataFrame) -> DataFrame:
    """Join per-conversation stats, materialized first so Spark can split skewed conversations."""
    return messages.join(materialize(stats), "conv_id", "left")


def _process_conversations(
    messages: Iterator[dict], assistant: Assistant, caller: Caller
) -> Iterator[dict]:
    """Process sorted messages in small batches that run sequentially within each conversation."""
    concurrency = assistant.model.concurrency

    def process_batch(
        previous: Future | None, memory: ConversationMemory, batch: Sequence[dict]
    ) -> list[dict]:
        if previous:
            previous.result()
        return list(
            filter(
                None, (assistant.follow(caller, memory, message) for message in batch)
            )
        )

    with ThreadPoolExecutor(concurrency) as pool:
        pending: set[Future] = set()
        for _, conversation in groupby(messages, itemgetter("conv_id")):
            last_future, memory = None, ConversationMemory()
            for batch in batched(conversation, _MESSAGES_PER_JOB):
                pending.add(
                    last_future := pool.submit(
                        process_batch, last_future, memory, batch
                    )
                )
                if len(pending) > 2 * concurrency:
                    done, pending = wait(pending, return_when=FIRST_COMPLETED)
                    yield from (answer for future in done for answer in future.result())
        yield from (answer for future in pending for answer in future.result())
