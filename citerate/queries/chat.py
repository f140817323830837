"""Multi-turn chat queries over a message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citerate.functions.hits import extract_references
from citerate.operators.retrieval import conversations
from citerate.plans import answering
from citerate.plugins.language_models import DigestModel
from citerate.queries.workspace import Workspace
from citerate.sources.stored import StoredTable
from citerate.streaming.chat import start_chat

_ANSWER_COLUMNS = ("conv_id", "turn", "n_earlier", "answer")
# Chat history is never truncated, so the model must accept prompts of any length.
_MODEL = DigestModel(max_prompt_length=None)


def conversation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with all preceding messages in its conversation."""
    return conversations.with_history(_load_messages(Workspace(spark, data_dir))).drop(
        "text"
    )


def until_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each conversation at the user's first exit command."""
    return conversations.truncate_at_exit(_load_messages(Workspace(spark, data_dir)))


def chat_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each logged question's prompt from the logged history and newly retrieved context."""
    workspace = Workspace(spark, data_dir)
    return conversations.build_logged_prompts(
        _load_messages(workspace), workspace.retriever()
    )


def chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate each conversation's answers, using earlier questions and answers as history."""
    workspace = Workspace(spark, data_dir)
    settings = workspace.settings(model=_MODEL)
    answers = answering.chat(
        workspace.table("chat_turns"), settings, workspace.output("answers")
    )
    return answers.select(*_ANSWER_COLUMNS)


def chat_from_approx_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``chat`` on a stored approximate index and include each answer's retrieved passages."""
    workspace = Workspace(spark, data_dir)
    settings = workspace.approximate_settings(model=_MODEL)
    answers = answering.chat(
        workspace.table("chat_turns"), settings, workspace.output("answers")
    )
    n_hits = F.size("hits").alias("n_hits")
    hits = extract_references("hits", ["passage_id", "score"])
    return answers.select(
        "conv_id", "turn", "n_earlier", n_hits, hits.alias("hits"), "answer"
    )


def chat_continue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the pending questions in open conversations."""
    workspace = Workspace(spark, data_dir)
    answers = answering.continue_chats(
        workspace.table("chat_turns"),
        workspace.settings(model=_MODEL),
        workspace.output("answers"),
    )
    return answers.select("conv_id", "turn", "n_history", "answer")


def chat_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer a stream of messages, buffering each turn until all preceding turns have arrived."""
    workspace = Workspace(spark, data_dir)
    settings = workspace.settings(model=_MODEL)
    output = workspace.output("answers")
    start_chat(
        workspace.stream("chat_turns"), settings, output, workspace.run()
    ).awaitTermination()
    return StoredTable(spark, output).read().select(*_ANSWER_COLUMNS)


def _load_messages(workspace: Workspace) -> DataFrame:
    return conversations.deduplicate_messages(workspace.table("chat_turns"))
