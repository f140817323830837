"""Streaming queries produce the same results after being stopped and restarted."""

import pyarrow.parquet as pq
import pytest
from citerate.plugins.language_models import DigestModel
from citerate.queries import answers_sql, chat_sql, models_sql, search_sql
from citerate.queries.recalibration_sql import RECALIBRATION_STREAM
from citerate.queries.workspace import Workspace
from citerate.sources import keyed
from citerate.sources.filesystem import SharedPath
from citerate.sources.stored import StoredTable
from citerate.streaming import chat, portfolio, retrieval
from citerate.streaming.feeds import Run, read_feed, replay
from tests.support.building import EchoModel, FlakyModel, CallLog, make_dataframe
from tests.support.comparing import assert_same_rows, rows_of, run_sql
from tests.support.stopping import stopping


@pytest.fixture
def space(spark, awkward_dir):
    return Workspace(spark, awkward_dir)


@pytest.fixture
def agrees_with(awkward_dir):
    def assert_matches_sql(df, sql):
        expected = run_sql(sql, awkward_dir)
        assert_same_rows(df.select(*expected.column_names), expected)

    return assert_matches_sql


@pytest.fixture
def deliveries(spark, space, tmp_path):
    """Stream a table in two stages: with every other row available, then with all rows."""

    def generate_feeds(table_name):
        table = pq.read_table(space.location(table_name))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for part in (1, 0):
            pq.write_table(table[part::2], input_dir / f"{part}.parquet")
            yield read_feed(spark, str(input_dir), table_name)

    return generate_feeds


def run_with_crash(feeds, start_query, on_write=1):
    """Force a replay by crashing after the first batch is written but before Spark commits it."""
    with stopping(StoredTable, "write", on_write, after=True):
        start_query(next(feeds)).awaitTermination()
    query = start_query(next(feeds))
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [0, 1]


def test_replay_streams_all_rows_in_multiple_batches(spark, space):
    batch_sizes = []
    stream = replay(spark, space.location("questions"), "questions")
    space.run().each_batch(
        stream, lambda df, _: batch_sizes.append(df.count())
    ).awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, space.table("questions").count())


def test_answering_recovers_from_crash(spark, space, deliveries, agrees_with):
    settings = space.settings()
    output = space.output("answers")
    run_with_crash(
        deliveries("questions"),
        lambda feed: retrieval.start_answering(feed, settings, output, space.run()),
    )
    agrees_with(StoredTable(spark, output).read(), answers_sql.ANSWER_STREAM)


def test_standing_search_recovers_from_crash(spark, space, deliveries, agrees_with):
    questions = space.table("questions")
    output = space.output("hits")

    def start_query(feed):
        return retrieval.start_standing_search(
            feed, questions, space.encoder, output, space.run()
        )

    run_with_crash(deliveries("passages"), start_query, on_write=2)
    hits = retrieval.read_standing_hits(spark, questions, output)
    agrees_with(hits, search_sql.STANDING_SEARCH_STREAM)


def test_monitoring_recovers_from_crash(spark, space, deliveries, agrees_with):
    output = space.output("measures")
    run_with_crash(
        deliveries("motor_contracts"),
        lambda feed: portfolio.start_monitoring(feed, space.model, output, space.run()),
    )
    agrees_with(
        StoredTable(spark, output).latest(portfolio.AGENCY_KEY),
        models_sql.METRICS_STREAM,
    )


def test_costing_recovers_from_crash(spark, space, deliveries, agrees_with):
    output = space.output("bands")
    run_with_crash(
        deliveries("motor_contracts"),
        lambda feed: portfolio.start_costing(feed, output, space.run()),
    )
    agrees_with(StoredTable(spark, output).read(), RECALIBRATION_STREAM)


def test_scoring_resumes_from_checkpoint(spark, space, deliveries, agrees_with):
    output = space.output("scores")
    for feed, trigger_interval in zip(
        deliveries("motor_contracts"), [None, "1 second"]
    ):
        run = Run(space.output("checkpoint"), trigger_interval)
        query = portfolio.start_scoring(feed, space.model, output, run)
        query.processAllAvailable()
        query.stop()
    agrees_with(spark.read.parquet(output), models_sql.SCORE_STREAM)


def test_chat_recovers_history_and_pending_turns(spark, space, deliveries, agrees_with):
    settings = space.settings(model=DigestModel(None))
    output = space.output("answers")
    run_with_crash(
        deliveries("chat_turns"),
        lambda feed: chat.start_chat(feed, settings, output, space.run()),
    )
    agrees_with(StoredTable(spark, output).read(), chat_sql.CHAT_STREAM)


def test_chat_state_reads_do_not_grow_with_idle_conversations(
    spark, space, monkeypatch
):
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 2**16)
    settings = space.settings(model=DigestModel(None))
    read_state = chat._memories
    bytes_read = []

    def read_state_spy(*args):
        state_df = read_state(*args)
        bytes_read.append(
            sum(SharedPath(spark, file).size() for file in state_df.inputFiles())
        )
        return state_df

    monkeypatch.setattr(chat, "_memories", read_state_spy)
    for n_idle in (1500, 24_000):
        input_dir = space.output(f"inbox{n_idle}")
        output = space.output(f"answers{n_idle}")
        # Synthetic chat data: every conversation has a first turn, and only one has a second.
        for turn, n_active in enumerate([n_idle + 1, 1]):
            exprs = (
                "id AS conv_id",
                f"{turn}L AS turn",
                "'user' AS role",
                "string(id) AS text",
            )
            spark.range(n_active).selectExpr(*exprs).coalesce(1).write.parquet(
                input_dir, "append"
            )
        feed = read_feed(spark, input_dir, "chat_turns", 1)
        run = space.run().part(str(n_idle))
        chat.start_chat(feed, settings, output, run).awaitTermination()
        answer_counts = StoredTable(spark, output).read().groupBy("n_earlier").count()
        assert rows_of(answer_counts) == [(0, n_idle + 1), (1, 1)]
        # Bucket counts are powers of two, so each bucket holds 50-100% of the target size.
        assert 0.4 < bytes_read[-1] / keyed.BUCKET_BYTES < 1.2
    assert SharedPath(spark, output).size() > 12 * bytes_read[-1]


parametrize_model_streams = pytest.mark.parametrize(
    ("table", "start"),
    [("questions", retrieval.start_answering), ("chat_turns", chat.start_chat)],
)


def numbered_questions(spark, table_name, ids):
    # The questions and chat turns are synthetic test data.
    rows = [
        (n, f"q{n}") if table_name == "questions" else (0, n, "user", f"q{n}")
        for n in ids
    ]
    return make_dataframe(spark, table_name, rows)


@parametrize_model_streams
def test_batch_replay_does_not_repeat_persisted_model_calls(
    spark, space, tmp_path, table, start
):
    input_dir = space.output("inbox")
    output = space.output("answers")
    call_log = CallLog(tmp_path)

    def run_stream(model):
        feed = read_feed(spark, input_dir, table)
        settings = space.settings(model=model)
        start(feed, settings, output, space.run()).awaitTermination()

    numbered_questions(spark, table, range(4)).write.parquet(input_dir)
    for fail_on, n_calls in [("q3", 4), (None, 5)]:
        # Inject a failure after the model calls but before the batch is committed.
        with stopping(StoredTable, "_save", after=True):
            run_stream(EchoModel(call_log, fail_on))
        assert len(call_log.entries()) == n_calls
    numbered_questions(spark, table, [4, 5]).write.parquet(input_dir, "append")
    run_stream(EchoModel(call_log))
    answers = rows_of(StoredTable(spark, output).read(), "answer")
    assert answers == sorted((f"[{prompt}]",) for prompt in set(call_log.entries()))
    assert (len(answers), len(call_log.entries())) == (6, 7)
    assert len(SharedPath(spark, f"{output}/_calls/_batches").names()) == 2


@parametrize_model_streams
def test_task_retry_does_not_repeat_persisted_model_calls(
    spark, space, tmp_path, table, start
):
    numbered_questions(spark, table, range(6)).write.parquet(
        input_dir := space.output("inbox")
    )
    call_log = CallLog(tmp_path)
    output = space.output("answers")
    model = FlakyModel(call_log, fatal=("q3", "q5"), n_losses=1)
    settings = space.settings(model=model, replies_per_save=1)
    start(
        read_feed(spark, input_dir, table), settings, output, space.run()
    ).awaitTermination()
    answers = rows_of(StoredTable(spark, output).read(), "answer")
    assert (
        answers == sorted((f"[{prompt}]",) for prompt in call_log.entries())
        and len(answers) == 6
    )
