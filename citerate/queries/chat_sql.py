"""DuckDB reference SQL for the chat queries."""

from citerate.queries.answers_sql import CONTEXT_CTE
from citerate.queries.search_sql import SEARCHABLE_CTE, hits

_MESSAGES_CTE = """
messages AS (
    SELECT *, role = 'user' AND text IS NOT NULL AS is_question,
           role || ': ' || coalesce(text, '') AS line,
           min(turn) FILTER (role = 'user' AND lower(text) IN ('exit', 'quit'))
               OVER (PARTITION BY conv_id) AS exit_turn,
           max(turn) FILTER (role = 'assistant') OVER (PARTITION BY conv_id) AS last_reply,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn) - 1 AS n_before
    FROM (SELECT DISTINCT conv_id, turn, role, text FROM chat_turns))"""

_MESSAGE_CONTEXT_CTE = f"""{_MESSAGES_CTE}, {SEARCHABLE_CTE},
{hits("SELECT text FROM messages WHERE is_question")}, {CONTEXT_CTE},
grounded AS (
    SELECT messages.*, coalesce(context, '') AS context
    FROM messages LEFT JOIN evidence ON text = question)"""

_HISTORY_WINDOW = "(PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_BEFORE_EXIT = "coalesce(turn < exit_turn, true)"
_PROMPT_EXPR = r"E'History:\n' || history || E'\n\nContext:\n' || context || E'\n\nQuestion: ' || text"


def _build_answers_sql(message_filter: str, question_filter: str) -> str:
    """Build SQL that replays the messages matching ``message_filter`` in turn order.

    Messages that also match ``question_filter`` are answered.
    """
    return rf"""
WITH RECURSIVE {_MESSAGE_CONTEXT_CTE},
script AS MATERIALIZED (
    SELECT *, {question_filter} AS is_asked, row_number() OVER (PARTITION BY conv_id ORDER BY turn) AS step
    FROM grounded WHERE {message_filter}),
memory(conv_id, step, history, n_entries) AS (
    SELECT DISTINCT conv_id, 1, '', 0 FROM script
    UNION ALL
    SELECT conv_id, step + 1,
           concat_ws(E'\n', nullif(history, ''), line,
                     if(is_asked, 'assistant: ' || md5({_PROMPT_EXPR}), NULL)),
           n_entries + if(is_asked, 2, 1)
    FROM memory JOIN script USING (conv_id, step)),
answers AS (
    SELECT conv_id, turn, (step - 1)::INT AS n_earlier, n_entries AS n_history,
           md5({_PROMPT_EXPR}) AS answer
    FROM memory JOIN script USING (conv_id, step) WHERE is_asked)"""


CONVERSATION_HISTORY = f"""
WITH {_MESSAGES_CTE}
SELECT conv_id, turn, role,
       coalesce(list({{'role': role, 'text': text}}) OVER {_HISTORY_WINDOW}, []) AS history
FROM messages
"""

UNTIL_EXIT = f"""
WITH {_MESSAGES_CTE}
SELECT conv_id, turn, role, text, exit_turn IS NOT NULL AS ended FROM messages WHERE {_BEFORE_EXIT}
"""

CHAT_PROMPT = rf"""
WITH {_MESSAGE_CONTEXT_CTE}
SELECT conv_id, turn, {_PROMPT_EXPR} AS prompt
FROM (SELECT *, coalesce(string_agg(line, E'\n') OVER {_HISTORY_WINDOW}, '') AS history FROM grounded)
WHERE is_question
"""

CHAT = f"""{_build_answers_sql(f"is_question AND {_BEFORE_EXIT}", "true")}
SELECT conv_id, turn, n_earlier, answer FROM answers
"""

CHAT_STREAM = f"""{_build_answers_sql(f"is_question AND {_BEFORE_EXIT} AND turn = n_before", "true")}
SELECT conv_id, turn, n_earlier, answer FROM answers
"""

CHAT_CONTINUE = f"""
{_build_answers_sql("exit_turn IS NULL", "is_question AND coalesce(turn > last_reply, true)")}
SELECT conv_id, turn, n_history, answer FROM answers
"""
