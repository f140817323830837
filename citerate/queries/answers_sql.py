"""DuckDB reference SQL for hit listings, contexts, prompts and answers."""

from citerate.queries.indexing_sql import UPDATED_FILES, folder_index
from citerate.queries.search_sql import (
    QUESTION_HITS_CTE,
    REQUESTS_CTE,
    SEARCHABLE_CTE,
    hits,
)

_LABEL_EXPR = """
    CASE WHEN source IS NULL AND page IS NULL AND title IS NULL THEN ''
         ELSE 'Source: ' || coalesce(source, 'Inconnue') || coalesce(', Page: ' || page, '') END"""

CONTEXT_CTE = rf"""
evidence AS (
    SELECT question, count(*)::INT AS n_hits, list(label ORDER BY rank) AS citations,
           list(source ORDER BY rank) FILTER (source IS NOT NULL AND is_first) AS sources,
           string_agg(
               printf(E'--- Document %d (score: %.4f) ---\n', rank, score)
                   || label || E'\n' || coalesce(text, ''),
               E'\n\n' ORDER BY rank) AS context
    FROM (
        SELECT *, {_LABEL_EXPR} AS label,
               rank = min(rank) OVER (PARTITION BY question, source) AS is_first
        FROM hits)
    GROUP BY question)"""

_ANSWERS_CTE = rf"""{CONTEXT_CTE},
grounded AS (
    SELECT query_id, question, coalesce(n_hits, 0) AS n_hits, coalesce(context, '') AS context,
           coalesce(sources, []) AS sources, coalesce(citations, []) AS citations
    FROM requests LEFT JOIN evidence USING (question)),
answered AS (
    SELECT *,
           'Answer briefly from the context alone and cite it, or say that it is not enough.'
               || E'\n\nContext:\n' || context || E'\n\nQuestion: ' || question AS prompt,
           if(length(prompt) <= 8192, md5(prompt), NULL) AS answer
    FROM grounded WHERE question <> '')"""

_WITH_PASSAGE_ANSWERS = f"WITH {QUESTION_HITS_CTE}, {_ANSWERS_CTE}"
_PROMPT_TOO_LONG_ERROR = "'ValueError: the prompt is longer than 8192 characters'"


def _format_hits_sql(header: str, k: int) -> str:
    entry = rf"printf(E'{header}\n', rank, score) || coalesce(text, '') || E'\n' || repeat('-', 50)"
    return (
        rf"coalesce(string_agg({entry}, E'\n' ORDER BY rank) FILTER (rank <= {k}), '')"
    )


def _build_folder_answers_sql(files_sql: str) -> str:
    return f"""
WITH RECURSIVE {folder_index(f"SELECT *, NULL::VARCHAR AS title FROM ({files_sql})")}, {REQUESTS_CTE},
{hits("SELECT question FROM requests", "folder_index", "source, page, chunk_no")}, {_ANSWERS_CTE}
FROM answered"""


FORMAT_HITS = f"""
WITH {SEARCHABLE_CTE}, {REQUESTS_CTE}, {hits("SELECT question FROM requests", k=5)}
SELECT query_id, {_format_hits_sql("%d. (Score: %.4f)", 3)} AS listing_3,
       {_format_hits_sql("%d. Score: %.4f", 5)} AS listing_5
FROM requests LEFT JOIN hits USING (question) GROUP BY query_id
"""

SOURCE_LABEL = f"SELECT passage_id, {_LABEL_EXPR} AS label FROM passages"

BUILD_CONTEXT = (
    f"{_WITH_PASSAGE_ANSWERS} SELECT query_id, n_hits, context FROM grounded"
)

HIT_COUNTS = f"{_WITH_PASSAGE_ANSWERS} SELECT query_id, n_hits FROM grounded"

QA_PROMPT = f"{_WITH_PASSAGE_ANSWERS} SELECT query_id, prompt FROM answered"

DOCUMENT_SOURCES = (
    f"{_WITH_PASSAGE_ANSWERS} SELECT query_id, n_hits, sources FROM grounded"
)

SOURCE_CITATIONS = f"""
WITH {QUESTION_HITS_CTE}
SELECT source, n_passages, count(query_id) AS n_hits, count(DISTINCT query_id) AS n_questions,
       min(score) AS best_score
FROM (SELECT source, count(*) AS n_passages FROM searchable WHERE source IS NOT NULL GROUP BY ALL)
LEFT JOIN (FROM requests JOIN hits USING (question)) USING (source)
GROUP BY source, n_passages
"""

GENERATE_ANSWERS = f"""
WITH {REQUESTS_CTE}
SELECT query_id,
       CASE WHEN coalesce(question, '') = '' THEN 'skipped'
            WHEN length(question) > 8192 THEN 'failed' ELSE 'ok' END AS status,
       if(status = 'ok', md5(question), NULL) AS answer,
       if(status = 'failed', {_PROMPT_TOO_LONG_ERROR}, NULL) AS error
FROM requests
"""

ANSWER_QUESTIONS = f"""{_WITH_PASSAGE_ANSWERS}
SELECT query_id, n_hits, answer, sources, if(answer IS NULL, {_PROMPT_TOO_LONG_ERROR}, NULL) AS error
FROM answered
"""

ANSWER_STREAM = (
    f"{_WITH_PASSAGE_ANSWERS} SELECT query_id, n_hits, answer, sources FROM answered"
)

INDEX_AND_ANSWER = f"""
SELECT query_id, citations, sources, answer FROM ({_build_folder_answers_sql("FROM doc_files")})
"""

UPDATE_STALE_ANSWERS = f"""
SELECT query_id, earlier.prompt <> later.prompt AS stale, earlier.answer AS old_answer,
       later.answer, later.citations
FROM ({_build_folder_answers_sql("FROM doc_files")}) AS earlier
JOIN ({_build_folder_answers_sql(UPDATED_FILES)}) AS later USING (query_id)
"""
