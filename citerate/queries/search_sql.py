"""DuckDB SQL for exact, brute-force nearest-neighbour search."""

from citerate.queries.indexing_sql import (
    IS_SEARCHABLE,
    chunks,
    is_valid_vector,
    build_embeddings_cte,
)

SEARCHABLE_CTE = f"searchable AS (FROM passages WHERE {IS_SEARCHABLE})"
REQUESTS_CTE = "requests AS (SELECT DISTINCT query_id, question FROM questions)"

_SCORE_EXPR = "list_distance(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) ** 2"


def hits(
    questions_sql: str, index: str = "searchable", key: str = "passage_id", k: int = 3
) -> str:
    """Build the ``hits`` CTE with ``question``, ``rank``, ``score`` and the ``index`` columns."""
    return f"""{build_embeddings_cte("question_vectors", questions_sql)},
numbered_vectors AS MATERIALIZED (SELECT *, row_number() OVER () AS no FROM question_vectors),
hits AS (
    SELECT numbered_vectors.text AS question, rank, score, {index}.* EXCLUDE (embedding)
    FROM (
        SELECT no, {key}, {_SCORE_EXPR} AS score,
               row_number() OVER (PARTITION BY no ORDER BY score, {key})::INT AS rank
        FROM numbered_vectors AS q JOIN {index} AS c ON len(q.embedding) = len(c.embedding)
        QUALIFY rank <= {k})
    JOIN {index} USING ({key})
    JOIN numbered_vectors USING (no))"""


QUESTION_HITS_CTE = (
    f"{SEARCHABLE_CTE}, {REQUESTS_CTE}, {hits('SELECT question FROM requests')}"
)

SEARCH_DOCUMENTS = f"""
WITH {QUESTION_HITS_CTE}
SELECT query_id, rank, passage_id, score, source, page, text
FROM requests JOIN hits USING (question)
"""

STANDING_SEARCH_STREAM = (
    f"SELECT query_id, rank, passage_id, score FROM ({SEARCH_DOCUMENTS})"
)

KNN_JOIN = f"""
WITH {SEARCHABLE_CTE}, probes AS (FROM query_vectors WHERE {is_valid_vector("embedding")})
SELECT probe_id, row_number() OVER (PARTITION BY probe_id ORDER BY score, passage_id)::INT AS rank,
       passage_id, score
FROM (
    SELECT probe_id, passage_id, {_SCORE_EXPR} AS score
    FROM probes AS q JOIN searchable AS c ON len(q.embedding) = len(c.embedding))
QUALIFY rank <= 5
"""

KNN_SELF_JOIN = f"""
WITH vectors AS (FROM embeddings WHERE {is_valid_vector("embedding", "nullif(len(embedding), 0)")})
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY score, neighbour_id)::INT AS rank,
       neighbour_id, score
FROM (
    SELECT q.vec_id, c.vec_id AS neighbour_id, {_SCORE_EXPR} AS score
    FROM vectors AS q JOIN vectors AS c ON len(q.embedding) = len(c.embedding))
QUALIFY rank <= 3
"""


def _build_hashed_words_sql(table: str, key: str) -> str:
    return rf"""
    SELECT {key}, place, n / sqrt(sum(n * n) OVER (PARTITION BY {key})) AS value
    FROM (
        SELECT {key}, ('0x' || md5(word)[:8])::BIGINT % 384 AS place, count(*) AS n
        FROM (SELECT *, unnest(regexp_extract_all(lower(text), '\p{{L}}+')) AS word FROM {table})
        GROUP BY ALL)"""


def _build_hashed_vectors_sql(table: str, key: str) -> str:
    return f"""
    SELECT {key}, list_transform(range(384), lambda place: coalesce(found[place], 0)) AS embedding
    FROM (
        SELECT {key}, map_from_entries(list((place, value))) AS found
        FROM ({_build_hashed_words_sql(table, key)}) GROUP BY ALL)"""


SEARCH_CORPUS = f"""
WITH RECURSIVE {chunks("SELECT doc_id, source, text FROM documents")},
scored AS (
    SELECT item_id, doc_id, chunk_no, source, round({_SCORE_EXPR}, 9) AS score
    FROM ({_build_hashed_vectors_sql("benchmark", "item_id")}) AS q
    JOIN ({_build_hashed_vectors_sql("chunks", "doc_id, chunk_no, source")}) AS c
      ON len(q.embedding) = len(c.embedding))
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY score, doc_id, chunk_no)::INT AS rank,
       doc_id, chunk_no, source, score
FROM scored QUALIFY rank <= 3
"""
