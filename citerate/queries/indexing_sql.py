"""DuckDB SQL for the indexing queries, plus fragments shared with other queries."""

IS_DOCUMENT = r"regexp_full_match(path, 'data/[^/]*\.pdf')"

# Regex character class matching Unicode whitespace.
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def is_valid_vector(vector: str, dimension: str = "384") -> str:
    """Build a predicate checking that a vector has exactly ``dimension`` values, all finite."""
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return (
        f"coalesce(len({vector}) = {dimension} AND {finite_count} = {dimension}, false)"
    )


IS_SEARCHABLE = (
    f"(encoder IS NOT DISTINCT FROM 'base-384' AND {is_valid_vector('embedding')})"
)


def build_embeddings_cte(name: str, texts_sql: str) -> str:
    """Build the CTE ``name(text, embedding)`` from ``texts_sql``, skipping unembeddable texts."""
    return rf"""
{name}_sums AS (
    SELECT text, place, sum(weight::DOUBLE * n) AS total
    FROM (
        SELECT text, word, count(*) AS n
        FROM (
            SELECT text, unnest(regexp_extract_all(lower(text), '\p{{L}}+')) AS word
            FROM (SELECT DISTINCT * FROM ({texts_sql})) AS texts(text))
        GROUP BY ALL)
    JOIN (
        SELECT word, unnest(weights) AS weight, generate_subscripts(weights, 1) AS place
        FROM word_vectors) USING (word)
    GROUP BY ALL),
{name} AS (
    SELECT text, list_transform(totals, lambda x: (x / norm)::FLOAT) AS embedding
    FROM (
        SELECT text, list(total ORDER BY place) AS totals, sqrt(sum(total * total)) AS norm
        FROM {name}_sums GROUP BY text)
    WHERE norm > 0)"""


def _pieces(level: int, separator: str) -> str:
    """Build a CTE that splits the previous level's oversized pieces on ``separator``.

    The ``run`` column is a running count of oversized pieces.
    """
    return f"""
pieces_{level} AS (
    SELECT page_key, parent, list_append(parent, place) AS route, place, piece,
           length(piece) >= 500 AS is_long,
           count_if(length(piece) >= 500) OVER (PARTITION BY page_key, parent ORDER BY place) AS run
    FROM (
        SELECT page_key, parent, place, if(place = 1, '', {separator}) || part AS piece
        FROM (
            SELECT page_key, route AS parent, unnest(string_split(piece, {separator})) AS part,
                   generate_subscripts(string_split(piece, {separator}), 1) AS place
            FROM pieces_{level - 1} WHERE is_long))
    WHERE piece <> '')"""


def chunks(pages_sql: str) -> str:
    """Build the ``chunks`` CTE, with ``chunk_no`` and the columns of ``pages_sql``."""
    return f"""
numbered_pages AS MATERIALIZED (SELECT *, row_number() OVER () AS page_key FROM ({pages_sql})),
pieces_0 AS (
    SELECT page_key, []::BIGINT[] AS route, text AS piece, true AS is_long FROM numbered_pages),
{_pieces(1, "chr(10) || chr(10)")},
{_pieces(2, "chr(10)")},
{_pieces(3, "' '")},
{_pieces(4, "''")},
short_pieces AS (
    SELECT *, sum(length(piece)) OVER (PARTITION BY page_key, parent, run ORDER BY place) AS cut
    FROM (FROM pieces_1 UNION ALL FROM pieces_2 UNION ALL FROM pieces_3 UNION ALL FROM pieces_4)
    WHERE NOT is_long),
runs AS MATERIALIZED (
    SELECT page_key, min(route) AS route, string_agg(piece, '' ORDER BY place) AS body,
           list(cut::BIGINT ORDER BY place) AS cuts
    FROM short_pieces GROUP BY page_key, parent, run),
buffers(page_key, route, start, stop) AS (
    SELECT page_key, route, 0::BIGINT, list_max(list_filter(cuts, lambda c: c <= 500)) FROM runs
    UNION ALL
    SELECT page_key, route, kept, list_max(list_filter(cuts, lambda c: c - kept <= 500))
    FROM (
        SELECT *, list_min(list_filter(cuts, lambda c: stop - c <= 100 AND due - c <= 500)) AS kept
        FROM (
            SELECT page_key, route, stop, cuts,
                   list_min(list_filter(cuts, lambda c: c > stop)) AS due
            FROM buffers JOIN runs USING (page_key, route) WHERE stop < cuts[-1]))),
chunks AS (
    SELECT numbered_pages.* EXCLUDE (page_key, text), chunk AS text,
           (row_number() OVER (PARTITION BY page_key ORDER BY route, start) - 1)::INT AS chunk_no
    FROM (
        SELECT page_key, route, start,
               regexp_replace(body[start + 1:stop], '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS chunk
        FROM buffers JOIN runs USING (page_key, route))
    JOIN numbered_pages USING (page_key)
    WHERE chunk <> '')"""


def _pages(files_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (path, content, texts), path AS source, unnest(texts) AS text,
           (generate_subscripts(texts, 1) - 1)::INT AS page
    FROM (
        SELECT *, string_split(try(decode(content)), chr(12)) AS texts
        FROM ({files_sql}) WHERE {IS_DOCUMENT} AND octet_length(content) > 0)"""


def folder_index(files_sql: str) -> str:
    """Build the ``folder_index`` CTE, which chunks and embeds the files from ``files_sql``."""
    return f"""{chunks(_pages(files_sql))},
{build_embeddings_cte("chunk_vectors", "SELECT text FROM chunks")},
folder_index AS (FROM chunks JOIN chunk_vectors USING (text))"""


_LATEST_CHANGES = """
    FROM file_changes
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY changed_at DESC, change_id DESC) = 1"""
_PUT_FILES = f"SELECT path, content, change_id FROM ({_LATEST_CHANGES}) WHERE change_kind = 'put'"
_UNCHANGED_FILES = (
    "SELECT path, content, NULL FROM doc_files ANTI JOIN file_changes USING (path)"
)
UPDATED_FILES = f"{_PUT_FILES} UNION ALL {_UNCHANGED_FILES}"
_LOADED_CHUNKS_CTE = chunks("SELECT DISTINCT * FROM doc_pages")
_IS_UNREADABLE = f"{IS_DOCUMENT} AND coalesce(try(decode(content)), '') = ''"
_ERROR_EXPR = (
    "if(octet_length(content) > 0, 'the file is not UTF-8', 'the file is empty')"
)

EXTRACT_PAGES = f"""
SELECT source, page, text, NULL::VARCHAR AS error FROM ({_pages("FROM doc_files")})
UNION ALL
SELECT path, -1, NULL, {_ERROR_EXPR} FROM doc_files WHERE {_IS_UNREADABLE}
"""

SPLIT_DOCUMENTS = f"""
WITH RECURSIVE {_LOADED_CHUNKS_CTE}
SELECT page_id, chunk_no, source, page, title, text FROM chunks
"""

EMBED_TEXT = f"""
WITH {build_embeddings_cte("page_vectors", "SELECT text FROM doc_pages")}
SELECT page_id, embedding
FROM (SELECT DISTINCT page_id, text FROM doc_pages) LEFT JOIN page_vectors USING (text)
"""

BUILD_INDEX = f"""
WITH RECURSIVE {folder_index("FROM doc_files")}
SELECT source, page, chunk_no,
       sha256(concat_ws(':', page, chunk_no, sha256(text), source)) AS chunk_id, text, embedding
FROM folder_index
"""

APPEND_INDEX = f"""
WITH RECURSIVE {_LOADED_CHUNKS_CTE}, {build_embeddings_cte("chunk_vectors", "SELECT text FROM chunks")}
SELECT passage_id, source, page, title, text, encoder FROM passages
UNION ALL
SELECT NULL, source, page, first(title ORDER BY page_id), text, 'base-384'
FROM chunks AS c SEMI JOIN chunk_vectors USING (text)
WHERE NOT EXISTS (
    FROM passages AS p
    WHERE {IS_SEARCHABLE} AND p.text = c.text
      AND p.source IS NOT DISTINCT FROM c.source AND p.page IS NOT DISTINCT FROM c.page)
GROUP BY source, page, text
"""

READ_INDEX = f"""
SELECT CASE WHEN encoder IS DISTINCT FROM 'base-384' THEN 'other_encoder'
            WHEN embedding IS NULL THEN 'no_vector'
            WHEN len(embedding) <> 384 THEN 'wrong_width'
            WHEN NOT {is_valid_vector("embedding")} THEN 'not_finite'
            ELSE 'ok' END AS status,
       count(*) AS n_passages, count(DISTINCT source) AS n_sources
FROM passages GROUP BY status
"""

REFRESH_INDEX = f"""
WITH RECURSIVE {folder_index(UPDATED_FILES)}
SELECT source, page, chunk_no, text, embedding, change_id FROM folder_index
"""

QUARANTINED_FILES = f"""
SELECT path AS source, change_id, {_ERROR_EXPR} AS error
FROM ({UPDATED_FILES}) WHERE {_IS_UNREADABLE}
"""

INDEX_STREAM = f"""
WITH RECURSIVE {folder_index(_PUT_FILES)}
SELECT source, page, chunk_no, text, embedding, change_id FROM folder_index
"""

COMPACT_INDEX = f"""
SELECT min(passage_id) AS passage_id, source, page, count(*) AS n_copies
FROM passages WHERE {IS_SEARCHABLE} GROUP BY source, page, title, text, embedding
UNION ALL
SELECT passage_id, source, page, 1 FROM passages WHERE NOT {IS_SEARCHABLE}
"""

REEMBED_INDEX = f"""
WITH stale AS (SELECT passage_id, text FROM passages WHERE NOT {IS_SEARCHABLE}),
{build_embeddings_cte("new_vectors", "SELECT text FROM stale")}
SELECT passage_id, encoder, embedding, false AS reembedded FROM passages WHERE {IS_SEARCHABLE}
UNION ALL
SELECT passage_id, 'base-384', embedding, true FROM stale JOIN new_vectors USING (text)
"""
