"""DuckDB equivalents of the corpus queries, for the results that can be expressed in SQL."""

TOP_INNER_PRODUCTS = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum(list_transform(q.vector, lambda x, i: x * c.vector[i])), 0) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 5
"""

_LOWER_TEXT = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

PLAIN_LICENSE_NAMES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), triples AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS place,
        unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM split
), found AS (
    SELECT doc_id, place, if(a = 'general', 'gpl', a) AS label
    FROM triples
    WHERE a IN ('mit', 'apache') AND b = 'license'
        OR a = 'general' AND b = 'public' AND c = 'license'
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id, n_words
"""

URL_VERDICTS = """
WITH rules(domain, start, action) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), split AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || start, length(domain || start)) AS rule,
    coalesce(arg_max(action, length(domain || start)), 'allow') AS verdict, count(domain) AS n_rules
FROM split LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
GROUP BY page_id, host, path
"""

CENTRED_DEVIATIONS = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda c: floor(256 * c::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda c: isfinite(c))) = len(embedding)
), sums AS (
    SELECT place, count(*) AS n, sum(x) AS total
    FROM (SELECT DISTINCT vector FROM usable), unnest(vector) WITH ORDINALITY AS own(x, place)
    GROUP BY place
)
SELECT vec_id, n, sum((n * x - total) * (n * x - total))::BIGINT AS deviation
FROM (FROM usable, unnest(vector) WITH ORDINALITY AS own(x, place)) JOIN sums USING (place)
GROUP BY vec_id, n
"""
