"""DuckDB SQL reference implementations of some of this package's queries, used by the tests.

The queries assume that ids are unique and non-null, and that vectors are valid and of equal length.
"""


def _words(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"


def _components_sql(ids_query: str) -> str:
    """Build two CTEs that map each `id` to its `component_id`, given symmetric edges in `links`."""
    return f"""
    reach(id, other) AS (
        SELECT id, id FROM ({ids_query}) ids(id)
        UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id
    ), components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
    """


BACKOFF_SCORES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_words("lower(text)")} AS words FROM documents)
), grams AS (
    SELECT *, lag(word) OVER text AS last, lag(word, 2) OVER text AS before
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS ones,
           count(last) OVER (PARTITION BY last, word)
               - count(last) OVER (PARTITION BY last, word, doc_id) AS twos,
           count(before) OVER (PARTITION BY before, last, word)
               - count(before) OVER (PARTITION BY before, last, word, doc_id) AS threes
    FROM grams
), scored AS (
    SELECT doc_id, ones, least(place, 3) - 1 - sign(twos) - sign(threes) AS given_up,
           CASE WHEN threes > 0 THEN threes / lag(twos) OVER text
                WHEN twos > 0 THEN twos / lag(ones) OVER text
                WHEN ones > 0 THEN ones / total
                ELSE 1 / (total + 1) END * pow(0.4, given_up) AS score
    FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (ones = 0) AS n_unknown,
       count(*) FILTER (given_up > 0) AS n_backed_off,
       coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.vec_id AS id, b.vec_id AS other FROM embeddings a JOIN embeddings b USING (label)
    WHERE id <> other
      AND list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.98
), {_components_sql("SELECT vec_id FROM embeddings")}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY id, component_id
"""

_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([words[n:n + 1] FOR n IN range(1, greatest(len(words), 2))]) AS s
    FROM (SELECT doc_id, {_words(_ASCII_LOWER)} AS words FROM documents) WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS id, b.doc_id AS other FROM sized a JOIN sized b USING (s)
    GROUP BY id, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), {_components_sql("SELECT doc_id FROM documents")}
SELECT id AS doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = id) AS n_shingles,
       component_id, id = component_id AS kept
FROM components
"""

REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_words("text")} AS words FROM documents)
), runs AS (
    SELECT *, list(word) OVER (text ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), starts AS (
    SELECT *, len(run) = 35 AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM runs
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
