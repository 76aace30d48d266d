"""DuckDB SQL reference implementations of the two exact joins, used to verify them in tests."""

from string import ascii_lowercase, ascii_uppercase


def _split_words_sql(text_expr: str) -> str:
    lowercase_expr = f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return rf"regexp_extract_all({lowercase_expr}, '[^\x20\x09-\x0D]+')"


DEDUPLICATED_LINES_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(pieces) AS content, generate_subscripts(pieces, 1)::INT - 1 AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS pieces FROM documents)
),
sets AS (
    SELECT *, list_distinct({_split_words_sql("content")}) AS words,
           row_number() OVER (ORDER BY doc_id, line) AS place
    FROM lines
),
members AS (SELECT place, len(words) AS size, unnest(words) AS word FROM sets),
repeats AS (
    SELECT later.place FROM members later JOIN members earlier USING (word)
    WHERE earlier.place < later.place AND earlier.size BETWEEN 0.8 * later.size AND 2 * later.size
    GROUP BY later.place, later.size, earlier.place, earlier.size
    HAVING 10 * count(*) >= 8 * (later.size + earlier.size - count(*))
),
judged AS (SELECT *, place IN (FROM repeats) AS removed FROM sets)
SELECT doc_id,
       coalesce(string_agg(content, chr(10) ORDER BY line) FILTER (NOT removed),
                if(count(line) > 0, '', NULL)) AS text,
       coalesce(list(line ORDER BY line) FILTER (removed), []) AS removed_lines,
       (count(*) FILTER (removed))::INT AS n_removed
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[i:i + 2], ' ')
                          FOR i IN generate_series(1, greatest(len(words) - 2, sign(len(words))))])
               AS shingles
    FROM (SELECT doc_id, {_split_words_sql("coalesce(text, '')")} AS words FROM documents)
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS linked FROM members a JOIN members b USING (shingle)
    WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, a.size, b.doc_id, b.size
    HAVING 10 * count(*) >= 9 * (a.size + b.size - count(*))
),
reachable (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT linked, origin FROM reachable JOIN links USING (doc_id) WHERE origin < linked
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(origin) FROM reachable WHERE reachable.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""
