"""DuckDB SQL reference implementations of the exact corpus plans.

The queries read the corpus tables as views. They compare texts rather than hashes and evaluate all
pairs, so they are only suitable for small tables. The tests check each plan against its query.
"""

from string import ascii_lowercase, ascii_uppercase

from ringledger.llm.columns import TERM, WORD

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '{WORD}') AS words FROM documents),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM docs
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM words
    QUALIFY place <= greatest(n_words - 4, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS here, other.doc_id AS there
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reachable(doc_id, here) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, there FROM reachable JOIN links USING (here)
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(here) AS component_id,
    doc_id = min(here) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH
items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWERED}, '{TERM}') AS words
    FROM benchmark
),
windows AS (
    SELECT DISTINCT item_id, words[place:place + 9] AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM items)
),
pieces AS (
    SELECT doc_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, '(?s).*?{TERM}') AS pieces FROM documents)
),
words AS (
    SELECT doc_id, place, word,
        sum(length(piece)) OVER (PARTITION BY doc_id ORDER BY place)::BIGINT AS end_char,
        list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS ahead
    FROM (SELECT *, regexp_extract(piece, '{TERM}') AS word FROM pieces)
),
hits AS (
    SELECT doc_id, item_id, true AS is_hit, unnest(range(place, place + len(passage))) AS place
    FROM words JOIN windows ON word = passage[1] AND ahead[1:len(passage)] = passage
)
SELECT doc_id,
    count(DISTINCT place) AS n_words,
    count(DISTINCT place) FILTER (is_hit) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated,
    min(end_char - length(word)) FILTER (is_hit) AS first_char,
    max(end_char) FILTER (is_hit) AS end_char
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN hits USING (doc_id, place)
GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '{WORD}') AS words FROM documents)
),
windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM words
),
judged AS (
    SELECT *, len(passage) = 20
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM judged
),
runs AS (
    SELECT *, lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_cut
    FROM covered
)
SELECT doc_id,
    count(place) AS n_words,
    count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256,
    count(*) FILTER (goes AND NOT follows_cut) AS n_intervals
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""
