"""Reference implementations of the corpus queries that can be expressed in plain DuckDB SQL."""

import string

_sql_ascii_lower = (
    f"translate({{}}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')".format
)
_TEXT = _sql_ascii_lower("coalesce(text, '')")

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
       doc_id = max(doc_id) OVER equals AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, {_TEXT} AS normalised FROM documents)
WINDOW equals AS (PARTITION BY normalised)
"""

_WORDS = r"regexp_extract_all(lower(text), '[\pL\pM\pN]+')"
_ITEM_WIDTHS = f"SELECT DISTINCT least(len({_WORDS}), 5) AS width FROM benchmark"


def _shingles(table: str, key: str, widths: str = "SELECT 5 AS width") -> str:
    return f"""
    SELECT DISTINCT {key},
           unnest([array_to_string(words[place : place + width - 1], ' ')
                   FOR place IN generate_series(1, greatest(len(words) - width + 1, 1))]) AS shingle
    FROM (SELECT {key}, {_WORDS} AS words FROM {table}), ({widths})
    WHERE len(words) > 0 AND width > 0"""


BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size
    FROM ({_shingles("benchmark", "item_id")})
), contained AS (
    SELECT doc_id, count(*) / size AS containment
    FROM ({_shingles("documents", "doc_id", _ITEM_WIDTHS)}) JOIN items USING (shingle)
    GROUP BY doc_id, item_id, size
    HAVING 4 * count(*) >= 3 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id
"""
