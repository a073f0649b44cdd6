"""DuckDB reference implementations of the corpus queries expressible in SQL, written for clarity rather than scale."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_SPLIT_CTE = f"split AS MATERIALIZED (SELECT row_number() OVER () row_no, doc_id, text, {_WORDS_EXPR} AS words FROM documents)"


def _word_windows_sql(length: int) -> str:
    return f"""SELECT row_no, doc_id, start, array_to_string(words[start : start + {length - 1}], ' ') AS passage
               FROM (SELECT *, unnest(range(1, len(words) - {length} + 2)) AS start FROM split)"""


EXACT_DEDUP_SQL = r"""
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
    FROM (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
          FROM documents)
    WINDOW equal AS (PARTITION BY text_sha256)"""

QUALITY_RULES_SQL = rf"""
    WITH {_SPLIT_CTE},
    repeated AS (FROM ({_word_windows_sql(8)}) QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1),
    covered AS (SELECT row_no, count(DISTINCT place) AS n_covered
                FROM (SELECT row_no, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY row_no),
    pairs AS (SELECT row_no, max(n) AS n_top_pair
              FROM (SELECT row_no, count(*) AS n FROM ({_word_windows_sql(2)}) GROUP BY row_no, passage) GROUP BY row_no),
    measured AS (
        SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
               len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
               len(lines) AS n_lines, coalesce(n_top_pair, 0) AS n_top_pair
        FROM (SELECT *, [line FOR line IN string_split(coalesce(text, ''), chr(10))
                         IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines FROM split)
        LEFT JOIN covered USING (row_no) LEFT JOIN pairs USING (row_no))
    SELECT * EXCLUDE (n_lines, n_top_pair), n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           NOT (base_failed OR 4 * n_symbols > n_words OR 2 * n_dup_lines > n_lines OR word_chars > 25 * n_words
                OR 5 * n_top_pair > n_words) AS kept,
           n_lines
    FROM measured"""

SUBSTRING_DEDUP_SQL = f"""
    WITH {_SPLIT_CTE},
    repeated AS (FROM ({_word_windows_sql(50)}) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
    removed AS (SELECT row_no, unnest(range(start, start + 50)) AS place FROM repeated),
    kept AS (SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_words
             FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
             ANTI JOIN removed USING (row_no, place) GROUP BY row_no)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(kept_words, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (row_no)"""
