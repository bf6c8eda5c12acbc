"""DuckDB reference queries for the text jobs that can be expressed in SQL."""

from meterline.llm.quality import STOP_WORDS

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

QUALITY_RULES = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '{_WORD_PATTERN}') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT row_id, place, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text
        || ' ' || lead(word, 3) OVER text || ' ' || lead(word, 4) OVER text AS phrase
    FROM placed WINDOW text AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
), covered AS (
    SELECT row_id, count(DISTINCT inside) AS n_repeat_words
    FROM (SELECT row_id, unnest(range(place, place + 5)) AS inside FROM repeated) GROUP BY row_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '{_WHITESPACE_PATTERN}', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
        len([w FOR w IN words IF list_contains({sorted(STOP_WORDS)}, lower(w))]) AS n_stop,
        len(lines) AS n_lines,
        len([l FOR l IN lines IF regexp_matches(l, '^{_WHITESPACE_PATTERN}*[-*•‣◦]{_WHITESPACE_PATTERN}')]) AS n_bullets,
        len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…){_WHITESPACE_PATTERN}*$')]) AS n_ellipses
    FROM texts LEFT JOIN covered USING (row_id)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 10, 'too_short', NULL),
        if(5 * n_repeat_words > n_words, 'repeated_phrases', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(10 * n_capitals > 4 * word_chars, 'capitals', NULL),
        if(n_words >= 50 AND 50 * n_stop < n_words, 'stop_words', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(n_words >= 50 AND 10 * n_bullets > 9 * n_lines, 'bullet_lines', NULL),
        if(n_words >= 50 AND 10 * n_ellipses > 3 * n_lines, 'ellipsis_lines', NULL)
    ) AS broken_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 5 * n_repeat_words > n_words AS base_failed,
    broken_rules = '' AS kept, broken_rules
FROM judged
"""
