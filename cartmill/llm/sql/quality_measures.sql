-- The measures that the quality rules take of each text by itself.
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(
               string_split(coalesce(text, ''), chr(10)),
               lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, start,
           list(word) OVER (
               PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
           ) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM worded)
    QUALIFY len(run) = 8
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 8)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM worded
LEFT JOIN (SELECT doc_id, count(*) AS repeated FROM covered GROUP BY doc_id) USING (doc_id)
