WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text FROM documents
),
pages AS (
    SELECT *, row_number() OVER (ORDER BY source, text) AS page,
           count(*) OVER (PARTITION BY source) AS host_pages,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           string_split(text, chr(10)) AS lines
    FROM (SELECT DISTINCT source, text FROM docs)
),
windows AS (
    SELECT page, place, [word, lead(word) OVER in_turn, lead(word, 2) OVER in_turn] AS three
    FROM (SELECT page, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pages)
    WINDOW in_turn AS (PARTITION BY page ORDER BY place)
),
repeats AS (
    SELECT page, list_unique(flatten(list([place, place + 1, place + 2]))) AS repeated
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY page, three) > 1)
    GROUP BY page
),
counted_lines AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, plain) AS having_it
    FROM (
        SELECT *, regexp_replace(
                      regexp_replace(lower(line), '[^\p{L}\p{N}]+', '', 'g'), '\p{N}+', '0', 'g'
                  ) AS plain
        FROM (SELECT page, source, host_pages, unnest(lines) AS line FROM pages)
    )
),
cuts AS (
    SELECT page, count(*) AS removed, sum(length(line)) AS chars
    FROM counted_lines
    WHERE plain <> ''
      AND (having_it > 50 OR having_it >= 5 AND having_it > 0.1::DOUBLE * host_pages)
    GROUP BY page
),
measured AS (
    SELECT source, text, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN lines IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS worded,
           (len(worded) - list_unique(worded))::BIGINT AS n_dup_lines,
           coalesce(repeated, 0)::BIGINT AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           coalesce(removed, 0) AS n_removed_lines,
           length(replace(text, chr(10), '')) AS line_chars,
           coalesce((line_chars - chars) / line_chars, 1) AS remaining_share
    FROM pages LEFT JOIN repeats USING (page) LEFT JOIN cuts USING (page)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND remaining_share >= 0.5 AS kept, n_removed_lines, remaining_share
FROM docs
JOIN measured ON docs.source IS NOT DISTINCT FROM measured.source AND docs.text = measured.text
