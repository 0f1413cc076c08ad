WITH sequences AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word,
        unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS content
    FROM sequences
), starts AS (
    SELECT doc_id, place, word,
        content IS NOT NULL AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeats
    FROM places
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
