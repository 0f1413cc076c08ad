WITH vocabulary AS (
    SELECT word, regexp_replace(word, '[^\x00-\xFF]', 'n', 'g') AS mask, count(*) AS uses
    FROM (
        SELECT unnest(regexp_extract_all(product_name, '[^{{space}}]+')) AS word
        FROM product WHERE is_active
    )
    GROUP BY word
), names AS (
    SELECT DISTINCT product_name, regexp_extract_all(product_name, '[^{{space}}]+') AS words
    FROM stage_ol WHERE product_name IS NOT NULL
), written AS (
    SELECT product_name, unnest(words) AS original, generate_subscripts(words, 1) AS place FROM names
), repaired AS (
    SELECT product_name, place, original, first(word ORDER BY word <> original, uses DESC, word) AS word
    FROM written LEFT JOIN vocabulary ON mask = regexp_replace(original, '[^\x00-\xFF]', 'n', 'g')
    GROUP BY ALL
)
SELECT product_name,
    coalesce(string_agg(coalesce(word, original), ' ' ORDER BY place), '') AS repaired_name,
    (count(*) FILTER (word <> original))::INTEGER AS changed_words,
    (count(original) FILTER (word IS NULL))::INTEGER AS unknown_words
FROM names LEFT JOIN repaired USING (product_name)
GROUP BY product_name
