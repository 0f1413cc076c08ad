-- DuckDB's levenshtein counts bytes, so the suggestion holds for ASCII codes.
WITH unknown_codes AS (
    SELECT concat(product_code) AS product_code, count(*) AS lines,
        count(DISTINCT so_number) AS orders, sum(line_total)::DECIMAL(25, 2) AS amount
    FROM stage_ol
    WHERE concat(product_code) NOT IN (SELECT product_code FROM product WHERE product_code <> '')
    GROUP BY 1
), distances AS (
    SELECT u.product_code, p.product_code AS code,
        levenshtein(upper(u.product_code), upper(p.product_code)) AS distance
    FROM unknown_codes u, product p
    WHERE u.product_code <> '' AND distance <= 1
)
SELECT unknown_codes.*, first(code ORDER BY distance, code) AS suggested_code
FROM unknown_codes LEFT JOIN distances USING (product_code)
GROUP BY ALL
