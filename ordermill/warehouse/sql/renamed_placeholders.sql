WITH best AS (
    SELECT product_code, product_name AS clean
    FROM stage_ol
    WHERE NOT contains(product_name, '■') AND regexp_matches(product_name, '[^\x00-\xFF]')
    GROUP BY product_code, product_name
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY count(*) DESC, product_name) = 1
)
SELECT p.* REPLACE (coalesce(clean, p.product_name) AS product_name),
    clean IS NOT NULL AND clean IS DISTINCT FROM p.product_name AS updated
FROM product p LEFT JOIN best ON best.product_code = p.product_code AND NOT p.is_active
