WITH unknown_products AS (
    SELECT path, count(DISTINCT product_code) AS unknown_codes
    FROM {{document_lines}}
    WHERE product_code = '' OR product_code NOT IN (SELECT product_code FROM product)
    GROUP BY path
)
SELECT *, CASE WHEN valid THEN concat_ws(
    ';',
    CASE WHEN is_garbled THEN 'GARBLED_CUSTOMER_NAME' END,
    CASE WHEN is_seller THEN 'SELLER_AS_CUSTOMER' END,
    CASE WHEN customer_tax_code IS NOT NULL
        AND customer_tax_code NOT IN (SELECT coalesce(tax_code, '') FROM dealer) THEN 'NEW_MST' END,
    'UNKNOWN_PRODUCT(' || unknown_codes || ')'
) END AS review_flags
FROM {{checked_orders}} LEFT JOIN unknown_products USING (path)
