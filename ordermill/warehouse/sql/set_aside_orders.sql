WITH oversized AS (
    SELECT path FROM {{document_lines}} GROUP BY path
    HAVING max(abs(round(quantity, 2))) >= 100000000
        OR max(round(greatest(abs(unit_price), abs(line_total)), 2)) >= 10000000000000
        OR abs(sum(round(line_total, 2))) >= 10000000000000
        OR sum(trunc(round(quantity, 2))) > 2147483647
)
SELECT path AS order_key, so_number, order_date, customer_tax_code AS tax_code, customer_name,
    try_cast(o.total_amount AS DECIMAL(15, 2)) AS total_amount, CASE
        WHEN count(*) OVER (PARTITION BY so_number) > 1 THEN 'REPEATED'
        WHEN customer_tax_code IS NULL THEN 'NO_TAX_CODE'
        WHEN path IN (SELECT path FROM oversized) THEN 'TOO_LARGE'
    END AS reason
FROM {{accepted_orders}} o ANTI JOIN sales_order USING (so_number)
QUALIFY reason IS NOT NULL
