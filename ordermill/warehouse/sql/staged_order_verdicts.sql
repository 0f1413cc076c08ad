WITH headers AS (
    SELECT so_number, count(*) AS n, max(trim(customer_tax_code, '{{space}}')) AS tax_code
    FROM stage_so GROUP BY 1
), lines AS (
    SELECT so_number, count(*) AS n FROM stage_ol GROUP BY 1
)
SELECT so_number, coalesce(headers.n, 0) AS header_rows, coalesce(lines.n, 0) AS line_rows, CASE
    WHEN headers.n IS NULL THEN 'NO_HEADER'
    WHEN so_number IN (SELECT so_number FROM sales_order) THEN 'STORED'
    WHEN headers.n > 1 THEN 'REPEATED'
    WHEN tax_code <> '' THEN 'LOADABLE'
    ELSE 'NO_TAX_CODE'
END AS verdict
FROM headers FULL JOIN lines USING (so_number)
