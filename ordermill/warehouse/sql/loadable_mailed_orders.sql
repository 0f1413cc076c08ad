SELECT * EXCLUDE (customer_code), customer_tax_code AS tax_code
FROM {{accepted_orders}}
WHERE so_number NOT IN (SELECT so_number FROM sales_order)
QUALIFY count(*) OVER (PARTITION BY so_number) = 1 AND customer_tax_code IS NOT NULL
