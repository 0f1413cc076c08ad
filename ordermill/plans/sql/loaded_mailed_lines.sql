-- The lines that loading `order_docs` stores, with their order and its dealer's code.
WITH dealers AS (
    SELECT tax_code, max(customer_code) AS customer_code
    FROM (SELECT * FROM dealer UNION ALL BY NAME SELECT * FROM {{mailed_new_customers}})
    GROUP BY tax_code
)
SELECT path, position, so_number, order_date, customer_code, product_code, product_name,
    round(quantity, 2)::DECIMAL(10, 2) AS quantity, round(unit_price, 2)::DECIMAL(15, 2) AS unit_price,
    round(line_total, 2)::DECIMAL(15, 2) AS line_total,
    dense_rank() OVER (ORDER BY path) + (SELECT coalesce(max(order_id), 0) FROM sales_order) AS order_id
FROM {{loadable_mailed_orders}} JOIN dealers USING (tax_code) JOIN {{document_lines}} USING (path)
