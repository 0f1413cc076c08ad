WITH added AS {{loaded_mailed_lines}},
dealers AS (SELECT * FROM dealer UNION ALL BY NAME SELECT * FROM {{mailed_new_customers}}),
products AS (
    SELECT * FROM product
    UNION ALL BY NAME
    SELECT product_code, first(product_name ORDER BY path, position) AS product_name
    FROM added ANTI JOIN product USING (product_code)
    WHERE product_code <> ''
    GROUP BY product_code
), lines AS (
    SELECT order_line.so_number, order_date, customer_code, product_code, quantity, unit_price, line_total
    FROM order_line JOIN sales_order USING (order_id)
    WHERE fiscal_year = 2026 AND fiscal_month = 3
    UNION ALL
    SELECT so_number, order_date, customer_code, product_code, quantity, unit_price, line_total
    FROM added
    WHERE strftime(order_date, '%Y-%m') = '2026-03'
)
SELECT so_number, order_date, weekofyear(order_date)::SMALLINT AS week_of_year, dealers.customer_code,
    customer_name, province_name, region, product_code, product_name, line_name, group_code,
    quantity, unit_price, line_total
FROM lines
JOIN products USING (product_code)
LEFT JOIN product_line USING (line_id)
LEFT JOIN dealers ON dealers.customer_code = lines.customer_code
LEFT JOIN province USING (province_id)
