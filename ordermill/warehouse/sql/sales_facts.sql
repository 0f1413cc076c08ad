WITH goods AS (
    SELECT product_code, product_name, color, line_id AS line_id_fk, line_name, group_code, group_name
    FROM product LEFT JOIN product_line USING (line_id)
), buyers AS (
    SELECT customer_code, customer_name, province_id, province_name, region
    FROM dealer LEFT JOIN province USING (province_id)
)
SELECT order_date, fiscal_year, fiscal_quarter, fiscal_month,
    weekofyear(order_date)::SMALLINT AS week_of_year, order_line.so_number, order_id, line_id,
    buyers.*, goods.*, quantity, unit_price, line_total
FROM sales_order
LEFT JOIN buyers ON buyers.customer_code = sales_order.customer_code
JOIN order_line USING (order_id)
JOIN goods ON goods.product_code = order_line.product_code
