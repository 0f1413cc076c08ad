WITH lines AS (
    SELECT order_id, customer_code, product_code, order_date, line_total
    FROM order_line JOIN sales_order USING (order_id)
), bookings AS (
    SELECT 'DEALER' AS kind, customer_code AS code, customer_name AS name,
        order_id, order_date, line_total
    FROM dealer LEFT JOIN lines USING (customer_code)
    WHERE starts_with(customer_code, 'KH-NEW-')
    UNION ALL
    SELECT 'PRODUCT', product_code, product_name, order_id, order_date, line_total
    FROM product LEFT JOIN lines USING (product_code)
    WHERE NOT is_active
)
SELECT kind, code, name, count(DISTINCT order_id) AS orders,
    coalesce(sum(line_total), 0)::DECIMAL(25, 2) AS revenue,
    min(order_date) AS first_date, max(order_date) AS last_date
FROM bookings
GROUP BY ALL
