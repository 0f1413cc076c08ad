SELECT table_name, column_name, missing_value, count(*) AS affected_rows
FROM (
    SELECT 'order_line', 'order_id', order_id::VARCHAR
    FROM order_line ANTI JOIN sales_order USING (order_id)
    UNION ALL
    SELECT 'order_line', 'product_code', product_code
    FROM order_line ANTI JOIN product USING (product_code)
    UNION ALL
    SELECT 'sales_order', 'customer_code', customer_code
    FROM sales_order ANTI JOIN dealer USING (customer_code)
    UNION ALL
    SELECT 'dealer', 'province_id', province_id::VARCHAR
    FROM dealer ANTI JOIN province USING (province_id)
    UNION ALL
    SELECT 'product', 'line_id', line_id::VARCHAR
    FROM product ANTI JOIN product_line USING (line_id)
) links(table_name, column_name, missing_value)
GROUP BY ALL
