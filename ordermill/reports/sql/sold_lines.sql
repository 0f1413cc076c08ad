SELECT order_id, order_date, fiscal_year, fiscal_quarter, fiscal_month, customer_code, product_code,
    product_name, is_active, product.line_id AS line_id_fk, group_code,
    province.province_id, province_name, region, quantity, line_total
FROM order_line
JOIN sales_order USING (order_id)
JOIN product USING (product_code)
LEFT JOIN product_line ON product_line.line_id = product.line_id
LEFT JOIN dealer USING (customer_code)
LEFT JOIN province ON province.province_id = dealer.province_id
