WITH orders AS (
    SELECT so_number, row_number() OVER (ORDER BY so_number)
        + (SELECT coalesce(max(order_id), 0) FROM sales_order) AS order_id
    FROM {{loadable_staged_orders}}
)
SELECT row_number() OVER (ORDER BY so_number, line_no, product_code, quantity, unit_price, line_total)
        + (SELECT coalesce(max(line_id), 0) FROM order_line) AS line_id,
    order_id, so_number, product_code, quantity, unit_price, line_total
FROM stage_ol JOIN orders USING (so_number)
