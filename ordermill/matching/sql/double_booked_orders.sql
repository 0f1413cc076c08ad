WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS item_count
    FROM (
        SELECT DISTINCT order_id, customer_code, order_date, product_code, quantity
        FROM order_line JOIN sales_order USING (order_id)
        WHERE product_code <> ''
    )
    QUALIFY item_count >= 3
)
SELECT a.order_id AS order_a, b.order_id AS order_b, customer_code,
    abs(a.order_date - b.order_date)::INTEGER AS days_apart, count(*)::INTEGER AS shared_items,
    count(*) / (a.item_count + b.item_count - count(*)) AS similarity
FROM items a JOIN items b USING (customer_code, product_code, quantity)
WHERE a.order_id < b.order_id AND days_apart <= 3
GROUP BY order_a, order_b, customer_code, days_apart, a.item_count, b.item_count
HAVING 5 * count(*) >= 4 * (a.item_count + b.item_count - count(*))
