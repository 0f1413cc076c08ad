WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_code) AS orders
    FROM (SELECT DISTINCT order_id, product_code FROM order_line WHERE product_code <> '')
)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS together,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_code < b.product_code
GROUP BY product_a, product_b, orders_a, orders_b
HAVING together >= 5
