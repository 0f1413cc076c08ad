WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, product_code FROM order_line WHERE product_code <> ''
), baskets AS (
    SELECT count(DISTINCT order_id) AS n FROM items
), held(order_id, codes) AS (
    SELECT order_id, [product_code] FROM items
    UNION ALL
    SELECT order_id, list_append(codes, product_code)
    FROM held JOIN items USING (order_id)
    WHERE product_code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, product_code) >= (SELECT greatest(10, n / 200) FROM baskets)
)
SELECT array_to_string(codes, '|') AS products, len(codes)::INTEGER AS set_size, count(*) AS orders,
    count(*) / (SELECT n FROM baskets) AS support
FROM held
WHERE len(codes) >= 2
GROUP BY codes
