WITH dealers AS (
    SELECT customer_code, sum(line_total)::DECIMAL(25, 2) AS revenue,
        count(DISTINCT order_id) AS orders, max(order_date) AS last_date
    FROM {{sold_lines}}
    WHERE customer_code IS NOT NULL
    GROUP BY customer_code
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER by_value AS position, sum(revenue) OVER by_value AS so_far,
        sum(revenue) OVER () AS total
    FROM dealers
    WINDOW by_value AS (ORDER BY revenue DESC, customer_code)
)
SELECT * EXCLUDE (so_far, total), so_far::DOUBLE / total AS cumulative_share, CASE
    WHEN so_far - revenue < total * 0.80 THEN 'A' WHEN so_far - revenue < total * 0.95 THEN 'B' ELSE 'C'
END AS value_class
FROM ranked
