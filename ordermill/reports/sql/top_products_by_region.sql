WITH sales AS (
    SELECT fiscal_year, fiscal_month, concat(region) AS region, product_code, product_name,
        sum(quantity)::DECIMAL(20, 2) AS quantity, sum(line_total)::DECIMAL(25, 2) AS revenue
    FROM {{sold_lines}}
    WHERE is_active
    GROUP BY ALL
)
SELECT fiscal_year, fiscal_month, region, row_number() OVER (
        PARTITION BY fiscal_year, fiscal_month, region ORDER BY revenue DESC, product_code
    )::INTEGER AS position, product_code, product_name, quantity, revenue
FROM sales
QUALIFY position <= 10
