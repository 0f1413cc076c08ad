SELECT fiscal_year, fiscal_quarter,
    CASE grouping(region, province_id) WHEN 0 THEN 'PROVINCE' WHEN 1 THEN 'REGION' ELSE 'TOTAL'
    END AS level,
    region, province_id, province_name, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_code) AS dealers, sum(line_total)::DECIMAL(25, 2) AS revenue
FROM {{sold_lines}}
GROUP BY fiscal_year, fiscal_quarter, ROLLUP (region, (province_id, province_name))
