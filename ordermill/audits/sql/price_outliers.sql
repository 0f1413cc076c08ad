WITH medians AS (
    SELECT product_code, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price,
        count(*) AS history_lines
    FROM order_line
    WHERE product_code <> '' AND unit_price > 0
    GROUP BY product_code
)
SELECT so_number, line_no, product_code, unit_price, median_price, history_lines,
    CASE WHEN unit_price > 2 * median_price THEN 'HIGH' WHEN 2 * unit_price < median_price THEN 'LOW'
    END AS direction
FROM stage_ol JOIN medians USING (product_code)
WHERE history_lines >= 5 AND unit_price > 0 AND direction IS NOT NULL
