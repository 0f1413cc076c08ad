WITH totals AS (
    SELECT path, sum(line_total)::DECIMAL(32, 4) AS total_amount,
        sum(trunc(quantity))::BIGINT AS total_quantity, count(*)::INTEGER AS line_count,
        arg_min(concat_ws(' ', 'Row', line_no, 'could not be parsed'), position)
            FILTER (quantity IS NULL OR unit_price IS NULL OR line_total IS NULL) AS bad_row
    FROM {{document_lines}}
    GROUP BY path
), judged AS (
    SELECT *, CASE
        WHEN so_number IS NULL THEN 'Order number not found'
        WHEN order_date IS NULL THEN 'Order date missing or invalid'
        WHEN line_count IS NULL THEN 'Order has no lines'
        ELSE bad_row
    END AS parse_error
    FROM {{order_headers}} LEFT JOIN totals USING (path)
)
SELECT path, so_number, order_date, total_amount, total_quantity, line_count, parse_error
FROM judged WHERE parse_error IS NULL
UNION ALL BY NAME
SELECT path, parse_error FROM judged WHERE parse_error IS NOT NULL
