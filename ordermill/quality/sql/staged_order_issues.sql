WITH orders AS {{staged_order_validity}}
SELECT so_number, issue, message FROM {{staged_line_issues}} SEMI JOIN stage_so USING (so_number)
UNION ALL
SELECT so_number, 'NO_LINES', 'Order has no lines' FROM orders WHERE line_rows = 0
UNION ALL
SELECT so_number, 'TOTAL',
    concat('Sum line_total (', line_sum, ') ≠ total_amount header (', total_amount, ')')
FROM orders WHERE total_mismatch
