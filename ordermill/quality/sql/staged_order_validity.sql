WITH sums AS (
    SELECT so_number, count(*) AS line_rows, sum(line_total) AS line_sum FROM stage_ol GROUP BY 1
), issues AS (
    SELECT so_number, count(*) AS line_issues FROM {{staged_line_issues}} GROUP BY 1
), orders AS (
    SELECT so_number, total_amount, coalesce(line_rows, 0) AS line_rows,
        coalesce(line_sum, 0)::DECIMAL(25, 2) AS line_sum, coalesce(line_issues, 0) AS line_issues,
        coalesce(abs(sums.line_sum - total_amount) > greatest(10, abs(total_amount) * 0.00001), false)
            AS total_mismatch
    FROM stage_so LEFT JOIN sums USING (so_number) LEFT JOIN issues USING (so_number)
)
SELECT *, line_rows > 0 AND line_issues = 0 AND NOT total_mismatch AS is_valid FROM orders
