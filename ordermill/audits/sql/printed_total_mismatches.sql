WITH printed AS (
    SELECT path, arg_max(line_total, (table_no, row_no)) AS printed_total
    FROM {{table_rows}}
    WHERE cells[1] = '' AND line_total IS NOT NULL
    GROUP BY path
)
SELECT path, printed_total, coalesce(sum(line_total), 0)::DECIMAL(32, 4) AS line_sum,
    count(position)::INTEGER AS line_count, (printed_total - line_sum)::DECIMAL(33, 4) AS difference
FROM printed LEFT JOIN {{document_lines}} USING (path)
GROUP BY path, printed_total
HAVING abs(difference) > 10 AND abs(difference) * 100000 > abs(printed_total)
