SELECT *, abs(total_amount) < 10000000000000 AND try_cast(total_quantity AS INTEGER) IS NOT NULL AS corrected
FROM (
    SELECT o.order_id, o.so_number,
        coalesce(sum(l.line_total), 0)::DECIMAL(25, 2) AS total_amount,
        coalesce(sum(trunc(l.quantity)), 0)::BIGINT AS total_quantity, count(l.line_id) AS line_count,
        o.total_amount AS stored_amount, o.total_quantity AS stored_quantity,
        o.line_count AS stored_line_count
    FROM sales_order o LEFT JOIN order_line l USING (order_id)
    GROUP BY ALL
)
WHERE (total_amount, total_quantity, line_count) <> (stored_amount, stored_quantity, stored_line_count)
