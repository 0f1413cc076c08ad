WITH resent AS (
    SELECT so_number, order_id FROM sales_order SEMI JOIN stage_so USING (so_number)
), staged AS (
    SELECT order_id, concat(product_code) AS code, quantity, unit_price, line_total
    FROM stage_ol JOIN resent USING (so_number)
), kept AS (
    SELECT order_id, concat(product_code) AS code, quantity, unit_price, line_total
    FROM order_line SEMI JOIN resent USING (order_id)
), added AS (FROM staged EXCEPT ALL FROM kept),
removed AS (FROM kept EXCEPT ALL FROM staged),
compared AS (
    SELECT so_number, order_id,
        (SELECT count(*) FROM added WHERE order_id = r.order_id) AS lines_added,
        (SELECT count(*) FROM removed WHERE order_id = r.order_id) AS lines_removed,
        (
            (SELECT coalesce(sum(line_total), 0) FROM staged WHERE order_id = r.order_id)
            - (SELECT coalesce(sum(line_total), 0) FROM kept WHERE order_id = r.order_id)
        )::DECIMAL(26, 2) AS amount_change
    FROM resent r
)
SELECT *, lines_added + lines_removed > 0 AS changed FROM compared
