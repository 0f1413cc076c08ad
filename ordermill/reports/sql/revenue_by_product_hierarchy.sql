WITH nodes AS (
    SELECT 3 - bit_count(grouping(group_code, line_id_fk, product_code)) AS depth,
        group_code, line_id_fk, product_code, count(DISTINCT order_id) AS orders,
        sum(quantity)::DECIMAL(20, 2) AS quantity, sum(line_total)::DECIMAL(25, 2) AS revenue
    FROM {{sold_lines}}
    WHERE is_active
    GROUP BY ROLLUP (group_code, line_id_fk, product_code)
    HAVING count(*) > 0
)
SELECT ['TOTAL', 'GROUP', 'LINE', 'PRODUCT'][node.depth + 1] AS level, node.* EXCLUDE (depth),
    node.revenue::DOUBLE / nullif(parent.revenue, 0) AS share_of_parent
FROM nodes node LEFT JOIN nodes parent ON parent.depth = node.depth - 1
    AND (parent.depth < 1 OR parent.group_code IS NOT DISTINCT FROM node.group_code)
    AND (parent.depth < 2 OR parent.line_id_fk IS NOT DISTINCT FROM node.line_id_fk)
