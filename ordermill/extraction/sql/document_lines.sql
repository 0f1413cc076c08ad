SELECT path, row_number() OVER (PARTITION BY path ORDER BY table_no, row_no)::INTEGER AS position,
    try_cast(cells[1] AS INTEGER) AS line_no, cells[2] AS product_code, cells[3] AS product_name,
    coalesce(nullif(cells[4], ''), 'Chiếc') AS unit, quantity, unit_price, line_total
FROM {{table_rows}}
WHERE in_goods AND row_no > 1 AND regexp_full_match(cells[1], '\d+')
