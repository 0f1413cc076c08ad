SELECT product_code, nullif(product_name, '') AS product_name, NULL::BIGINT AS line_id,
    NULL::VARCHAR AS color, 'Chiếc' AS unit, false AS is_active
FROM stage_ol SEMI JOIN {{loadable_staged_orders}} USING (so_number)
WHERE product_code <> '' AND product_code NOT IN (SELECT product_code FROM product)
QUALIFY row_number() OVER (
    PARTITION BY product_code ORDER BY so_number, line_no, nullif(stage_ol.product_name, '')
) = 1
