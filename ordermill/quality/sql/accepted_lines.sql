SELECT path, so_number, line_no, product_code, product_name, unit, quantity, unit_price, line_total
FROM {{accepted_orders}} JOIN {{document_lines}} USING (path)
