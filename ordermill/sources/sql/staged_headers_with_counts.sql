SELECT so_number, nullif(invoice_symbol, '') AS invoice_symbol,
    nullif(invoice_number, '') AS invoice_number, order_date,
    nullif(customer_code, '') AS customer_code, nullif(customer_tax_code, '') AS customer_tax_code,
    nullif(customer_name, '') AS customer_name, nullif(customer_address, '') AS customer_address,
    total_amount, total_quantity, line_count,
    (SELECT count(*) FROM stage_ol l WHERE l.so_number = o.so_number) AS line_rows,
    (SELECT coalesce(sum(line_total), 0) FROM stage_ol l WHERE l.so_number = o.so_number)
        ::DECIMAL(25, 2) AS line_sum,
    (SELECT count(*) FROM stage_log l WHERE l.so_number = o.so_number) AS log_rows
FROM stage_so o
