SELECT so_number, invoice_symbol, invoice_number, order_date, customer_code, customer_tax_code,
    customer_name, customer_address, total_amount, total_quantity, line_count
FROM stage_so
