SELECT so_number, order_id, order_date, customer_code,
    sum(line_total)::DECIMAL(15, 2) AS total_amount, sum(trunc(quantity))::INTEGER AS total_quantity,
    count(*)::INTEGER AS line_count, year(order_date)::INTEGER AS fiscal_year,
    quarter(order_date)::INTEGER AS fiscal_quarter, month(order_date)::INTEGER AS fiscal_month
FROM {{loaded_mailed_lines}}
GROUP BY ALL
