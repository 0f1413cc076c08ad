SELECT so_number, o.tax_code, coalesce(max(known.customer_code), max(created.customer_code))
    AS customer_code, count(known.customer_code) AS master_matches
FROM {{loadable_staged_orders}} o
LEFT JOIN dealer known ON known.tax_code = o.tax_code
LEFT JOIN {{staged_new_customers}} created ON created.tax_code = o.tax_code
GROUP BY so_number, o.tax_code
