SELECT * EXCLUDE (customer_code), trim(customer_tax_code, '{{space}}') AS tax_code
FROM stage_so
WHERE so_number IN (SELECT so_number FROM {{staged_order_verdicts}} WHERE verdict = 'LOADABLE')
