SELECT * FROM (SELECT *, trim(customer_tax_code, '{{space}}') AS tax_code FROM stage_so)
ANTI JOIN dealer USING (tax_code)
WHERE tax_code <> ''
