-- A new dealer for each unseen tax code in `customers`, which the enclosing statement defines.
SELECT tax_code,
    printf('KH-NEW-%05d', row_number() OVER (ORDER BY tax_code) + (
        SELECT coalesce(max(try_cast(regexp_extract(customer_code, '\d+$') AS BIGINT)), 0)
        FROM dealer WHERE starts_with(customer_code, 'KH-NEW-')
    )) AS customer_code,
    customer_name, address
FROM customers ANTI JOIN dealer USING (tax_code)
