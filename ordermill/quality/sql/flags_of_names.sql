-- The name tests for each row of `names_to_check`, which the enclosing statement defines.
SELECT *,
    regexp_matches(
        concat(' ', lower(customer_name), ' '),
        '■|thnng|nhnt|hnng[^\pL\pN_]|[^\pL\pN_]nnp[^\pL\pN_]|cn[{{space}}]*ph[ae]n'
    ) AS is_garbled,
    regexp_matches(concat(lower(customer_name)), 'lữ[{{space}}]*hạc|lu[{{space}}]*hac') AS is_seller
FROM names_to_check
