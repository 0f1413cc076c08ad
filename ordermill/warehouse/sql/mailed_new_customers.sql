WITH customers AS (
    SELECT DISTINCT ON (tax_code) tax_code, customer_name, customer_address AS address
    FROM {{loadable_mailed_orders}}
    ORDER BY path
)
SELECT * FROM {{codes_of_newcomers}}
