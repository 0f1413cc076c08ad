WITH spellings AS (
    SELECT tax_code, nullif(customer_name, '') AS customer_name,
        nullif(customer_address, '') AS address
    FROM {{loadable_staged_orders}}
), customers AS (
    SELECT * FROM spellings
    QUALIFY row_number() OVER (PARTITION BY tax_code ORDER BY customer_name, address) = 1
)
SELECT * FROM {{codes_of_newcomers}}
