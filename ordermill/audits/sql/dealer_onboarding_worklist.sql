WITH unknown_dealers AS {{unknown_dealer_orders}},
orders AS (
    SELECT tax_code, so_number, max(total_amount) AS amount, min(order_date) AS order_date
    FROM unknown_dealers GROUP BY ALL
), names AS (
    SELECT tax_code, first(customer_name ORDER BY n DESC, customer_name) AS usual_name,
        count(*) AS spellings
    FROM (
        SELECT tax_code, customer_name, count(DISTINCT so_number) AS n
        FROM unknown_dealers WHERE customer_name IS NOT NULL GROUP BY ALL
    )
    GROUP BY tax_code
)
SELECT tax_code, usual_name, coalesce(spellings, 0) AS spellings, count(*) AS orders,
    sum(amount)::DECIMAL(25, 2) AS amount, min(order_date) AS first_date,
    max(order_date) AS last_date, row_number() OVER (ORDER BY sum(amount) DESC, tax_code) AS priority
FROM orders LEFT JOIN names USING (tax_code)
GROUP BY tax_code, usual_name, names.spellings
