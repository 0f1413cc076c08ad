WITH RECURSIVE dealers AS (
    SELECT customer_code, nullif(trim(tax_code, '{{space}}'), '') AS tax_code,
        nullif(trim(regexp_replace(lower(address), '[{{space}}]+', ' ', 'g')), '') AS address
    FROM dealer
), links(a, b) AS (
    SELECT x.customer_code, y.customer_code FROM dealers x JOIN dealers y USING (tax_code)
    UNION
    SELECT x.customer_code, y.customer_code FROM dealers x JOIN dealers y USING (address)
), reached(customer_code, other) AS (
    SELECT customer_code, customer_code FROM dealers
    UNION
    SELECT customer_code, b FROM reached JOIN links ON a = other
), members AS (
    SELECT customer_code, min(other) AS cluster_code FROM reached GROUP BY 1
)
SELECT customer_code, cluster_code, count(*) OVER same_cluster AS cluster_size,
    count(DISTINCT tax_code) OVER same_cluster AS tax_codes
FROM members JOIN dealers USING (customer_code)
WINDOW same_cluster AS (PARTITION BY cluster_code)
