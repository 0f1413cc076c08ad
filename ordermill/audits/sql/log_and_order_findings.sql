WITH logged AS (
    SELECT so_number, count(*) AS n, count(*) FILTER (accepted) AS n_accepted
    FROM {{log_with_acceptance}} GROUP BY 1
)
SELECT so_number, CASE
        WHEN order_id IS NULL AND n_accepted > 0 THEN 'NOT_STORED'
        WHEN n IS NULL THEN 'NOT_LOGGED'
        WHEN order_id IS NOT NULL AND n_accepted = 0 THEN 'ONLY_REFUSED'
        WHEN n_accepted > 1 THEN 'ACCEPTED_TWICE'
    END AS finding, order_id, coalesce(n, 0) AS mails, coalesce(n_accepted, 0) AS accepted_mails
FROM logged FULL JOIN sales_order USING (so_number)
WHERE finding IS NOT NULL
