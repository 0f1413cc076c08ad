WITH numbers AS (
    SELECT DISTINCT is_stored, left(so_number, 4) AS series, so_number[6:]::BIGINT AS serial
    FROM (
        SELECT true AS is_stored, so_number FROM sales_order
        UNION ALL SELECT false, so_number FROM email_log
    )
    WHERE regexp_full_match(so_number, 'BH\d\d\.\d{4,15}')
), gaps AS (
    SELECT series, serial + 1 AS first_missing,
        lead(serial) OVER (PARTITION BY series ORDER BY serial) - 1 AS last_missing
    FROM numbers
    WHERE is_stored
    QUALIFY last_missing >= first_missing
)
SELECT gaps.*, last_missing - first_missing + 1 AS missing, count(serial) AS logged
FROM gaps LEFT JOIN numbers
    ON numbers.series = gaps.series AND serial BETWEEN first_missing AND last_missing
GROUP BY ALL
