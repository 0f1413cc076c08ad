-- One row per issue of each row of `lines_to_check`, which the enclosing statement defines.
WITH exact AS (
    SELECT *, [
        (sign(amount) * (floor(abs(amount)) + CASE
            WHEN abs(amount) % 1 > 0.5 OR abs(amount) % 2 = 1.5 THEN 1 ELSE 0
        END))::HUGEINT
        FOR amount IN [quantity::DECIMAL(19, 4) * unit_price, line_total]
    ] AS whole
    FROM lines_to_check
)
SELECT *, 1 AS issue_no, 'MISMATCH' AS issue, concat(
    'Line ', line_no, ' (', product_code, '): qty × price = ', whole[1], ' ≠ line_total ', whole[2]
) AS message
FROM exact
WHERE abs(whole[1] - whole[2]) > 10 AND abs(whole[1] - whole[2]) * 100000 > floor(abs(line_total))
UNION ALL
SELECT *, 2, 'QUANTITY', concat('Line ', line_no, ': quantity ≤ 0') FROM exact WHERE quantity <= 0
UNION ALL
SELECT *, 3, 'PRICE', concat('Line ', line_no, ': unit_price < 0') FROM exact WHERE unit_price < 0
