-- Every full-width row of every document table, with its cells trimmed and its numbers read.
WITH tables AS (
    SELECT path, unnest(doc_tables) AS all_rows, generate_subscripts(doc_tables, 1) AS table_no
    FROM order_docs
), raw_rows AS (
    SELECT path, table_no, all_rows[1] AS heading, unnest(all_rows) AS raw,
        generate_subscripts(all_rows, 1) AS row_no
    FROM tables
), trimmed AS (
    SELECT *, [trim(coalesce(cell, ''), '{{space}}') FOR cell IN raw] AS cells,
        lower(array_to_string([coalesce(cell, '') FOR cell IN heading], ' ')) AS heading_text
    FROM raw_rows
    WHERE len(raw) >= 7
), numeric AS (
    SELECT *, [
        CASE WHEN regexp_full_match(digits, '[+-]?(\d+,?\d*|,\d+)') THEN replace(digits, ',', '.') END
        FOR digits IN [replace(cell, '.', '') FOR cell IN cells]
    ] AS numbers
    FROM trimmed
)
SELECT path, table_no, row_no, cells,
    len(heading) >= 7 AND heading_text LIKE '%stt%' AND heading_text LIKE '%mã hàng%' AS in_goods,
    try_cast(numbers[5] AS DECIMAL(14, 4)) AS quantity,
    try_cast(numbers[6] AS DECIMAL(22, 4)) AS unit_price,
    try_cast(numbers[7] AS DECIMAL(22, 4)) AS line_total
FROM numeric
