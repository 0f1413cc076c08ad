-- One row per distinct flag of each row of `mail_log`, which the enclosing statement defines.
SELECT * FROM (
    SELECT received_at, unnest(list_distinct([
        trim(split_part(piece, '(', 1), '{{space}}') FOR piece IN string_split(error_message, ';')
    ])) AS flag
    FROM mail_log
    WHERE processing_status = 'REVIEW_REQUIRED'
) WHERE flag <> ''
