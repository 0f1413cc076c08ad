WITH found AS (
    SELECT path,
        nullif(regexp_extract(doc_text, 'BH\d\d\.\d{4,}'), '') AS printed,
        regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', '') AS stem,
        coalesce(
            nullif(regexp_extract(doc_text, 'Ngày[:{{space}}]+(\d\d/\d\d/\d{4})', 1), ''),
            regexp_extract(doc_text, '\d\d/\d\d/\d{4}')
        ) AS written_date
    FROM order_docs
    WHERE doc_text IS NOT NULL
), sourced AS (
    SELECT *, CASE
        WHEN printed IS NOT NULL THEN 'TEXT'
        WHEN starts_with(stem, 'BH') AND contains(stem, '_') THEN 'FILE_NAME'
    END AS number_source
    FROM found
)
SELECT path,
    CASE number_source WHEN 'TEXT' THEN printed WHEN 'FILE_NAME' THEN regexp_replace(stem, '_', '.')
    END AS so_number,
    number_source,
    CASE WHEN written_date NOT LIKE '%/0000' THEN try_strptime(written_date, '%d/%m/%Y')::DATE
    END AS order_date
FROM sourced
