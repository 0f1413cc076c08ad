WITH labels(priority, label, pattern) AS (
    VALUES (1, 'KHACH_HANG', 'Kh[áa]ch h[àa]ng'), (2, 'DAI_LY', 'Đ[ạa]i l[ýy]'),
        (3, 'TEN', 'T[êe]n(?: đại lý)?'), (4, 'DON_VI', 'Đ[ơo]n v[ịi]')
), candidates AS (
    SELECT path, priority, label, regexp_extract(
        body_text,
        replace('(?im)^ ' || pattern || ' [:：] ', ' ', '[{{space}}]*') || '([^{{space}}].*)', 1
    ) AS written
    FROM order_docs, labels
), best AS (
    SELECT path, arg_min(label, priority) AS label,
        regexp_replace(arg_min(written, priority), '[{{space}}]+', ' ', 'g') AS written
    FROM candidates
    WHERE written <> ''
    GROUP BY path
)
SELECT path, label,
    trim(regexp_replace(written, '(?i)^T[êe]n( ?đại ?lý)? ?[:：]', '')) AS customer_name
FROM order_docs LEFT JOIN best USING (path)
