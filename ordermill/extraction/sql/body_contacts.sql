-- White space is first reduced to single spaces and bare line breaks, which keeps patterns short.
WITH bodies AS (
    SELECT path, regexp_replace(regexp_replace(
        array_to_string(
            [regexp_replace(line, '[{{space}}]+', ' ', 'g') FOR line IN string_split(body_text, chr(10))],
            chr(10)
        ), '(?m)^ | $', '', 'g'), '\n+', chr(10), 'g') AS body
    FROM order_docs
)
SELECT path,
    nullif(regexp_extract(body, '(?i)(?:^|[^\pL\pN_])MST\s?[:：]\s?(\d{8,15})', 1), '') AS tax_code,
    nullif(regexp_extract(body, '(?im)^Đ[ịi]a\s?ch[ỉi]\s?[:：]\s?(.+)', 1), '') AS address,
    nullif(regexp_extract(
        body, '(?im)^(?:Tel|S[ĐD]T|Li[êe]n\s?h[ệe]|Đi[ệe]n\s?tho[ạa]i)\s?[:：]\s?([\d .+()-]+)$', 1
    ), '') AS phone
FROM bodies
