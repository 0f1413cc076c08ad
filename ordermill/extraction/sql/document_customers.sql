WITH found AS (
    SELECT path,
        regexp_extract(
            doc_text,
            'Đại lý[:{{space}}]+([^:{{space}}].*?)(?:\n|[{{space}}]+MST[:{{space}}])', 1
        ) AS labelled_name,
        [
            line FOR line IN [trim(raw, '{{space}}') FOR raw IN string_split(doc_text, chr(10))]
            IF regexp_matches(line, '^(CÔNG TY|CỬA HÀNG|HỘ KINH DOANH|DOANH NGHIỆP)')
                AND NOT contains(upper(line), 'LỮ HẠC')
        ] AS business_lines,
        regexp_extract_all(doc_text, 'MST[:{{space}}]+(\d{8,15})', 1) AS tax_codes,
        regexp_extract(
            doc_text,
            '(?s)Địa chỉ[:{{space}}]+([^:{{space}}].*?)(?:\n(?:STT|Mã hàng|\d+[{{space}}])|$)', 1
        ) AS address
    FROM order_docs
    WHERE doc_text IS NOT NULL
)
SELECT path,
    coalesce(nullif(trim(labelled_name, '{{space}}'), ''), business_lines[1], 'UNKNOWN')
        AS customer_name,
    [code FOR code IN tax_codes IF code <> '0000000042'][1] AS customer_tax_code,
    nullif(trim(regexp_replace(address, '[{{space}}]+', ' ', 'g')), '') AS customer_address
FROM found
