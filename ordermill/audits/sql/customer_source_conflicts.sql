SELECT path, b.tax_code AS body_tax_code, customer_tax_code AS document_tax_code, body_known,
    document_known, CASE
        WHEN b.tax_code = '0000000042' THEN 'SELLER_IN_BODY'
        WHEN body_known AND document_known THEN 'BOTH_KNOWN'
        WHEN body_known THEN 'BODY_KNOWN'
        WHEN document_known THEN 'DOCUMENT_KNOWN'
        ELSE 'NEITHER_KNOWN'
    END AS verdict
FROM (
    SELECT *, tax_code IN (SELECT coalesce(tax_code, '') FROM dealer) AS body_known
    FROM {{body_contacts}}
) b JOIN (
    SELECT *, customer_tax_code IN (SELECT coalesce(tax_code, '') FROM dealer) AS document_known
    FROM {{document_customers}}
) d USING (path)
WHERE b.tax_code <> customer_tax_code
