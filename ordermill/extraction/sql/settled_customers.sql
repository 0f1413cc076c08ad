SELECT path,
    coalesce(nullif(b.customer_name, ''), d.customer_name) AS customer_name,
    CASE WHEN b.customer_name <> '' THEN 'BODY' ELSE 'DOCUMENT' END AS name_source,
    coalesce(c.tax_code, d.customer_tax_code) AS customer_tax_code,
    CASE WHEN c.tax_code IS NOT NULL THEN 'BODY' WHEN d.customer_tax_code IS NOT NULL THEN 'DOCUMENT'
    END AS tax_source,
    coalesce(c.address, d.customer_address) AS customer_address,
    CASE WHEN c.address IS NOT NULL THEN 'BODY' WHEN d.customer_address IS NOT NULL THEN 'DOCUMENT'
    END AS address_source
FROM {{document_customers}} d
JOIN {{body_names}} b USING (path)
JOIN {{body_contacts}} c USING (path)
