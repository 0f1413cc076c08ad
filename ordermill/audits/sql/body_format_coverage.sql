WITH counts AS (
    SELECT coalesce(lower(regexp_extract(from_address, '@([^@]*)$', 1)), '') AS domain,
        coalesce(label, 'NONE') AS label, count(*) AS mails, count(tax_code) AS with_tax_code
    FROM order_docs JOIN {{body_names}} USING (path) JOIN {{body_contacts}} USING (path)
    GROUP BY 1, 2
)
SELECT *, mails / sum(mails) OVER (PARTITION BY domain) AS share FROM counts
