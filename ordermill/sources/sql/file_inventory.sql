WITH files AS (
    SELECT *, CASE
        WHEN regexp_full_match(path, 'emails/[^/]+\.eml') THEN 'MAIL'
        WHEN regexp_full_match(path, 'pdfs/[^/]+\.pdf') THEN 'SIDECAR'
        ELSE 'IGNORED'
    END AS role
    FROM source_files
), stems AS (
    SELECT *, CASE WHEN role <> 'IGNORED' THEN left(split_part(path, '/', 2), -4) END AS stem
    FROM files
)
SELECT f.path, f.role, f.stem, octet_length(f.content)::BIGINT AS byte_count,
    CASE WHEN f.stem IS NOT NULL THEN partner.path IS NOT NULL END AS paired
FROM stems f LEFT JOIN stems partner ON partner.stem = f.stem AND partner.role <> f.role
