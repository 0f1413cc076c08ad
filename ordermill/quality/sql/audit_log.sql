SELECT path, message_id, from_address, received_at, attachment_name,
    CASE WHEN parsed THEN so_number END AS so_number,
    CASE
        WHEN review_flags = '' THEN 'OK'
        WHEN valid THEN 'REVIEW_REQUIRED'
        WHEN parsed THEN 'VALIDATION_ERROR'
        WHEN read_error IS NULL AND doc_text IS NULL THEN 'NO_ATTACHMENT'
        ELSE 'PARSE_ERROR'
    END AS processing_status,
    CASE processing_status
        WHEN 'REVIEW_REQUIRED' THEN replace(review_flags, ';', '; ')
        WHEN 'VALIDATION_ERROR' THEN issues
        WHEN 'NO_ATTACHMENT' THEN 'Email has no PDF attachment'
        WHEN 'PARSE_ERROR' THEN coalesce(read_error, parse_error)
    END AS error_message
FROM {{flagged_orders}}
