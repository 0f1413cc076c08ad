SELECT *, processing_status = 'OK' OR processing_status = 'REVIEW_REQUIRED'
    AND NOT contains(concat(error_message), 'GARBLED_CUSTOMER_NAME')
    AND NOT contains(concat(error_message), 'SELLER_AS_CUSTOMER') AS accepted
FROM email_log
WHERE so_number IS NOT NULL
