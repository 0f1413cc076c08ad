SELECT path, so_number, message_id, received_at, customer_tax_code, customer_name, review_flags,
    concat_ws(
        ' | ',
        CASE WHEN is_garbled THEN 'Ask the dealer to resend with customer details' END,
        CASE WHEN is_seller THEN 'Confirm who the real customer is' END,
        CASE WHEN review_flags LIKE '%NEW_MST%' THEN 'Verify the tax code and create the customer' END,
        CASE WHEN unknown_codes > 0 THEN 'Verify the product code and add the SKU' END
    ) AS suggested_action
FROM {{flagged_orders}}
WHERE review_flags <> ''
