WITH names_to_check AS (SELECT * FROM dealer)
SELECT customer_code, is_garbled, is_seller FROM {{flags_of_names}}
