SELECT 'sales_order' AS table_name, so_number AS stored_key FROM stage_so SEMI JOIN sales_order USING (so_number)
UNION
SELECT 'email_log', message_id FROM stage_log SEMI JOIN email_log USING (message_id)
