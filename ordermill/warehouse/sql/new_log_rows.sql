WITH unseen AS (
    SELECT message_id, nullif(from_address, '') AS from_address, received_at,
        nullif(attachment_name, '') AS attachment_name, nullif(so_number, '') AS so_number,
        processing_status, nullif(error_message, '') AS error_message
    FROM stage_log ANTI JOIN email_log USING (message_id)
), winners AS (
    SELECT DISTINCT ON (message_id) * FROM unseen
    ORDER BY received_at, processing_status, so_number, attachment_name, from_address, error_message
)
SELECT row_number() OVER (ORDER BY received_at, message_id)
        + (SELECT coalesce(max(log_id), 0) FROM email_log) AS log_id,
    *, TIMESTAMPTZ '2026-04-15 00:00:00+00' AS processed_at
FROM winners
