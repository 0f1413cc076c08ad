WITH mails AS (
    SELECT *, epoch_us(received_at) AS instant FROM {{log_with_acceptance}} WHERE received_at IS NOT NULL
), acceptances AS (
    SELECT so_number, instant, min(log_id) AS log_id FROM mails WHERE accepted GROUP BY ALL
)
SELECT refused.log_id, refused.so_number, refused.processing_status, resend.log_id AS resend_log_id,
    (resend.instant - refused.instant) // 1000000 AS wait_seconds
FROM mails refused
ASOF LEFT JOIN acceptances resend
    ON refused.so_number = resend.so_number AND refused.instant < resend.instant
WHERE NOT refused.accepted
