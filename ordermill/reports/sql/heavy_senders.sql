SELECT lower(trim(from_address, '{{space}}')) AS sender, count(*) AS mails,
    (sum(count(*)) OVER ())::BIGINT AS total_mails
FROM email_log
WHERE processing_status <> 'OK' AND sender <> ''
GROUP BY sender
QUALIFY mails * 100 >= total_mails
