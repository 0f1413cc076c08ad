WITH counts AS (
    SELECT processing_status, count(*) AS mails, (SELECT count(*) FROM stage_log) AS total_mails,
        count(*) / (SELECT count(*) FROM stage_log) AS share,
        CASE processing_status WHEN 'OK' THEN 'OK' WHEN 'REVIEW_REQUIRED' THEN 'REVIEW' ELSE 'ERROR'
        END AS headline
    FROM stage_log
    GROUP BY processing_status
)
SELECT *, (sum(mails) OVER (PARTITION BY headline))::BIGINT AS headline_mails FROM counts
