WITH mail_log AS (SELECT * FROM stage_log)
SELECT flag, count(*) AS mails, count(*) / (SELECT count(*) FROM mail_log) AS share,
    count(*) * 10 > (SELECT count(*) FROM mail_log) AS alert,
    row_number() OVER (ORDER BY count(*) DESC, flag)::INTEGER AS position
FROM {{flags_of_log}}
GROUP BY flag
