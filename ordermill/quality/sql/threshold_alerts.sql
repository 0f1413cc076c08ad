WITH stage_log AS {{audit_log}}
SELECT flag, mails, share FROM {{flag_summary}} WHERE alert
