WITH lines_to_check AS (SELECT * FROM stage_ol)
SELECT so_number, line_no, product_code, issue, message FROM {{issues_of_lines}}
