WITH sales AS (
    SELECT concat(group_code) AS group_code, date_trunc('week', order_date)::DATE AS week_start,
        quantity, line_total
    FROM {{sold_lines}}
), weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM sales
), series AS (
    SELECT group_code, week_start, isoyear(week_start)::INTEGER AS iso_year,
        weekofyear(week_start)::SMALLINT AS week_of_year,
        coalesce(sum(quantity), 0)::DECIMAL(20, 2) AS quantity,
        coalesce(sum(line_total), 0)::DECIMAL(25, 2) AS revenue
    FROM (SELECT * FROM (SELECT DISTINCT group_code FROM sales), weeks)
    LEFT JOIN sales USING (group_code, week_start)
    GROUP BY group_code, week_start
)
SELECT *, (sum(revenue) OVER (PARTITION BY group_code ORDER BY week_start ROWS 3 PRECEDING))
    ::DECIMAL(25, 2) AS revenue_4_weeks
FROM series
