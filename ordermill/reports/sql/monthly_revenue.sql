WITH months AS (
    SELECT fiscal_year, fiscal_month, count(DISTINCT order_id) AS orders,
        count(DISTINCT customer_code) AS dealers, count(*) AS lines,
        sum(quantity)::DECIMAL(20, 2) AS quantity, sum(line_total)::DECIMAL(25, 2) AS revenue,
        fiscal_year * 12 + fiscal_month AS month_no
    FROM {{sold_lines}}
    GROUP BY fiscal_year, fiscal_month
)
SELECT this.* EXCLUDE (month_no), previous.revenue AS previous_revenue,
    year_ago.revenue AS year_ago_revenue,
    (this.revenue - previous.revenue)::DOUBLE / nullif(previous.revenue, 0) AS growth
FROM months this
LEFT JOIN months previous ON previous.month_no = this.month_no - 1
LEFT JOIN months year_ago ON year_ago.month_no = this.month_no - 12
