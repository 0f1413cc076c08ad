WITH cohorts AS (
    SELECT customer_code, date_trunc('month', min(order_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_dealers
    FROM sales_order
    WHERE customer_code IS NOT NULL
    GROUP BY customer_code
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    cohort_dealers, count(DISTINCT customer_code) AS active_dealers,
    sum(total_amount)::DECIMAL(25, 2) AS amount, active_dealers / cohort_dealers AS retention
FROM sales_order JOIN cohorts USING (customer_code)
GROUP BY 1, 2, 3
