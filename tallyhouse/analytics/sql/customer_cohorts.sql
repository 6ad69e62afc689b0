-- uses: clean_lines
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INT AS months_since,
    cohort_size,
    count(DISTINCT sold_to_customer) AS active_customers,
    active_customers / cohort_size AS retention,
    sum(amount) AS revenue
FROM clean_lines
JOIN (
    SELECT
        sold_to_customer,
        date_trunc('month', min(order_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM clean_lines
    WHERE sold_to_customer IS NOT NULL
    GROUP BY sold_to_customer
) USING (sold_to_customer)
GROUP BY cohort_month, months_since, cohort_size
