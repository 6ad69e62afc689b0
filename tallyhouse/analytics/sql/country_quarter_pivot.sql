-- uses: clean_lines
SELECT
    customer_country,
    product_category,
    year(order_date)::INT AS year,
    sum(amount) FILTER (quarter(order_date) = 1) AS q1_revenue,
    sum(amount) FILTER (quarter(order_date) = 2) AS q2_revenue,
    sum(amount) FILTER (quarter(order_date) = 3) AS q3_revenue,
    sum(amount) FILTER (quarter(order_date) = 4) AS q4_revenue,
    sum(amount) AS year_revenue
FROM clean_lines
WHERE customer_country IS NOT NULL AND product_category IS NOT NULL
GROUP BY ALL
