-- uses: clean_lines
WITH sold AS (
    SELECT product_category, date_trunc('month', order_date)::DATE AS month_start, sum(amount) AS revenue
    FROM clean_lines
    WHERE product_category IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT product_category, month_start, coalesce(revenue, 0) AS revenue
    FROM (
        SELECT product_category, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
        FROM sold
        GROUP BY product_category
    )
    LEFT JOIN sold USING (product_category, month_start)
)
SELECT
    *,
    lag(revenue) OVER (PARTITION BY product_category ORDER BY month_start) AS prior_month_revenue,
    lag(revenue, 12) OVER (PARTITION BY product_category ORDER BY month_start) AS prior_year_revenue,
    revenue / nullif(prior_year_revenue, 0) AS year_ratio,
    sum(revenue) OVER (PARTITION BY product_category, year(month_start) ORDER BY month_start) AS ytd_revenue
FROM months
