-- uses: fact_sales_fanout
SELECT
    period // 100 AS year, period % 100 AS month, * EXCLUDE (period),
    fanout_revenue / nullif(revenue, 0) AS overstatement
FROM (SELECT date_key // 100 AS period, count(*) AS line_count, sum(amount) AS revenue FROM fact_sales GROUP BY 1)
JOIN (
    SELECT date_key // 100 AS period, count(*) AS fanout_rows, sum(amount) AS fanout_revenue
    FROM fact_sales_fanout
    GROUP BY 1
) USING (period)
