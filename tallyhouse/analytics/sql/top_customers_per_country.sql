-- uses: clean_lines
SELECT
    customer_country,
    year,
    row_number() OVER (PARTITION BY customer_country, year ORDER BY round(revenue, 6) DESC, sold_to_customer)::INT
        AS rank_no,
    sold_to_customer,
    revenue,
    revenue / nullif(sum(revenue) OVER (PARTITION BY customer_country, year), 0) AS revenue_share
FROM (
    SELECT customer_country, year(order_date)::INT AS year, sold_to_customer, sum(amount) AS revenue
    FROM clean_lines
    WHERE customer_country IS NOT NULL AND sold_to_customer IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank_no <= 10
