-- uses: clean_lines
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY document_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY round(revenue, 6)) - 1) // count(*) OVER ())::INT AS revenue_score
FROM (
    SELECT
        sold_to_customer,
        (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
        count(DISTINCT sales_document) AS document_count,
        sum(amount) AS revenue
    FROM clean_lines
    WHERE sold_to_customer IS NOT NULL
    GROUP BY sold_to_customer
)
